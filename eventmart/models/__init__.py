"""Models trained on the detail layer. Predictive models are evaluated on held-out days."""
