"""Jobs that build and maintain the warehouse tables."""
