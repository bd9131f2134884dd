"""Data quality jobs: pre-load profiling and post-load validation."""
