"""File and catalog I/O for landing CSV files, warehouse tables and scratch storage."""
