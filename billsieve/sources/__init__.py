"""Schema definitions and I/O for tables, folders and metrics."""
