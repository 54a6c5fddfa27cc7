"""I/O for input tables, CSV files, shared directories and tables that support upserts."""
