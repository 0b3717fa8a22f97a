"""I/O for input tables, output tables, scratch storage and wide CSV files."""
