"""Batch jobs. Each takes a SparkSession and the data directory, and returns its main result.

Jobs that write tables also take `output_dir`. If it is set, tables are written there and, where
documented, reused on the next run. Otherwise they are written to the application's scratch space.

Each module has a matching `*_sql.py` with equivalent DuckDB queries used as test references.
"""
