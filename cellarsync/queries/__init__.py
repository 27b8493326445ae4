"""Built-in jobs and reports. Each takes a SparkSession and data directory and returns a DataFrame.

The data directory is read-only. Queries write to a new workspace in the shared directory.
Each module has a matching `*_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
