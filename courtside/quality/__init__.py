"""Data quality checks. Parquet does not enforce constraints, so jobs validate the data against the schema's rules."""
