"""Readers: Parquet table folders, padded CSV result files, study folders, JDBC
and stored warehouse tables."""
