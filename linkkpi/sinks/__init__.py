"""Outputs: the Parquet table store and file exports."""
