"""Data ingestion from incoming CSV files and Parquet extracts."""
