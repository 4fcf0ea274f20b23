"""Data sources: Parquet feeds, landed text files and the shared scratch folder."""
