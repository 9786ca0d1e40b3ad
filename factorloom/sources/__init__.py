"""Input schemas, readers for Parquet and vendor text files, and the output table store."""
