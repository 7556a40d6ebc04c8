"""Readers for raw JSON, CSV, gzip text and Parquet, and writers with table layouts."""
