"""Readers and writers: Parquet tables, files, the exchange and relational databases."""
