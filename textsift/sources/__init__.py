"""Readers for the service's Parquet tables, text files and word lists."""
