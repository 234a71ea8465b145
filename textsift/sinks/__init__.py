"""Writers: text and CSV folders, append-only Parquet or JDBC tables."""
