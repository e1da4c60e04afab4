"""Table sources and storage: Parquet directories and JDBC databases."""
