"""Data sources: JDBC databases, folders of Parquet tables and file streams."""
