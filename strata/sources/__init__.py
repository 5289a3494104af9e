"""Reading and writing files, Parquet tables and database tables."""
