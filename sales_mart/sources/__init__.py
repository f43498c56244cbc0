"""Reading and writing: source folders, CSV, JDBC, the Parquet lake and the catalog."""
