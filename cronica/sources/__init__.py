"""Reading and writing tables: Parquet scans, CSV and text exports, catalog tables, URL fetches."""
