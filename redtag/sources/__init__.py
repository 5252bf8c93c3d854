"""Reading inputs and publishing results: Parquet tables, CSV files and JSON documents."""
