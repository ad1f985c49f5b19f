"""Reading inputs and writing outputs: Parquet tables, CSV, JSON lines and reports."""
