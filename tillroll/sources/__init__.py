"""Reading and writing: Parquet tables, delimited files, export-line parsing, report sinks, stored tables."""
