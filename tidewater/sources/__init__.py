"""Readers and writers: Parquet/ORC/JSON/CSV/text files, keyed logs, staged
delimited and JSON files, catalog tables and JDBC."""
