"""Data sources and sinks: XML dumps, Parquet tables and relational databases."""
