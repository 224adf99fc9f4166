"""Preconfigured queries that run every job and report against a registry snapshot.

Each query takes a SparkSession and a snapshot folder (see `snapshot`) and returns a DataFrame.
Queries that write tables use a new warehouse on shared storage, which lasts for the lifetime of
the application. To choose the warehouse, day or regions, call the underlying job or plan directly.

Each module has a matching ``_sql`` module with equivalent DuckDB SQL. The tests compare the
results of the two.
"""
