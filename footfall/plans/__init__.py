"""Predefined jobs: each takes a SparkSession and a data directory and returns a DataFrame.

Plans never modify the data directory. Any writes go to a temporary warehouse in shared scratch storage,
so an ingestion or maintenance job can be dry-run on real data before it runs against production tables.

Where a plan's result can be expressed in SQL, a DuckDB reference query is defined next to it as `<NAME>_SQL`.
These queries are written for clarity rather than scale, and the tests compare each plan's output against them.
"""
