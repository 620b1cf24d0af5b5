"""Predefined queries. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Queries that write tables or run a streaming job use a new directory under ``spark.checkpoint.dir``, then read
back and return the output. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL.
"""
