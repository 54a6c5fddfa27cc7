"""Report functions that take ``(spark, data_dir)`` and read the input tables without publishing output.

Each report module has a companion ``*_sql`` module with the equivalent DuckDB SQL queries.
"""
