"""Predefined queries over a directory of Parquet tables, each called as ``query(spark, data_dir)``.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL queries. The tests
compare their results.
"""
