"""Helpers for composing DuckDB queries from named CTEs, so that each rule is defined once."""

import re
from collections.abc import Callable, Iterable, Mapping


def build_query(ctes: Mapping[str, str], query: str) -> str:
    """Prepend the CTEs that ``query`` depends on. A CTE may reference those listed before it."""
    required_ctes: list[str] = []
    for name in reversed(ctes):
        if re.search(rf"(FROM|JOIN) {name}\b", " ".join([query, *required_ctes])):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({ctes[name]})")
    return (
        "WITH " + ",\n".join(required_ctes) + "\n" + query if required_ctes else query
    )


def build_select_list(
    columns: Iterable[str], build_expr: Callable[[str], str], suffix: str = ""
) -> str:
    """Build a SELECT list that applies ``build_expr`` to each column."""
    return ", ".join(f"{build_expr(column)} AS {column}{suffix}" for column in columns)


def union(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def unpivot_sql(
    table: str,
    id_columns: str,
    columns: Iterable[str],
    name_column: str,
    value_type: str = "DOUBLE",
) -> str:
    """Build a query that unpivots ``columns`` into rows of ``id_columns``, ``name_column`` and ``value``."""
    columns = list(columns)
    values = ", ".join(f"{column}::{value_type}" for column in columns)
    return f"SELECT {id_columns}, unnest({columns}) AS {name_column}, unnest([{values}]) AS value FROM {table}"
