"""Test helpers for querying Parquet tables with DuckDB and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = {
        field.name: table[field.name]
        for field in table.schema
        if not _is_inexact(field.type)
    }
    sort_keys |= {
        field.name: table[field.name]
        for field in table.schema
        if pa.types.is_floating(field.type)
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float error due to summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if _is_inexact(actual_col.type):
            np.testing.assert_allclose(
                _to_numpy(actual_col),
                _to_numpy(expected_col),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], f"values differ in {name}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def assert_approx_quantile(
    value: float, sorted_values: np.ndarray, quantile: float, slack: float
) -> None:
    """Assert that ``value`` occurs in ``sorted_values`` at a rank within ``slack * n + 1`` of ``quantile * n``."""
    min_rank = np.searchsorted(sorted_values, value, "left") + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    target_rank = quantile * len(sorted_values)
    tolerance = slack * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank <= target_rank + tolerance and max_rank >= target_rank - tolerance


def roc_auc(scores, labels) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked positive/negative pairs. Ties count half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def average_precision(scores, labels) -> float:
    """Compute average precision, using the score of each positive example (defaulted loan) as a threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def get_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
