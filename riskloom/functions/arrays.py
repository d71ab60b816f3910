"""Helpers for building and operating on array columns."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql_text import double_literal, identifier

MAX_INLINE_ENTRIES = 32


def split_codegen(expression: Column) -> Column:
    """Exclude an expression over many columns from whole-stage codegen without changing its value.

    Whole-stage codegen would emit a single method too large for the JVM to JIT-compile, so the entire
    stage would run interpreted. Adding a lambda, even in an always-true condition, makes Spark compile
    the projection separately and split it into smaller methods.
    """
    return F.when(F.forall(F.array(), lambda _: F.lit(True)), expression)


def _to_double_array(sql_exprs: Sequence[str]) -> Column:
    array = F.expr(f"CAST(array({', '.join(sql_exprs)}) AS ARRAY<DOUBLE>)")
    return split_codegen(array) if len(sql_exprs) > MAX_INLINE_ENTRIES else array


def literal_array(items: Iterable, element_type: str) -> Column:
    """Build an array of numbers, strings or structs that Catalyst constant-folds into a single literal."""
    return F.from_json(
        F.lit(json.dumps(list(items))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return _to_double_array([f"double({identifier(name)})" for name in columns])


def select_elements(array_col: str, indices: Iterable[int]) -> Column:
    """Select the elements of an array column at the given zero-based indices."""
    return _to_double_array([f"{identifier(array_col)}[{index}]" for index in indices])


def search_sorted(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array using binary search. Return 0 if either is null."""
    num_bits = F.length(F.bin(F.zeroifnull(F.array_size(sorted_array))))

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(num_bits - 1, F.lit(0)), F.lit(0), search_step)


def linear_combination(
    array_col: str, weights: Sequence[float], intercept: float
) -> Column:
    """Return ``intercept`` plus the weighted sum of an array column's elements."""
    terms = [
        f"{double_literal(weight)} * {identifier(array_col)}[{index}]"
        for index, weight in enumerate(weights)
    ]
    return split_codegen(F.expr(" + ".join([double_literal(intercept), *terms])))
