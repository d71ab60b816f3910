"""Helpers for building SQL fragments.

Expressions applied to dozens of columns are written as SQL, because parsing a string takes a single
JVM call while the Column API takes several per operator.
"""


def identifier(name: str) -> str:
    """Quote and escape a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a SQL double literal without losing precision. Infinities are supported."""
    return f"double('{float(value)!r}')"
