"""Helpers that build expressions as SQL strings.

A projection over ten player slots has hundreds of terms. Building them as strings and parsing
each column once avoids several JVM calls per term.
"""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructField


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(expr: str) -> str:
    """Replace NaN with null, since Spark includes NaN in sums and counts and sorts it highest."""
    return f"nanvl({expr}, NULL)"


def normalize_missing(field: StructField) -> str:
    """Reference a column of any type, replacing NaN with null if it is floating-point."""
    name = quote_identifier(field.name)
    return (
        nan_to_null(name)
        if isinstance(field.dataType, (FloatType, DoubleType))
        else name
    )


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def total(exprs: Iterable[str]) -> str:
    """Sum the given expressions, treating nulls as 0 and widening integers to bigint."""
    return "(" + " + ".join(f"coalesce({expr}, 0L)" for expr in exprs) + ")"


def length(entries: str) -> str:
    """Return the size of an array, or null for a null array."""
    return f"bigint(array_size({entries}))"


def map_total(tally: str) -> str:
    """Sum a map's non-null values, giving 0 if there are none and null for a null map."""
    return f"aggregate(map_values({tally}), 0L, (so_far, next) -> so_far + coalesce(next, 0L))"


def drop_prefix_chars(texts: str, prefix_length: int) -> str:
    """Remove the first ``prefix_length`` characters from every string in an array."""
    return f"transform({texts}, text -> substring(text, {prefix_length + 1}))"
