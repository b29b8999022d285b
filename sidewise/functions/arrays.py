"""Expressions over arrays."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    col,
    from_json,
    lit,
    raise_error,
    when,
)


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Build a typed array literal, which may be empty, large or nested.

    The values are sent to the JVM as one JSON string that the optimizer constant-folds, whereas
    ``lit`` builds one expression per element.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_by_index(values: Sequence[Any], element_type: str, index_col: str) -> Column:
    """Return the element of ``values`` at the zero-based index in ``index_col``."""
    return constant_array(values, element_type)[col(index_col)]


def copies(tokens: Column, token: Column) -> Column:
    """Count the occurrences of a token in an array."""
    return (array_size(tokens) - array_size(array_remove(tokens, token))).cast("bigint")


def without(tokens: Column, excluded: Sequence[str]) -> Column:
    """Remove the excluded tokens from an array. Unlike ``array_except``, this keeps duplicates."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*excluded)) if excluded else tokens
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def with_length_check(vector_col: str, length: int, result: Column) -> Column:
    """Return ``result`` if the vector has the expected length, and raise an error otherwise.

    The check references the vector a second time, which also stops the optimizer from inlining
    its expression into ``result``. Inside a higher-order function, it would run without codegen.
    """
    length_error = raise_error(
        f"Every vector in '{vector_col}' must have {length} entries"
    )
    return when(array_size(vector_col) == length, result).otherwise(length_error)
