"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, exp, lit, log2, nanvl, rint, when

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def nan_to_null(col: Column | str) -> Column:
    """Replace NaN with null, since Spark includes NaN in sums and counts and sorts it highest."""
    return nanvl(col, lit(None))


def round_double(col: Column, decimals: int) -> Column:
    """Round a double to remove floating-point noise, so that equal quantities compare as equal.

    Uses only double arithmetic, whereas ``round`` converts every value to a decimal.
    """
    scale = 10.0**decimals
    has_fraction = F.abs(col) < _DOUBLE_INTEGER_THRESHOLD / scale
    return when(has_fraction, rint(col * scale) / scale).otherwise(col)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def entropy(frequency: Column, decimals: int = 2) -> Column:
    """Aggregate a group's frequencies into their base-2 Shannon entropy, or 0 if all are null."""
    total = F.sum(frequency)
    bits = log2(total) - F.sum(frequency * log2(frequency)) / total
    return coalesce(bround(round_double(bits, 11), decimals), lit(0.0))
