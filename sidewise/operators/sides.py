"""Per-side totals and their differences, for matches in nested or wide format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline_outer

from sidewise.functions import sql
from sidewise.operators.rosters import detect_player_layout
from sidewise.operators.splits import get_key_columns
from sidewise.schema import SIDES


def difference_column_name(statistic: str) -> str:
    """Return the feature name for the difference between sides in a statistic."""
    return f"{statistic}_diff"


def compute_side_sums(matches: DataFrame) -> DataFrame:
    """Return two rows per match, one for each ``side``, with ``<statistic>_sum`` columns."""
    sides_expr = sql.array(
        f"struct('{side}' AS side, {', '.join(_side_sum_expressions(matches, side))})"
        for side in SIDES
    )
    key_columns = get_key_columns(matches)
    sides_df = matches.selectExpr(*key_columns, f"{sides_expr} AS sides")
    return sides_df.select(*key_columns, inline_outer("sides"))


def compute_sums_for_side(matches: DataFrame, side: str) -> DataFrame:
    """Return one row per match with the ``<statistic>_sum`` columns for the given side."""
    return matches.selectExpr(
        *get_key_columns(matches), *_side_sum_expressions(matches, side)
    )


def difference_columns(
    matches: DataFrame, statistics: Sequence[str] | None = None
) -> list[Column]:
    """Build the non-null ``<statistic>_diff`` columns: side r's sum minus side d's."""
    layout = detect_player_layout(matches)
    return [
        expr(f"{layout.difference(statistic)} AS {difference_column_name(statistic)}")
        for statistic in statistics or layout.statistics
    ]


def difference_vector(matches: DataFrame) -> Column:
    """Return all differences as an array of doubles, in the order of the layout's statistics."""
    layout = detect_player_layout(matches)
    return expr(
        sql.array(f"double({layout.difference(name)})" for name in layout.statistics)
    )


def _side_sum_expressions(matches: DataFrame, side: str) -> list[str]:
    layout = detect_player_layout(matches)
    return [f"{layout.total(side, name)} AS {name}_sum" for name in layout.statistics]
