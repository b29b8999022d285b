"""Combine and filter train and test data using a ``split`` column, and add training labels."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from sidewise.schema import EXCLUDED_MODE, MATCH_KEY, OUTCOME_COLUMN, TEST, TRAIN


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, preserving duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both splits by column name, filling missing columns with null."""
    return train_df.select(lit(TRAIN).alias("split"), "*").unionByName(
        test_df.select(lit(TEST).alias("split"), "*"), allowMissingColumns=True
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to one split and drop the ``split`` column."""
    return df.filter(col("split") == split).drop("split")


def is_train(df: DataFrame) -> Column:
    """Return a predicate for training rows, always true if there is no ``split`` column."""
    return col("split") == TRAIN if "split" in df.columns else lit(True)


def get_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a match in the DataFrame."""
    return [name for name in ("split", MATCH_KEY) if name in df.columns]


def exclude_mode(matches: DataFrame, mode: int = EXCLUDED_MODE) -> DataFrame:
    """Filter a game mode out of the training split, keeping test rows and rows with a null mode."""
    return matches.filter(~(is_train(matches) & col("game_mode").eqNullSafe(mode)))


def with_label(matches: DataFrame) -> DataFrame:
    """Replace all outcome columns with a 0/1 ``label``, null for test rows and unknown outcomes."""
    outcome = col(
        f"targets.{OUTCOME_COLUMN}" if "targets" in matches.columns else OUTCOME_COLUMN
    )
    label = when(is_train(matches), outcome.cast("int"))
    return matches.withColumn("label", label).drop("targets", OUTCOME_COLUMN)


def deduplicate_outcomes(targets: DataFrame) -> DataFrame:
    """Return the distinct (match key, outcome) pairs."""
    return targets.select(MATCH_KEY, OUTCOME_COLUMN).distinct()


def attach_labels(df: DataFrame, targets: DataFrame, how: str = "inner") -> DataFrame:
    """Join a 0/1 ``label`` on the match key. Use ``how="left"`` to keep unlabeled rows."""
    return df.join(with_label(deduplicate_outcomes(targets).dropna()), MATCH_KEY, how)
