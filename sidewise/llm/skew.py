"""Joins for skewed keys and for rows that are too large to shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from sidewise.operators.joins import MAX_BROADCAST_ROWS, with_bloom_filter_flag
from sidewise.session import materialize


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join against a lookup table of any size with one row per key.

    The salt is a hash of ``spread_by``, which spreads each key across all partitions. Lookup rows
    are replicated only for the salts in use, so rare keys need no copies. ``df`` is read twice.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = salted.select(*on, "salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "salt"], how).drop("salt")


def anti_join_keys(
    df: DataFrame,
    key: Column,
    excluded_keys: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows, unchanged, whose ``key`` is null or not in ``excluded_keys``.

    ``excluded_keys`` is a single-column table of any size, and is materialized and counted first.
    If small, it is broadcast to avoid shuffling ``df``. Otherwise a Bloom filter is used: ``df`` is
    read twice, and only possible matches are shuffled.
    """
    excluded_keys = materialize(excluded_keys.toDF("key"))
    keyed = df.select(key.alias("key"), struct("*").alias("row"))
    if excluded_keys.count() <= max_broadcast_rows:
        return keyed.join(broadcast(excluded_keys), "key", "anti").select("row.*")
    flagged = with_bloom_filter_flag(keyed, excluded_keys, "key", "is_suspect")
    false_positives = flagged.filter("is_suspect").join(
        excluded_keys.hint("merge"), "key", "anti"
    )
    return (
        flagged.filter(~col("is_suspect")).unionByName(false_positives).select("row.*")
    )
