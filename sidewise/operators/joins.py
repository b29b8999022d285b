"""Feature block joins and skew-tolerant lookup joins."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from sidewise.schema import MATCH_KEY
from sidewise.session import materialize

MAX_BROADCAST_ROWS = 500_000
LOOKUP_SALTS = 64

_MAX_BLOOM_FILTER_WORDS = 1 << 22


class FeatureBlock(NamedTuple):
    """A subset of a feature table's columns, with at most one row per join key.

    ``suffix`` is appended to column names shared with another block. An ``optional`` block is
    left-joined, so its missing keys get nulls. Keys missing from any other block are dropped.
    """

    rows: DataFrame
    suffix: str = ""
    optional: bool = False


def join_feature_blocks(
    blocks: Sequence[FeatureBlock], key: str = MATCH_KEY
) -> DataFrame:
    """Join feature blocks. All joins use the same key, so each block is shuffled at most once."""
    if blocks[0].optional:
        raise ValueError("The first block cannot be optional")
    name_counts = Counter(
        name.lower() for block in blocks for name in block.rows.columns if name != key
    )
    first_df, *other_dfs = (
        df.toDF(
            *(
                name + suffix if name_counts[name.lower()] > 1 else name
                for name in df.columns
            )
        )
        for df, suffix, _ in blocks
    )
    joined_df = first_df
    for block, df in zip(blocks[1:], other_dfs):
        joined_df = joined_df.join(df, key, "left" if block.optional else "inner")

    duplicate_cols = [
        name for name, n in Counter(map(str.lower, joined_df.columns)).items() if n > 1
    ]
    if duplicate_cols:
        raise ValueError(
            f"Blocks need different suffixes to tell these columns apart: {duplicate_cols}"
        )
    return joined_df


def with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Flag every row whose key appears in ``keys_df``, allowing some false positives.

    The keys are broadcast as a Bloom filter capped at ``_MAX_BLOOM_FILTER_WORDS`` 64-bit words,
    so ``df`` is not shuffled. The false positive rate is under 3% for up to 30 million keys.
    """
    word_idx = pmod(xxhash64(join_key), _MAX_BLOOM_FILTER_WORDS)
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(xxhash64({join_key}), {shift}) & 63))"
        for shift in (32, 40, 48)
    ]
    mask = expr(" | ".join(bit_exprs))
    bloom_filter_df = keys_df.groupBy(word_idx.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve")
    )
    joined_df = df.join(
        broadcast(bloom_filter_df), word_idx == col("sieve_word"), "left"
    )
    might_contain = col("sieve").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.withColumn(flag_col, might_contain).drop("sieve_word", "sieve")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner- or left-join a narrow lookup table with unique keys onto potentially skewed data.

    The lookup is materialized and counted first. A small one is broadcast to avoid shuffling
    ``df``. A large one is replicated once per salt, spreading a hot key over that many tasks.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    salted_df = df.withColumn("salt", spark_partition_id() % LOOKUP_SALTS)
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(LOOKUP_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )
