"""Independent random holdout sets that are reproducible from the row keys alone.

Holdout ``s`` is the fraction of rows with the smallest MD5 digests of ``<seed>:<s>:<key>``.
It therefore has an exact size and does not depend on row order or partitioning. Holdouts may
overlap because they are repeated random splits, not cross-validation folds.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    explode_outer,
    get,
    lit,
    md5,
    row_number,
    struct,
)

from sidewise.functions.arrays import constant_array, lookup_by_index
from sidewise.schema import MATCH_KEY

HOLDOUTS = 10
HOLDOUT_SHARE = Fraction(1, 10)

_DIGITS_PER_PASS = 2
_MAX_SORTED_ROWS = 1_000_000


def with_holdouts(
    rows: DataFrame,
    splits: int = HOLDOUTS,
    share: Fraction = HOLDOUT_SHARE,
    seed: int = 0,
    key: str = MATCH_KEY,
) -> DataFrame:
    """Add a ``held_out`` column listing the splits in which each row is held out.

    Only the cutoff of each holdout is computed. Each row is then compared with the cutoffs,
    which avoids sorting or joining the full input. Keys must be unique.
    """
    if not 0 < share <= 1:
        raise ValueError(f"The holdout share must lie in (0, 1], not {share}")
    split_ids = constant_array(range(splits), "int")

    def build_sort_key(split: Column) -> Column:
        key_str = col(key).cast("string")
        digest = md5(concat_ws(":", lit(str(seed)), split.cast("string"), key_str))
        return struct(digest.alias("digest"), key_str.alias("key"))

    sort_keys_df = rows.select(key, explode(split_ids).alias("split_no"))
    sort_keys_df = sort_keys_df.select(
        "split_no", build_sort_key(col("split_no")).alias("draw")
    )
    cutoffs = constant_array(
        _find_holdout_cutoffs(sort_keys_df, splits, share),
        "struct<digest: string, key: string>",
    )
    held_out = F.filter(
        split_ids, lambda split: build_sort_key(split) <= get(cutoffs, split)
    )
    return rows.withColumn("held_out", held_out)


def holdout_rows(rows: DataFrame) -> DataFrame:
    """Explode the output of ``with_holdouts`` to one row per ``split_no`` and held-out record."""
    other_cols = [name for name in rows.columns if name != "held_out"]
    exploded_df = rows.select(explode_outer("held_out").alias("split_no"), *other_cols)
    return exploded_df.filter(col("split_no").isNotNull())


def _find_holdout_cutoffs(
    sort_keys_df: DataFrame, splits: int, share: Fraction
) -> list[dict[str, str]]:
    """Return the largest sort key in each holdout, or an empty list if there are no rows.

    Counting rows by digest prefix identifies the bucket that contains the cutoff. This is
    repeated with longer prefixes until the bucket is small enough to sort in one task.
    """
    digest = col("draw.digest")
    cutoff_ranks: list[int] = []
    prefix_length, max_bucket_size = 0, math.inf
    while max_bucket_size > _MAX_SORTED_ROWS and prefix_length < 32:
        prefix_length += _DIGITS_PER_PASS
        buckets = sorted(
            sort_keys_df.groupBy("split_no", digest.substr(1, prefix_length))
            .count()
            .collect()
        )
        if not buckets:
            return []
        cutoff_ranks = (
            cutoff_ranks
            or [math.ceil(share * sum(n for *_, n in buckets) / splits)] * splits
        )

        cutoff_prefixes, max_bucket_size = [], 0
        for split in range(splits):
            prefixes, sizes = zip(
                *((prefix, n) for split_no, prefix, n in buckets if split_no == split)
            )
            bucket_idx = bisect_left(list(accumulate(sizes)), cutoff_ranks[split])
            cutoff_ranks[split] -= sum(sizes[:bucket_idx])
            cutoff_prefixes.append(prefixes[bucket_idx])
            max_bucket_size = max(max_bucket_size, sizes[bucket_idx])
        sort_keys_df = sort_keys_df.filter(
            digest.startswith(lookup_by_index(cutoff_prefixes, "string", "split_no"))
        )

    rank = row_number().over(Window.partitionBy("split_no").orderBy("draw"))
    cutoffs_df = sort_keys_df.withColumn("rank", rank).filter(
        col("rank") == lookup_by_index(cutoff_ranks, "bigint", "split_no")
    )
    return [row.draw.asDict() for row in sorted(cutoffs_df.collect())]
