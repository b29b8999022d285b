"""DuckDB reference SQL for the ``profiling`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import each, statement
from sidewise.schema import STATISTICS

_TRAIN_ONLY = "matches AS (SELECT 'train' AS split, * FROM train_features)"


def _round_half_even_sql(expr: str, decimals: int) -> str:
    return f"round_even(round(({expr}) * 1e{decimals}, 8), 0) / 1e{decimals}"


def _frequencies_cte(group_by: str) -> str:
    """Build the ``frequencies`` CTE: row, distinct and missing counts and entropy per ``observed`` group."""
    return f"""
    shares AS (
        SELECT {group_by}, value, count(*) AS n,
            nullif(count(value), 0) / sum(count(value)) OVER (PARTITION BY {group_by}) AS share
        FROM observed GROUP BY {group_by}, value
    ),
    frequencies AS (
        SELECT {group_by}, sum(n)::BIGINT AS row_count, count(value) AS uniques,
            coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
            coalesce({_round_half_even_sql("-sum(share * log2(share))", 2)}, 0) AS entropy
        FROM shares GROUP BY ALL
    )"""


def _outliers_cte(group_by: str) -> str:
    """Build the ``outliers`` CTE: three-sigma limits with outlier and inlier counts per ``cells`` group."""
    return f"""
    limits AS (
        SELECT {group_by}, if(min(value) = max(value), 0, stddev_pop(value)) AS deviation,
            if(deviation = 0, min(value), avg(value)) AS mean
        FROM cells GROUP BY {group_by}
    ),
    outliers AS (
        SELECT {group_by}, count(value) AS n,
            mean - 3 * deviation AS lower_limit, mean + 3 * deviation AS upper_limit,
            count(*) FILTER (value < mean - (3 + 1e-9) * deviation) AS low_count,
            count(*) FILTER (value > mean + (3 + 1e-9) * deviation) AS high_count,
            count(*) FILTER (abs(value - mean) < (3 - 1e-9) * deviation) AS inlier_count
        FROM cells JOIN limits USING ({group_by}) GROUP BY {group_by}, mean, deviation
    )"""


SUMMARIZE_TABLE = statement(
    _TRAIN_ONLY,
    shared.FLAT_CELLS,
    """
    observed AS (
        SELECT match_id_hash, column_name, data_type,
            if(data_type = 'bigint', value::BIGINT::VARCHAR, (value + 0.0)::VARCHAR) AS value
        FROM cells
        UNION ALL SELECT match_id_hash, 'match_id_hash', 'string', match_id_hash FROM matches
    )""",
    _frequencies_cte("column_name"),
    """
    samples AS (
        SELECT column_name, data_type, list(value ORDER BY match_id_hash) AS texts
        FROM observed GROUP BY ALL
    )""",
    """
    SELECT column_name, data_type, row_count, (count(*) OVER ())::INT AS column_count, missing,
        uniques, texts[1] AS sample_1, texts[2] AS sample_2, texts[3] AS sample_3, entropy
    FROM frequencies JOIN samples USING (column_name)""",
)

DOWNCAST_TABLE = statement(
    _TRAIN_ONLY,
    shared.FLAT_CELLS,
    """
    types AS (
        SELECT column_name, data_type AS old_type, count(*) AS row_count,
            min(value) AS min_value, max(value) AS max_value,
            CASE
                WHEN data_type = 'double' AND max(abs(value)) < 3.4028234663852886e38 THEN 'float'
                WHEN data_type = 'double' THEN 'double'
                WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
                WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
                WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
                ELSE 'bigint'
            END AS new_type
        FROM cells GROUP BY column_name, data_type
    )""",
    """
    SELECT column_name, old_type, new_type, min_value, max_value, 8 * row_count AS old_bytes,
        row_count * coalesce(MAP {'tinyint': 1, 'smallint': 2, 'int': 4, 'float': 4}[new_type], 8)
            AS new_bytes,
        100 * (1 - sum(new_bytes) OVER () / sum(old_bytes) OVER ()) AS table_saved_percent
    FROM types""",
)

COMPARE_SPLIT_PROFILES = statement(
    shared.ALL_FLAT,
    shared.FLAT_CELLS,
    """
    marked AS (
        SELECT *, NOT bool_or(split = 'train') OVER (PARTITION BY column_name, value) AS unseen
        FROM cells
    )""",
    """
    SELECT column_name,
        avg((value IS NULL)::INT) FILTER (split = 'train') AS train_missing_share,
        avg((value IS NULL)::INT) FILTER (split = 'test') AS test_missing_share,
        avg(value) FILTER (split = 'train') AS train_mean,
        avg(value) FILTER (split = 'test') AS test_mean,
        count(DISTINCT value) FILTER (split = 'train') AS train_uniques,
        count(DISTINCT value) FILTER (split = 'test') AS test_uniques,
        count(DISTINCT value) FILTER (unseen) AS unseen_values,
        count(value) FILTER (unseen) AS unseen_rows
    FROM marked GROUP BY column_name""",
)

# Exact reference counts for the approximate column profile.
EXACT_COLUMN_PROFILE = statement(
    shared.ALL_FLAT,
    shared.FLAT_CELLS,
    """
    SELECT split, column_name, count(*) AS row_count, count(*) - count(value) AS missing,
        count(DISTINCT value) AS uniques
    FROM cells GROUP BY ALL
    UNION ALL SELECT split, 'match_id_hash', count(*), 0, count(*) FROM matches GROUP BY split""",
)

PROFILE_FEATURE_TABLE = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_FEATURES,
    shared.FULL_MATRIX,
    "observed AS (SELECT feature, round(value, 9) AS value FROM matrix WHERE split = 'train')",
    _frequencies_cte("feature"),
    """
    SELECT feature, missing, coalesce(n, 0) AS zeros, uniques, entropy, uniques <= 1 AS is_constant
    FROM frequencies LEFT JOIN (SELECT * FROM shares WHERE value = 0) USING (feature)""",
)

OUTLIER_REPORT = statement(
    _TRAIN_ONLY,
    shared.FLAT_CELLS,
    _outliers_cte("column_name"),
    f"""
    SELECT column_name, lower_limit, upper_limit, low_count, high_count,
        low_count + high_count AS outlier_count, inlier_count,
        {_round_half_even_sql("100 * outlier_count / nullif(inlier_count, 0)", 4)} AS outlier_percent
    FROM outliers""",
)

OUTLIER_FILTER = statement(
    _TRAIN_ONLY,
    shared.FLAT_PLAYERS,
    shared.differences(["gold"]),
    """
    SELECT match_id_hash, game_time, gold_diff FROM matches JOIN differences USING (match_id_hash)
    QUALIFY abs(gold_diff - avg(gold_diff) OVER ()) < (3 - 1e-9) * stddev_pop(gold_diff) OVER ()""",
)

OUTLIERS_BY_HERO = statement(
    shared.ALL_NESTED,
    shared.NESTED_PLAYERS,
    f"""
    cells AS (
        SELECT hero_id, unnest({list(STATISTICS)}) AS statistic,
            unnest([{each("{name}::DOUBLE", STATISTICS)}]) AS value
        FROM seats WHERE split = 'train' AND hero_id IS NOT NULL
    )""",
    _outliers_cte("hero_id, statistic"),
    "SELECT * FROM outliers WHERE n > 0",
)
