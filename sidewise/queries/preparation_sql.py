"""DuckDB reference SQL for the ``preparation`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import each, statement
from sidewise.schema import SCALAR_STATISTICS


def scaled_cte(source_table: str, fit_filter: str) -> str:
    """Build the ``scaled`` CTE, which imputes and standardizes long-format features.

    Means and standard deviations are computed from the rows matching ``fit_filter``.
    """
    return f"""
    means AS (
        SELECT feature, if(min(value) = max(value), min(value), avg(value)) AS mean
        FROM {source_table} WHERE {fit_filter} GROUP BY feature HAVING count(value) > 0
    ),
    centred AS (
        SELECT * REPLACE (coalesce(value, mean) - mean AS value)
        FROM {source_table} JOIN means USING (feature)
    ),
    scaled AS (
        SELECT * REPLACE (value / if(deviation = 0, 1, deviation) AS value)
        FROM centred JOIN (
            SELECT feature, sqrt(avg(value * value)) AS deviation
            FROM centred WHERE {fit_filter} GROUP BY feature
        ) USING (feature)
    )"""


IDENTITY_STAGE = "SELECT * FROM train_targets"

IMPUTE_MEANS = statement(
    shared.ALL_FLAT,
    shared.FLAT_CELLS,
    """
    means AS (
        SELECT column_name, avg(value) AS mean FROM cells
        WHERE split = 'train' AND value IS NOT NULL
            AND column_name <> 'game_mode' AND column_name NOT LIKE '%hero_id'
        GROUP BY ALL
    )""",
    """
    SELECT split, match_id_hash, column_name, mean AS value
    FROM cells JOIN means USING (column_name) WHERE cells.value IS NULL""",
)

_SCALED_COLUMN = "any_value(value) FILTER (feature = '{name}') AS {name}_scaled"

STANDARD_SCALE = statement(
    shared.FLAT_DIFFERENCES,
    scaled_cte("leads", "split = 'train'"),
    f"""
    SELECT split, match_id_hash, {each(_SCALED_COLUMN, SCALAR_STATISTICS)}
    FROM scaled GROUP BY ALL""",
)

PREPARE_MATRIX = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_FEATURES,
    shared.FULL_MATRIX,
    scaled_cte("matrix", "label IS NOT NULL"),
    """
    SELECT split, match_id_hash, label, list(value ORDER BY position) AS features
    FROM scaled GROUP BY ALL""",
)

SHUFFLE_SPLIT = statement(
    """
    training AS (
        SELECT match_id_hash, targets.radiant_win::INT AS label FROM train_matches
        WHERE game_mode IS DISTINCT FROM 16 AND label IS NOT NULL
    )""",
    shared.HOLDOUT_SPLITS,
    "SELECT split_no, match_id_hash, label FROM draws WHERE held_out",
)
