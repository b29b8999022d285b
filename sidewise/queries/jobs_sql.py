"""DuckDB reference SQL for the ``jobs`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import statement

BUILD_FEATURES = statement(
    shared.VALIDATED_LINES,
    """
    matches AS (
        SELECT * FROM judged
        WHERE verdict = 'kept' AND (split = 'test' OR game_mode IS DISTINCT FROM 16)
    )""",
    shared.NESTED_FEATURES,
    "SELECT * FROM feature_cells",
)

# Input to feature selection: all features of the labelled wide matches, in long format.
LABELLED_ATTRIBUTES = statement(
    shared.MODELLED_FLAT,
    shared.FLAT_FEATURES,
    shared.LABELS,
    """
    SELECT match_id_hash, label, feature,
        if(family IN ('diff', 'match'), value, coalesce(value, 0)) AS value
    FROM matches JOIN labels USING (match_id_hash) CROSS JOIN catalog
    LEFT JOIN feature_cells USING (split, match_id_hash, feature)
    WHERE split = 'train'""",
)

ENSEMBLE_SUBMISSIONS = statement(
    shared.RUNS, shared.LATEST_BLEND_RUNS, shared.BLEND_SELECTED_RUNS
)
