"""DuckDB reference SQL for the ``ingestion`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.matches_sql import WIDE_ROWS
from sidewise.queries.shared_sql import statement

_OUTCOME_EXPR = "if(split = 'train', targets.radiant_win, NULL) AS radiant_win"

AUDIT_MATCH_LINES = statement(
    shared.VALIDATED_LINES,
    """
    SELECT line_id, split,
        if(verdict IN ('malformed', 'no_key'), NULL, match_id_hash) AS match_id_hash, verdict
    FROM judged""",
)

INGEST_MATCH_FILES = statement(
    shared.KEPT_LINES,
    f"SELECT split, match_id_hash, {', '.join(shared.MATCH_COLUMNS)}, {_OUTCOME_EXPR} FROM matches",
)

RAW_FEATURE_TABLE = statement(shared.KEPT_LINES, shared.NESTED_PLAYERS, WIDE_ROWS)

SCAN_KEYED_CSV = """
    SELECT 'train' AS split, *
    FROM (SELECT DISTINCT match_id_hash, radiant_win FROM train_targets)
    JOIN train_features USING (match_id_hash)
    UNION ALL BY NAME SELECT 'test' AS split, * FROM test_features"""

MERGE_MATCH_BATCHES = statement(
    shared.LATEST_LINES,
    shared.NESTED_PLAYERS,
    shared.differences(["gold"]),
    f"""
    SELECT split, match_id_hash, line_id, exported_at, game_time, game_mode, chat_len, gold_diff,
        {_OUTCOME_EXPR}
    FROM matches JOIN differences USING (split, match_id_hash)""",
)
