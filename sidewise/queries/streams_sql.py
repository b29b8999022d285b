"""DuckDB reference queries for the expected final output of the ``streams`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import each, statement
from sidewise.schema import STATISTICS

STREAM_MATCH_FEATURES = statement(
    shared.LATEST_LINES,
    shared.NESTED_PLAYERS,
    shared.differences(STATISTICS),
    f"""
    SELECT split, match_id_hash, line_id, game_mode, {each("{name}_diff", STATISTICS)}
    FROM matches JOIN differences USING (split, match_id_hash)""",
)

STREAM_ATTACH_LABELS = statement(
    shared.FLAT_DIFFERENCES,
    """
    SELECT match_id_hash, game_time, gold_diff, kills_diff, label
    FROM matches JOIN differences USING (split, match_id_hash) JOIN labels USING (match_id_hash)
    WHERE split = 'train'""",
)

STREAM_SCALER_STATISTICS = statement(
    shared.MODELLED_FLAT,
    shared.FLAT_CELLS,
    """
    filled AS (
        SELECT *, coalesce(value, avg(value) OVER (PARTITION BY column_name)) AS filled_value
        FROM cells WHERE split = 'train'
    )""",
    """
    SELECT column_name, count(value) AS n, count(*) - n AS missing, avg(value) AS mean,
        if(min(value) = max(value), 1, stddev_pop(filled_value)) AS scale
    FROM filled GROUP BY column_name""",
)

STREAM_UNSEEN_CATEGORIES = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_PLAYERS,
    shared.NON_CONSUMABLE_ITEMS,
    """
    held AS (
        SELECT split, match_id_hash, 'hero_' || side AS domain, hero_id::VARCHAR AS value FROM seats
        UNION SELECT split, match_id_hash, 'game_mode', game_mode::VARCHAR FROM matches
        UNION SELECT split, match_id_hash, 'item_' || side, item FROM lasting_items
    )""",
    """
    SELECT domain, value, count(*) AS matches FROM held WHERE value IS NOT NULL
    GROUP BY ALL HAVING bool_and(split = 'test')""",
)

STREAM_SCORE_MATCHES = statement(
    shared.FLAT_DIFFERENCES, *shared.naive_bayes_predictions("leads")
)

STREAM_BLEND_LATEST = statement(
    shared.RUNS,
    shared.LATEST_BLEND_RUNS,
    """
    SELECT match_id_hash, avg(value) AS radiant_win_prob, count(*)::INT AS models_used
    FROM file_values JOIN chosen USING (file_name) GROUP BY ALL""",
)
