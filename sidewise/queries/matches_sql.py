"""DuckDB reference SQL for the ``matches`` queries."""

from sidewise.queries import shared_sql as shared
from sidewise.queries.shared_sql import each, statement
from sidewise.schema import METRICS, PLAYER_SCALARS, SCALAR_STATISTICS, STATISTICS

_MATCH_COLUMNS = ", ".join(shared.MATCH_COLUMNS)

MATCH_FEATURES = statement(
    shared.ALL_NESTED, f"SELECT split, match_id_hash, {_MATCH_COLUMNS} FROM matches"
)

_PLAYER_COLUMNS = ", ".join(
    f"any_value({name}) FILTER (side = '{side}' AND seat = {slot}) AS {side}{slot}_{name}"
    for side, slot in shared.PLAYER_SLOTS
    for name in (*PLAYER_SCALARS, *METRICS, "items")
)
WIDE_ROWS = f"""
    SELECT split, match_id_hash, if(split = 'train', targets.radiant_win, NULL) AS radiant_win,
        {_MATCH_COLUMNS}, {_PLAYER_COLUMNS}
    FROM matches LEFT JOIN seats USING (split, match_id_hash) GROUP BY ALL"""

FLATTEN_WIDE = statement(shared.ALL_NESTED, shared.NESTED_PLAYERS, WIDE_ROWS)

UNNEST_PLAYERS = statement(
    shared.ALL_NESTED,
    shared.NESTED_PLAYERS,
    f"SELECT split, match_id_hash, side, seat, {', '.join(PLAYER_SCALARS)} FROM seats",
)

PLAYER_METRICS = statement(
    shared.ALL_NESTED,
    shared.NESTED_PLAYERS,
    f"SELECT split, match_id_hash, side, seat, {', '.join(METRICS)}, items FROM seats",
)

EXTRACT_TARGETS = (
    "SELECT match_id_hash, targets.* FROM train_matches WHERE targets IS NOT NULL"
)

TRAINING_LABELS = statement(
    shared.MODELLED_NESTED,
    "SELECT split, match_id_hash, game_mode, targets.radiant_win::INT AS label FROM matches",
)

SIDE_SUMS = statement(
    shared.ALL_NESTED,
    shared.NESTED_PLAYERS,
    f"""
    SELECT split, match_id_hash, side,
        {each("coalesce(sum({name}), 0)::{type} AS {name}_sum", STATISTICS)}
    FROM matches CROSS JOIN unnest(['r', 'd']) AS t(side)
    LEFT JOIN seats USING (split, match_id_hash, side) GROUP BY ALL""",
)

SIDE_DIFFERENCES = statement(
    shared.MODELLED_NESTED,
    shared.NESTED_PLAYERS,
    shared.differences(STATISTICS),
    """
    SELECT differences.* EXCLUDE (split), targets.radiant_win
    FROM differences JOIN matches USING (split, match_id_hash) WHERE split = 'train'""",
)


def _side_sums_sql(side: str) -> str:
    sum_template = f"coalesce(sum({{name}}) FILTER (side = '{side}'), 0)::{{type}}"
    return each(f"{sum_template} AS {{name}}_sum_{side}", SCALAR_STATISTICS)


ASSEMBLE_FEATURE_BLOCKS = statement(
    shared.MODELLED_FLAT,
    shared.FLAT_PLAYERS,
    f"""
    SELECT match_id_hash, {_side_sums_sql("r")}, {_side_sums_sql("d")}, {", ".join(shared.PASSTHROUGH_COLUMNS)},
        radiant_win
    FROM matches JOIN seats USING (split, match_id_hash)
    JOIN (SELECT DISTINCT match_id_hash, radiant_win FROM train_targets) USING (match_id_hash)
    WHERE split = 'train' GROUP BY ALL""",
)
