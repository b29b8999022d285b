"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They use exploded rows, joins and pairwise comparisons. This is slow, but simple and
independent of the library's implementation.
"""

from collections.abc import Iterable, Sequence

from sidewise.schema import (
    CONSUMABLES,
    FRACTIONAL_SCALARS,
    PLAYER_SCALARS,
    SCALAR_STATISTICS,
    STATISTICS,
)

PLAYER_SLOTS = [(side, slot) for side in "rd" for slot in range(1, 6)]
MATCH_COLUMNS = ["game_time", "game_mode", "lobby_type", "objectives_len", "chat_len"]
PASSTHROUGH_COLUMNS = ["lobby_type", "game_time", "objectives_len", "chat_len"]


def statement(*parts: str) -> str:
    """Build a query from a sequence of CTEs followed by a final ``SELECT``."""
    return "WITH " + ",".join(parts[:-1]) + "\n" + parts[-1]


def each(template: str, names: Iterable[str]) -> str:
    """Format the template with each ``{name}`` and its SQL ``{type}``, and join with commas."""
    return ", ".join(
        template.format(
            name=name, type="DOUBLE" if name in FRACTIONAL_SCALARS else "BIGINT"
        )
        for name in names
    )


def differences(statistics: Sequence[str]) -> str:
    """Build the ``differences`` CTE: Radiant minus Dire totals from ``seats`` for each match."""
    diff_template = (
        "coalesce(sum(if(side = 'r', {name}, -{name})), 0)::{type} AS {name}_diff"
    )
    return f"""
    differences AS (
        SELECT split, match_id_hash, {each(diff_template, statistics)}
        FROM matches LEFT JOIN seats USING (split, match_id_hash)
        GROUP BY ALL
    )"""


def aucs(group_by: str) -> str:
    """Build the ``aucs`` CTE: the AUC per group of ``scored``, from all win/loss pairs."""
    return f"""
    tallies AS (
        SELECT {group_by}, score,
            count(score) FILTER (label = 1) AS wins, count(score) FILTER (label = 0) AS losses
        FROM scored GROUP BY ALL
    ),
    pairs AS (
        SELECT {group_by}, sum(w.wins * l.losses * if(w.score = l.score, 0.5, 1)::DOUBLE) AS won
        FROM tallies w JOIN tallies l USING ({group_by}) WHERE w.score >= l.score GROUP BY ALL
    ),
    aucs AS (
        SELECT {group_by}, wins, losses, won / nullif(wins * losses, 0) AS auc
        FROM (
            SELECT {group_by}, sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses
            FROM tallies GROUP BY ALL
        ) LEFT JOIN pairs USING ({group_by})
    )"""


def _union_splits_sql(table: str, train_condition: str = "true") -> str:
    return f"""
        SELECT 'train' AS split, * FROM train_{table} WHERE {train_condition}
        UNION ALL BY NAME SELECT 'test' AS split, * FROM test_{table}"""


_TRAINING_MODE_FILTER = "game_mode IS DISTINCT FROM 16"
_LOG_LENGTHS = "len(objectives) AS objectives_len, len(chat) AS chat_len"

# Variants of the ``matches`` CTE. MODELLED_* filters the excluded game mode out of train.
ALL_NESTED = (
    f"matches AS (SELECT *, {_LOG_LENGTHS} FROM ({_union_splits_sql('matches')}))"
)
MODELLED_NESTED = f"matches AS (SELECT *, {_LOG_LENGTHS} FROM ({_union_splits_sql('matches', _TRAINING_MODE_FILTER)}))"
ALL_FLAT = f"matches AS ({_union_splits_sql('features')})"
MODELLED_FLAT = f"matches AS ({_union_splits_sql('features', _TRAINING_MODE_FILTER)})"


def _player_scalars_sql(prefix: str) -> str:
    return each(
        f"if(isnan({prefix}{{name}}), NULL, {prefix}{{name}}) AS {{name}}",
        PLAYER_SCALARS,
    )


def _sum_map_values_sql(name: str) -> str:
    return f"if(p.{name} IS NULL, NULL, coalesce(list_sum(map_values(p.{name})), 0))::BIGINT"


NESTED_PLAYERS = f"""
    seats AS (
        SELECT split, match_id_hash,
            if(slot <= 5, 'r', 'd') AS side, ((slot - 1) % 5 + 1)::INT AS seat,
            {_player_scalars_sql("p.")},
            len(p.ability_upgrades) AS ability_level,
            p.max_hero_hit.value AS max_hero_hit,
            len(p.purchase_log) AS purchase_count,
            {_sum_map_values_sql("ability_uses")} AS count_ability_use,
            {_sum_map_values_sql("damage")} AS damage_dealt,
            {_sum_map_values_sql("damage_taken")} AS damage_received,
            [substr(held.id, 6) FOR held IN p.hero_inventory] AS items
        FROM (
            SELECT split, match_id_hash,
                unnest(players) AS p, generate_subscripts(players, 1) AS slot
            FROM matches
        )
        WHERE slot <= 10
    )"""

FLAT_PLAYERS = " seats AS ({})".format(
    " UNION ALL ".join(
        f"SELECT split, match_id_hash, '{side}' AS side, {_player_scalars_sql(f'{side}{slot}_')}, "
        "[]::VARCHAR[] AS items FROM matches"
        for side, slot in PLAYER_SLOTS
    )
)

NON_CONSUMABLE_ITEMS = f"""
    lasting_items AS (
        SELECT split, match_id_hash, side, item, count(*) AS n
        FROM (SELECT split, match_id_hash, side, unnest(items) AS item FROM seats)
        WHERE item NOT IN {CONSUMABLES}
        GROUP BY ALL
    )"""


def _features(statistics: Sequence[str]) -> str:
    """Build the ``catalog`` and ``feature_cells`` (dense values and non-zero counts) CTEs."""
    dense_columns = [f"{name}_diff" for name in statistics] + PASSTHROUGH_COLUMNS
    return f"""
    {differences(statistics)}, {NON_CONSUMABLE_ITEMS},
    catalog AS (
        SELECT feature, family, (row_number() OVER (ORDER BY place, token) - 1)::INT AS position
        FROM (
            SELECT 0 AS place, 'diff' AS family, token, token || '_diff' AS feature
            FROM unnest({list(statistics)}) AS t(token)
            UNION SELECT if(s = 'r', 1, 2), 'hero_' || s, hero_id::VARCHAR, hero_id || '_' || s
            FROM seats, unnest(['r', 'd']) AS t(s) WHERE split = 'train' AND hero_id IS NOT NULL
            UNION SELECT 3, 'match', list_position({PASSTHROUGH_COLUMNS}, name)::VARCHAR, name
            FROM unnest({PASSTHROUGH_COLUMNS}) AS t(name)
            UNION SELECT 4, 'mode', game_mode::VARCHAR, 'game_mode_' || game_mode
            FROM matches WHERE split = 'train' AND game_mode IS NOT NULL
            UNION SELECT if(side = 'r', 5, 6), 'item_' || side, item, side || '_item_' || item
            FROM lasting_items
        )
    ),
    feature_cells AS (
        SELECT * FROM (
            SELECT split, match_id_hash, unnest({dense_columns}) AS feature,
                unnest([{each("{name}::DOUBLE", dense_columns)}]) AS value
            FROM matches JOIN differences USING (split, match_id_hash)
            UNION ALL SELECT split, match_id_hash, hero_id || '_' || side, count(*)
            FROM seats GROUP BY ALL
            UNION ALL SELECT split, match_id_hash, 'game_mode_' || game_mode, 1 FROM matches
            UNION ALL SELECT split, match_id_hash, side || '_item_' || item, n FROM lasting_items
        ) SEMI JOIN catalog USING (feature)
    )"""


NESTED_FEATURES = f"{NESTED_PLAYERS}, {_features(STATISTICS)}"
FLAT_FEATURES = f"{FLAT_PLAYERS}, {_features(SCALAR_STATISTICS)}"

FULL_MATRIX = """
    matrix AS (
        SELECT split, match_id_hash, targets.radiant_win::INT AS label, feature, position,
            if(family IN ('diff', 'match'), value, coalesce(value, 0)) AS value
        FROM matches CROSS JOIN catalog
        LEFT JOIN feature_cells USING (split, match_id_hash, feature)
    )"""

FLAT_COLUMNS = MATCH_COLUMNS + [
    f"{side}{slot}_{name}" for side, slot in PLAYER_SLOTS for name in PLAYER_SCALARS
]

# ``cells``: the numeric columns of the wide ``matches``, unpivoted, with NaN replaced by null.
FLAT_CELLS = f"""
    cells AS (
        SELECT split, match_id_hash, column_name, if(isnan(cell), NULL, cell) AS value,
            if(substr(column_name, 4) IN {FRACTIONAL_SCALARS}, 'double', 'bigint') AS data_type
        FROM (
            SELECT split, match_id_hash, unnest({FLAT_COLUMNS}) AS column_name,
                unnest([{each("{name}::DOUBLE", FLAT_COLUMNS)}]) AS cell
            FROM matches
        )
    )"""

LABELS = """
    labels AS (
        SELECT DISTINCT match_id_hash, radiant_win::INT AS label
        FROM train_targets WHERE radiant_win IS NOT NULL
    )"""

# ``leads``: the side differences of the wide matches in long format, with labels where available.
FLAT_DIFFERENCES = f"""
    {MODELLED_FLAT}, {FLAT_PLAYERS}, {differences(SCALAR_STATISTICS)}, {LABELS},
    leads AS (
        SELECT split, match_id_hash, if(split = 'train', label, NULL) AS label,
            unnest({list(SCALAR_STATISTICS)}) AS feature,
            unnest([{each("{name}_diff::DOUBLE", SCALAR_STATISTICS)}]) AS value
        FROM differences LEFT JOIN labels USING (match_id_hash)
    )"""

# ``draws``: each ``training`` row repeated per holdout split, with a ``held_out`` flag.
HOLDOUT_SPLITS = """
    draws AS (
        SELECT split_no::INT AS split_no, match_id_hash, label,
            row_number() OVER (
                PARTITION BY split_no
                ORDER BY md5('0:' || split_no || ':' || match_id_hash), match_id_hash
            ) <= ceil(count(*) OVER (PARTITION BY split_no) / 10) AS held_out
        FROM training, range(10) AS t(split_no)
    )"""

_INTEGER_TYPES = ["BIGINT", "UBIGINT"]
_MAP_FIELDS = ["ability_uses", "damage", "damage_taken"]
_JSON_TYPES = {
    **dict.fromkeys(["match_id_hash", "targets.next_roshan_team"], ["VARCHAR"]),
    **dict.fromkeys(["game_time", "game_mode", "lobby_type"], _INTEGER_TYPES),
    **dict.fromkeys(
        ["targets.game_time", "targets.duration", "targets.time_remaining"],
        _INTEGER_TYPES,
    ),
    **dict.fromkeys(
        ["objectives", "chat", "players", "players[*].hero_inventory"], ["ARRAY"]
    ),
    **dict.fromkeys(
        ["players[*].ability_upgrades", "players[*].purchase_log"], ["ARRAY"]
    ),
    **dict.fromkeys(["targets", "players[*]", "players[*].max_hero_hit"], ["OBJECT"]),
    **{f"players[*].{name}": _INTEGER_TYPES for name in PLAYER_SCALARS},
    **{
        f"players[*].{name}": [*_INTEGER_TYPES, "DOUBLE"] for name in FRACTIONAL_SCALARS
    },
    **{f"players[*].{name}": ["OBJECT"] for name in _MAP_FIELDS},
    **{f"players[*].{name}.*": _INTEGER_TYPES for name in _MAP_FIELDS},
    "players[*].max_hero_hit.value": _INTEGER_TYPES,
    "players[*].hero_inventory[*]": ["OBJECT"],
    "players[*].hero_inventory[*].id": ["VARCHAR"],
    "targets.radiant_win": ["BOOLEAN"],
}


def _json_type_check_sql(path: str, allowed_types: list[str]) -> str:
    type_expr = f"json_type(object, '$.{path}')"
    return f"list_has_all({[*allowed_types, 'NULL']}, {type_expr if '*' in path else f'[{type_expr}]'})"


_PLAYER_JSON_SCHEMA = f"""{{
    {each('"{name}": "{type}"', PLAYER_SCALARS)}, {each('"{name}": "MAP(VARCHAR, BIGINT)"', _MAP_FIELDS)},
    "ability_upgrades": ["JSON"], "purchase_log": ["JSON"],
    "max_hero_hit": {{"value": "BIGINT"}}, "hero_inventory": [{{"id": "VARCHAR"}}]
}}"""
_MATCH_JSON_SCHEMA = f"""{{
    "match_id_hash": "VARCHAR", "game_time": "BIGINT", "game_mode": "BIGINT",
    "lobby_type": "BIGINT", "objectives": ["JSON"], "chat": ["JSON"],
    "players": [{_PLAYER_JSON_SCHEMA}], "targets": {{"radiant_win": "BOOLEAN"}}
}}"""

_NAN_TO_NULL_EXPR = r"""if(contains(line, 'NaN'), array_to_string([
    if(part = 'NaN', 'null', part)
    FOR part IN regexp_extract_all(line, '"(?:[^"\\]|\\.)*"|NaN|[^"N]+|.')
], ''), line)"""

# ``judged``: each raw line with its parsed fields, error (``defect``) and status (``verdict``).
VALIDATED_LINES = f"""
    parsed AS (
        SELECT line_id, split, exported_at, line, unnest(from_json(object, '{_MATCH_JSON_SCHEMA}')),
            json_type(object) = 'OBJECT'
            AND {" AND ".join(_json_type_check_sql(*rule) for rule in _JSON_TYPES.items())} AS fits
        FROM (
            SELECT *, {_NAN_TO_NULL_EXPR} AS plain, if(json_valid(plain), plain, 'null') AS object
            FROM match_lines
        )
    ),
    checked AS (
        SELECT *, {_LOG_LENGTHS}, CASE
            WHEN NOT fits THEN 'malformed'
            WHEN coalesce(match_id_hash, '') = '' THEN 'no_key'
            WHEN len(players) IS DISTINCT FROM 10 THEN 'bad_roster'
        END AS defect
        FROM parsed
    ),
    judged AS (
        SELECT *, CASE
            WHEN defect IS NOT NULL THEN defect
            WHEN min(line) OVER same_key <> max(line) OVER same_key THEN 'conflict'
            WHEN line_id > min(line_id) OVER same_key THEN 'repeat'
            ELSE 'kept'
        END AS verdict
        FROM checked WINDOW same_key AS (PARTITION BY split, match_id_hash, defect)
    )"""

KEPT_LINES = (
    f"{VALIDATED_LINES}, matches AS (SELECT * FROM judged WHERE verdict = 'kept')"
)

LATEST_LINES = f"""
    {VALIDATED_LINES},
    matches AS (
        SELECT * FROM judged WHERE defect IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY split, match_id_hash ORDER BY exported_at DESC, line_id DESC
        ) = 1
    )"""

# Check NaN explicitly: Parquet statistics ignore it, and DuckDB may use them to skip the range check.
IS_VALID_PROBABILITY = (
    "radiant_win_prob BETWEEN 0 AND 1 AND NOT isnan(radiant_win_prob)"
)

IS_RUN_FILE_NAME = (
    r"regexp_full_match(file_name, 'submission_\d{4}(-\d\d){2}(_\d\d){3}_\w+\.csv')"
)
MODEL_AND_RUN_TS = "file_name[32:-5] AS model, try_strptime(file_name[12:30], '%Y-%m-%d_%H_%M_%S') AS run_ts"

# All ``runs``, the latest per model (``newest``), and one value per file and match (``file_values``).
RUNS = f"""
    runs AS (
        SELECT file_name, {MODEL_AND_RUN_TS}, count(*) AS row_count
        FROM submissions WHERE {IS_RUN_FILE_NAME}
        GROUP BY file_name HAVING run_ts IS NOT NULL
    ),
    newest AS (SELECT * FROM runs QUALIFY run_ts = max(run_ts) OVER (PARTITION BY model)),
    file_values AS (
        SELECT file_name, match_id_hash, any_value(radiant_win_prob) AS value
        FROM submissions WHERE {IS_VALID_PROBABILITY} AND match_id_hash IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT radiant_win_prob) = 1
    )"""

LATEST_BLEND_RUNS = (
    "chosen AS (SELECT * FROM newest WHERE model IN ('LR', 'XGB', 'LGBM'))"
)

BLEND_SELECTED_RUNS = """
    SELECT match_id_hash, avg(value) AS radiant_win_prob, count(value)::INT AS models_used
    FROM test_matches
    LEFT JOIN (SELECT * FROM file_values SEMI JOIN chosen USING (file_name)) USING (match_id_hash)
    GROUP BY ALL"""

# ``log_odds``: naive Bayes for each ``split_no`` of ``bits``, which has one row per match and
# feature. ``held_out`` rows are scored; the rest are used for training.
NAIVE_BAYES = """
    chances AS (
        SELECT split_no, feature,
            count(*) FILTER (label = 1) AS wins, count(*) FILTER (label = 0) AS losses,
            (count(*) FILTER (is_on AND label = 1) + 1) / (wins + 2) AS if_won,
            (count(*) FILTER (is_on AND label = 0) + 1) / (losses + 2) AS if_lost
        FROM bits WHERE NOT held_out GROUP BY split_no, feature
    ),
    log_odds AS (
        SELECT split_no, match_id_hash, label,
            ln(nullif(max(wins), 0) / nullif(max(losses), 0))
            + sum(ln(if(is_on, if_won / if_lost, (1 - if_won) / (1 - if_lost)))) AS log_odds
        FROM bits LEFT JOIN chances USING (split_no, feature) WHERE held_out GROUP BY ALL
    )"""


def naive_bayes_predictions(source_table: str) -> tuple[str, ...]:
    """Return the CTEs and final ``SELECT`` that fit on labelled rows and score the test rows."""
    binarized_cte = f"""
    bits AS (
        SELECT 0 AS split_no, match_id_hash, label, feature, split = 'test' AS held_out,
            coalesce(
                value > avg(value) FILTER (label IS NOT NULL) OVER (PARTITION BY feature), false
            ) AS is_on
        FROM {source_table} QUALIFY count(value + label) OVER (PARTITION BY feature) > 0
    )"""
    final_select = "SELECT match_id_hash, 1 / (1 + exp(-log_odds)) AS radiant_win_prob FROM log_odds"
    return binarized_cte, NAIVE_BAYES, final_select
