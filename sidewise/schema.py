"""Match record schemas and the column names shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

MATCH_KEY = "match_id_hash"
OUTCOME_COLUMN = "radiant_win"
PROBABILITY_COLUMN = "radiant_win_prob"

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

SIDES = ("r", "d")
PLAYERS_PER_SIDE = 5

# Game mode excluded from training.
EXCLUDED_MODE = 16

# Scalar player fields, in export column order.
PLAYER_SCALARS = (
    "hero_id",
    "kills",
    "deaths",
    "assists",
    "denies",
    "gold",
    "lh",
    "xp",
    "health",
    "max_health",
    "max_mana",
    "level",
    "x",
    "y",
    "stuns",
    "creeps_stacked",
    "camps_stacked",
    "rune_pickups",
    "firstblood_claimed",
    "teamfight_participation",
    "towers_killed",
    "roshans_killed",
    "obs_placed",
    "sen_placed",
)
FRACTIONAL_SCALARS = ("max_mana", "x", "y", "stuns", "teamfight_participation")

# Metrics derived from a player's event logs and map fields.
METRICS = (
    "ability_level",
    "max_hero_hit",
    "purchase_count",
    "count_ability_use",
    "damage_dealt",
    "damage_received",
)

# Fields that can be summed per side: all except the hero ID and map coordinates.
SCALAR_STATISTICS = tuple(
    name for name in PLAYER_SCALARS if name not in ("hero_id", "x", "y")
)
STATISTICS = SCALAR_STATISTICS + METRICS

# Inventory IDs are item names with a prefix such as "item_".
ITEM_PREFIX_LENGTH = 5

# Consumable items, which are a weak signal of a side's strength.
CONSUMABLES = (
    "tango",
    "tpscroll",
    "bottle",
    "flask",
    "enchanted_mango",
    "clarity",
    "faerie_fire",
    "ward_observer",
    "ward_sentry",
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Log entries are only counted, so read them as strings to accept any JSON value.
_EVENT_LOG_TYPE = ArrayType(StringType())
_COUNT_MAP_TYPE = MapType(StringType(), LongType())
_SCALAR_TYPES = {
    name: DoubleType() if name in FRACTIONAL_SCALARS else LongType()
    for name in PLAYER_SCALARS
}

PLAYER_SCHEMA = _struct(
    **_SCALAR_TYPES,
    ability_upgrades=_EVENT_LOG_TYPE,
    max_hero_hit=_struct(value=LongType()),
    purchase_log=_EVENT_LOG_TYPE,
    ability_uses=_COUNT_MAP_TYPE,
    damage=_COUNT_MAP_TYPE,
    damage_taken=_COUNT_MAP_TYPE,
    hero_inventory=ArrayType(_struct(id=StringType())),
)

TARGETS_SCHEMA = _struct(
    game_time=LongType(),
    radiant_win=BooleanType(),
    duration=LongType(),
    time_remaining=LongType(),
    next_roshan_team=StringType(),
)

MATCH_SCHEMA = _struct(
    match_id_hash=StringType(),
    game_time=LongType(),
    game_mode=LongType(),
    lobby_type=LongType(),
    objectives=_EVENT_LOG_TYPE,
    chat=_EVENT_LOG_TYPE,
    players=ArrayType(PLAYER_SCHEMA),
    targets=TARGETS_SCHEMA,
)

# A raw line with its arrival sequence number and source export timestamp.
LINE_SCHEMA = "line_id bigint, split string, exported_at timestamp_ntz, line string"

PREDICTION_SCHEMA = _struct(match_id_hash=StringType(), radiant_win_prob=DoubleType())
