"""Player-level expressions for matches in either nested or wide format.

All ten players are stored on the match row, so these expressions never require a shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    expr,
    flatten,
    lit,
)
from pyspark.sql.types import StructType

from sidewise.functions import sql
from sidewise.functions.arrays import without
from sidewise.schema import (
    CONSUMABLES,
    FRACTIONAL_SCALARS,
    ITEM_PREFIX_LENGTH,
    METRICS,
    PLAYER_SCALARS,
    PLAYERS_PER_SIDE,
    SIDES,
    STATISTICS,
)

PLAYER_FIELDS = (*PLAYER_SCALARS, *METRICS, "items")

# Fields not stored directly in the player record, mapped to (source field, SQL expression builder).
_DERIVED_FIELDS: dict[str, tuple[str, Callable[[str], str]]] = {
    "ability_level": ("ability_upgrades", sql.length),
    "max_hero_hit": ("max_hero_hit", lambda hit: f"{hit}.value"),
    "purchase_count": ("purchase_log", sql.length),
    "count_ability_use": ("ability_uses", sql.map_total),
    "damage_dealt": ("damage", sql.map_total),
    "damage_received": ("damage_taken", sql.map_total),
    "items": (
        "hero_inventory",
        lambda items: sql.drop_prefix_chars(f"{items}.id", ITEM_PREFIX_LENGTH),
    ),
}


def get_source_field(field: str) -> str:
    """Return the source field in the player record for one of ``PLAYER_FIELDS``."""
    return _DERIVED_FIELDS[field][0] if field in _DERIVED_FIELDS else field


def player_field_sql(player_expr: str, field: str) -> str:
    """Build SQL that extracts one of ``PLAYER_FIELDS`` from a player struct expression."""
    source_expr = f"{player_expr}.{get_source_field(field)}"
    if field in _DERIVED_FIELDS:
        return _DERIVED_FIELDS[field][1](source_expr)
    return sql.nan_to_null(source_expr) if field in FRACTIONAL_SCALARS else source_expr


class PlayerLayout(ABC):
    """Base class for accessing and aggregating player fields regardless of table layout."""

    fields: Sequence[str]

    @abstractmethod
    def seat_field(self, side: str, seat: int, field: str) -> str:
        """Build SQL for a player field at a 1-based seat, evaluating to null if missing."""

    @property
    def statistics(self) -> list[str]:
        """The fields in this table that can be summed per side."""
        return [field for field in STATISTICS if field in self.fields]

    def total(self, side: str, statistic: str) -> str:
        """Build SQL that sums a statistic for one side. Missing values and players count as 0."""
        return sql.total(self._side_fields(side, statistic))

    def difference(self, statistic: str) -> str:
        """Build SQL for the first side's total of a statistic minus the second side's."""
        return " - ".join(self.total(side, statistic) for side in SIDES)

    def heroes(self, side: str) -> Column:
        """Return an array of a side's non-null hero IDs."""
        return array_compact(expr(sql.array(self._side_fields(side, "hero_id"))))

    def items(self, side: str, excluded_items: Sequence[str] = CONSUMABLES) -> Column:
        """Return an array of a side's item names, preserving duplicates."""
        inventories = array_compact(expr(sql.array(self._side_fields(side, "items"))))
        return without(array_compact(flatten(inventories)), excluded_items)

    def holds_item(self, side: str, seat: int) -> Column:
        """Return a non-null boolean column indicating whether the player has any item."""
        inventory = array_compact(expr(self.seat_field(side, seat, "items")))
        return coalesce(array_size(inventory) > 0, lit(False))

    def _side_fields(self, side: str, field: str) -> list[str]:
        return [
            self.seat_field(side, seat, field)
            for seat in range(1, PLAYERS_PER_SIDE + 1)
        ]


class NestedPlayerLayout(PlayerLayout):
    """Players stored in an array, ordered by side. Elements past the last seat are ignored."""

    fields = PLAYER_FIELDS

    def seat_field(self, side: str, seat: int, field: str) -> str:
        return player_field_sql(
            f"get(players, {SIDES.index(side) * PLAYERS_PER_SIDE + seat - 1})", field
        )


class WidePlayerLayout(PlayerLayout):
    """Players stored in columns named ``<side><seat>_<field>``."""

    def __init__(self, schema: StructType):
        self._columns = {column.name: column for column in schema}
        self.fields = [
            field
            for field in PLAYER_FIELDS
            if player_column_name(SIDES[0], 1, field) in self._columns
        ]

    def seat_field(self, side: str, seat: int, field: str) -> str:
        return sql.normalize_missing(
            self._columns[player_column_name(side, seat, field)]
        )


def player_column_name(side: str, seat: int, field: str) -> str:
    """Return the column name for a player field in a wide table."""
    return f"{side}{seat}_{field}"


def detect_player_layout(matches: DataFrame) -> PlayerLayout:
    """Detect the player layout (nested or wide) from the DataFrame's schema."""
    return (
        NestedPlayerLayout()
        if "players" in matches.columns
        else WidePlayerLayout(matches.schema)
    )
