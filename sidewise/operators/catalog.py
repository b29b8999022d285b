"""Feature tables: a ``features`` vector per match, and a catalog that names its elements.

Feature names are derived from the data and may differ only in case. Spark column names are
case-insensitive, so feature names are stored in the catalog instead of the schema.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sidewise.functions import sql
from sidewise.functions.arrays import constant_array, with_length_check, lookup_by_index
from sidewise.operators.categories import sort_distinct_as_text
from sidewise.operators.cells import unpivot_vector
from sidewise.operators.domains import MODE_DOMAIN, unpivot_domains, text_domains
from sidewise.operators.rosters import detect_player_layout
from sidewise.operators.sides import difference_column_name
from sidewise.operators.splits import get_key_columns, is_train
from sidewise.schema import SPLITS, TRAIN
from sidewise.sources.tables import collect_bounded, create_local_dataframe

# Match columns used directly as numeric features, in feature order.
MATCH_COLUMNS = ("lobby_type", "game_time", "objectives_len", "chat_len")


class CountFamily(NamedTuple):
    """A family of count features, one per domain value, named ``<prefix><value><suffix>``."""

    domain: str
    prefix: str
    suffix: str
    vocabulary_domains: tuple[str, ...]
    vocabulary_splits: tuple[str, ...]


COUNT_FAMILIES = {
    "hero_r": CountFamily("hero_r", "", "_r", ("hero_r", "hero_d"), (TRAIN,)),
    "hero_d": CountFamily("hero_d", "", "_d", ("hero_r", "hero_d"), (TRAIN,)),
    "mode": CountFamily(MODE_DOMAIN, "game_mode_", "", (MODE_DOMAIN,), (TRAIN,)),
    "item_r": CountFamily("item_r", "r_item_", "", ("item_r",), SPLITS),
    "item_d": CountFamily("item_d", "d_item_", "", ("item_d",), SPLITS),
}
FAMILY_ORDER = ("diff", "hero_r", "hero_d", "match", "mode", "item_r", "item_d")
SCALE_EXEMPT_FAMILIES = ("hero_r", "hero_d", "mode")


class Feature(NamedTuple):
    """Metadata for one element of a feature vector."""

    name: str
    family: str

    @property
    def is_count(self) -> bool:
        """Whether this is a hero, mode or item count, and therefore sparse."""
        return self.family in COUNT_FAMILIES

    def is_among(
        self,
        families: Collection[str] = (),
        names: Collection[str] = (),
        pattern: str | None = None,
    ) -> bool:
        """Return whether this feature matches ``families``, ``names`` or the regex ``pattern``."""
        matches_pattern = (
            pattern is not None and re.search(pattern, self.name) is not None
        )
        return self.family in families or self.name in names or matches_pattern


def build_dense_catalog(matches: DataFrame) -> list[Feature]:
    """Return the difference and match features, which need no vocabulary and hence no scan."""
    statistics = sort_distinct_as_text(detect_player_layout(matches).statistics)
    diff_features = [
        Feature(difference_column_name(name), "diff") for name in statistics
    ]
    return diff_features + [Feature(name, "match") for name in MATCH_COLUMNS]


def fit_catalog(matches: DataFrame, min_hero_id: int | None = None) -> list[Feature]:
    """Build the ordered feature catalog from a single scan of ``matches``.

    Values are sorted lexicographically within each family, so the order is deterministic.
    """
    domain_values = unpivot_domains(matches, text_domains(matches)).dropna().distinct()
    if min_hero_id is not None:
        is_hero = col("domain").startswith("hero_")
        domain_values = domain_values.filter(
            ~is_hero | (col("value").try_cast("bigint") >= min_hero_id)
        )
    distinct_rows = collect_bounded(domain_values, "distinct heroes, modes and items")
    catalog = build_dense_catalog(matches)
    for name, family in COUNT_FAMILIES.items():
        vocabulary = sort_distinct_as_text(
            value
            for split, domain, value in distinct_rows
            if split in family.vocabulary_splits and domain in family.vocabulary_domains
        )
        catalog += [
            Feature(family.prefix + value + family.suffix, name) for value in vocabulary
        ]
    return sorted(catalog, key=lambda feature: FAMILY_ORDER.index(feature.family))


def catalog_to_frame(spark: SparkSession, catalog: Iterable[Feature]) -> DataFrame:
    """Convert a catalog to a DataFrame, flagging the features that may be left unscaled."""
    rows = [
        (name, position, family, family in SCALE_EXEMPT_FAMILIES)
        for position, (name, family) in enumerate(catalog)
    ]
    schema = "feature string, position int, family string, scale_exempt boolean"
    return create_local_dataframe(spark, rows, schema)


def catalog_from_frame(df: DataFrame) -> list[Feature]:
    """Rebuild a catalog from the output of ``catalog_to_frame``."""
    rows = collect_bounded(df.select("position", "feature", "family"), "features")
    return [Feature(row.feature, row.family) for row in rows]


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with a ``features`` vector, and the catalog that describes the vector."""

    rows: DataFrame
    catalog: list[Feature]

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [feature.name for feature in self.catalog]

    def training_part(self) -> "FeatureTable":
        """Filter to the training split."""
        return FeatureTable(self.rows.filter(is_train(self.rows)), self.catalog)

    def positions(self, **filters: Collection[str] | str) -> list[int]:
        """Return the positions of the features matching ``filters`` (see ``Feature.is_among``)."""
        return [
            i for i, feature in enumerate(self.catalog) if feature.is_among(**filters)
        ]

    def keep(self, **filters: Collection[str] | str) -> "FeatureTable":
        """Keep only the features matching ``filters`` (see ``positions``)."""
        return self._take(self.positions(**filters))

    def drop(self, **filters: Collection[str] | str) -> "FeatureTable":
        """Drop the features matching ``filters`` (see ``positions``)."""
        return self._take(
            sorted(set(range(len(self.catalog))) - set(self.positions(**filters)))
        )

    def to_long(self) -> DataFrame:
        """Unpivot to one row per match and ``feature`` with its ``value``, omitting zero counts."""
        key_columns = get_key_columns(self.rows)
        is_count = lookup_by_index(
            [feature.is_count for feature in self.catalog], "boolean", "position"
        )
        return (
            unpivot_vector(self.rows, keep=key_columns)
            .filter(~(col("value").eqNullSafe(0) & is_count))
            .select(
                *key_columns,
                lookup_by_index(self.names, "string", "position").alias("feature"),
                "value",
            )
        )

    def to_wide(self) -> DataFrame:
        """Return one column per feature, adding ``#<position>`` to case-insensitive duplicates."""
        select_exprs = [
            sql.quote_identifier(name)
            for name in self.rows.columns
            if name != "features"
        ]
        used_names: set[str] = set()
        for position, name in enumerate(self.names):
            unique_name = f"{name}#{position}" if name.lower() in used_names else name
            used_names.add(unique_name.lower())
            select_exprs.append(
                f"features[{position}] AS {sql.quote_identifier(unique_name)}"
            )
        return self.rows.selectExpr(*select_exprs)

    def _take(self, positions: list[int]) -> "FeatureTable":
        selected_positions = set(positions)
        mask = constant_array(
            [i in selected_positions for i in range(len(self.catalog))], "boolean"
        )
        selected_features = F.filter("features", lambda _, position: mask[position])
        vector = with_length_check("features", len(self.catalog), selected_features)
        catalog = [self.catalog[position] for position in positions]
        return FeatureTable(self.rows.withColumn("features", vector), catalog)
