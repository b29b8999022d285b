"""Pipeline stages that encode matches, in nested or wide format, as feature vectors."""

from itertools import groupby

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    col,
    concat,
    lit,
    transform,
    when,
)

from sidewise.functions import sql
from sidewise.ml.stages import StageParam, Stage
from sidewise.operators.catalog import (
    COUNT_FAMILIES,
    CountFamily,
    Feature,
    FeatureTable,
    fit_catalog,
)
from sidewise.operators.categories import LEGACY_ANCHOR_SEAT, LEGACY_MIN_HERO_ID
from sidewise.operators.domains import text_domains
from sidewise.operators.records import MATCH_FEATURES
from sidewise.operators.rosters import detect_player_layout
from sidewise.operators.sides import difference_column_name, difference_vector
from sidewise.schema import MATCH_KEY, SIDES


class SideDifferences(Stage, Transformer):
    """Encodes each match as a vector of the differences between its sides."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(
            *_passthrough_columns(dataset), difference_vector(dataset).alias("features")
        )


class FeatureEncoder(Stage, Estimator):
    """Fits the feature catalog of heroes, modes and items.

    Given both splits, it takes heroes and modes from the train split only, and items from both.
    """

    min_hero_id = StageParam("if set, heroes with a smaller id get no feature")
    anchor_seat = StageParam(
        "if set, a side's item counts are null unless this seat holds an item"
    )

    @classmethod
    def legacy(cls) -> "FeatureEncoder":
        """Create an encoder that reproduces the gaps in legacy feature tables, for comparison."""
        return cls(min_hero_id=LEGACY_MIN_HERO_ID, anchor_seat=LEGACY_ANCHOR_SEAT)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        catalog = fit_catalog(dataset, self["min_hero_id"])
        return FeatureEncoderModel(features=catalog, anchor_seat=self["anchor_seat"])


class FeatureEncoderModel(Stage, Model):
    """Encodes matches with a fixed, ordered set of features, without a shuffle.

    Heroes, modes and items that are not in the catalog are ignored.
    """

    features = StageParam("name and family of each entry of the vector")
    anchor_seat = StageParam(
        "if set, a side's item counts are null unless this seat holds an item"
    )

    @property
    def catalog(self) -> list[Feature]:
        """The features of the output vector, in order."""
        return [Feature(*feature) for feature in self["features"]]

    def feature_table(self, matches: DataFrame) -> FeatureTable:
        """Return the feature vectors of ``matches`` together with their catalog."""
        return FeatureTable(self.transform(matches), self.catalog)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dense_names = [feature.name for feature in self.catalog if not feature.is_count]
        vocabulary = [feature.name for feature in self.catalog if feature.is_count]
        expressions = _dense_feature_expressions(dataset)
        conditions = self._conditions(dataset)
        encoded = dataset.select(
            *_passthrough_columns(dataset),
            F.expr(
                sql.array(f"double({expressions[name]})" for name in dense_names)
            ).alias("dense"),
            _count_feature_names(dataset).alias("held"),
            *(condition.alias(family) for family, condition in conditions.items()),
        )
        if vocabulary:
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "held", "counts"
            )
            encoded = vectorizer.transform(encoded).withColumn(
                "counts", vector_to_array("counts")
            )

        segments, offsets = [], {"dense": 0, "counts": 0}
        for family, group in groupby(feature.family for feature in self.catalog):
            source_col = "counts" if family in COUNT_FAMILIES else "dense"
            length = len(list(group))
            segment = F.slice(source_col, offsets[source_col] + 1, length)
            if family in conditions:
                segment = when(col(family), segment).otherwise(
                    array_repeat(lit(None), length)
                )
            segments.append(segment)
            offsets[source_col] += length
        return encoded.select(
            *_passthrough_columns(dataset), concat(*segments).alias("features")
        )

    def _conditions(self, matches: DataFrame) -> dict[str, Column]:
        """Map each conditional feature family to the condition under which it is populated."""
        if (
            self["anchor_seat"] is None
            or "items" not in (layout := detect_player_layout(matches)).fields
        ):
            return {}
        return {
            f"item_{side}": layout.holds_item(side, self["anchor_seat"])
            for side in SIDES
        }


def encode_features(
    matches: DataFrame, encoder: FeatureEncoder | None = None
) -> FeatureTable:
    """Fit an encoder on ``matches`` and return their feature table."""
    return (encoder or FeatureEncoder()).fit(matches).feature_table(matches)


def _passthrough_columns(matches: DataFrame) -> list[str]:
    return [name for name in ("split", MATCH_KEY, "label") if name in matches.columns]


def _dense_feature_expressions(matches: DataFrame) -> dict[str, str]:
    """Return SQL for side differences and match features, reusing a wide table's match columns."""
    layout = detect_player_layout(matches)
    columns = set(matches.columns)
    expressions = {
        name: name if name in columns else expr for name, expr in MATCH_FEATURES
    }
    return expressions | {
        difference_column_name(s): layout.difference(s) for s in layout.statistics
    }


def _count_feature_names(matches: DataFrame) -> Column:
    """Return an array with the count feature name of every hero, mode and item in a match."""
    domains = text_domains(matches)

    def feature_names(family: CountFamily) -> Column:
        prefix = lit(family.prefix)
        suffix = lit(family.suffix)
        return transform(
            domains[family.domain], lambda value: concat(prefix, value, suffix)
        )

    name_arrays = [
        feature_names(family)
        for family in COUNT_FAMILIES.values()
        if family.domain in domains
    ]
    return array_compact(concat(*name_arrays))
