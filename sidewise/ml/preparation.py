"""Mean imputation and standardization using training set statistics.

MLlib's built-in stages are unsuitable: its imputer truncates means in integer columns and fails
on all-null columns, and its scaler divides by the sample standard deviation.
"""

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_contains, coalesce, col, zip_with

from sidewise.functions import sql
from sidewise.functions.arrays import constant_array, with_length_check, lookup_by_index
from sidewise.functions.numbers import nan_to_null
from sidewise.ml.stages import StageParam, Stage
from sidewise.operators.cells import (
    compute_means_and_scales,
    compute_moments,
    unpivot_numeric_columns,
    numeric_columns,
)


class MeanImputer(Stage, Estimator):
    """Computes the mean of the given numeric columns, ignoring nulls and NaN."""

    columns = StageParam("the columns to fill; all numeric ones if None")
    gaps_column = StageParam(
        "if set, a new column that marks the cells that were filled"
    )

    def _fit(self, dataset: DataFrame) -> "MeanImputerModel":
        columns = (
            numeric_columns(dataset) if self["columns"] is None else self["columns"]
        )
        means_by_position = dict(
            compute_moments(unpivot_numeric_columns(dataset, columns))
            .select("position", "mean")
            .collect()
        )
        means = {
            name: means_by_position.get(position)
            for position, name in enumerate(columns)
        }
        return MeanImputerModel(means=means, gaps_column=self["gaps_column"])


class MeanImputerModel(Stage, Model):
    """Imputes missing values with training means, as doubles. Drops columns that have no mean."""

    means = StageParam("the training mean of each column, None if it had no value")
    gaps_column = StageParam(
        "if set, a new column that marks the cells that were filled"
    )

    @property
    def filled_columns(self) -> list[str]:
        """The imputed columns, in the same order as the flags in ``gaps_column``."""
        return [name for name, mean in self["means"].items() if mean is not None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self["means"]
        value_exprs = {
            field.name: sql.normalize_missing(field) for field in dataset.schema
        }
        select_exprs = []
        for name, expr in value_exprs.items():
            if name not in means:
                select_exprs.append(sql.quote_identifier(name))
            elif means[name] is not None:
                select_exprs.append(
                    f"coalesce(double({expr}), {means[name]!r}D) AS {sql.quote_identifier(name)}"
                )
        if self["gaps_column"]:
            missing_flags = sql.array(
                f"{value_exprs[name]} IS NULL" for name in self.filled_columns
            )
            select_exprs.append(
                f"cast({missing_flags} AS array<boolean>) AS {sql.quote_identifier(self['gaps_column'])}"
            )
        return dataset.selectExpr(*select_exprs)

    def filled_cells(self, imputed_df: DataFrame, keep: list[str]) -> DataFrame:
        """Return the ``column_name`` and ``value`` of each cell flagged in ``gaps_column``."""
        flags_column = self["gaps_column"]
        names = self.filled_columns
        return (
            unpivot_numeric_columns(
                imputed_df.filter(array_contains(flags_column, True)),
                names,
                [*keep, flags_column],
            )
            .filter(col(flags_column)[col("position")])
            .select(
                *keep,
                lookup_by_index(names, "string", "position").alias("column_name"),
                "value",
            )
        )


class Standardizer(Stage, Estimator):
    """Fits imputation and scaling parameters for each element of ``features`` in one scan."""

    exempt = StageParam("positions that are filled, but neither centred nor scaled", ())

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        exempt_positions = set(self["exempt"])
        entries = [
            (
                {"centre": 0.0, "scale": 1.0, "gap": mean}
                if position in exempt_positions and mean is not None
                else {
                    "centre": mean,
                    "scale": scale,
                    "gap": None if mean is None else 0.0,
                }
            )
            for position, (mean, scale) in enumerate(compute_means_and_scales(dataset))
        ]
        return StandardizerModel(entries=entries)


class StandardizerModel(Stage, Model):
    """Standardizes vectors using the training mean and population standard deviation.

    Missing values are imputed with the mean, so they standardize to exactly 0. Constant features
    use a scale of 1. Features that were always missing in training are dropped.
    """

    entries = StageParam(
        "each entry's centre, scale and result for a gap; None if it is left out"
    )

    @property
    def kept_positions(self) -> list[int]:
        """The input vector positions of the features retained in the output."""
        return [
            i for i, entry in enumerate(self["entries"]) if entry["centre"] is not None
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def standardize(value: Column, entry: Column) -> Column:
            return coalesce(
                (nan_to_null(value) - entry["centre"]) / entry["scale"], entry["gap"]
            )

        entries = self["entries"]
        if not entries:
            return dataset.withColumn("features", constant_array([], "double"))
        entry_type = "struct<centre: double, scale: double, gap: double>"
        scaled = zip_with("features", constant_array(entries, entry_type), standardize)
        if any(entry["centre"] is None for entry in entries):
            scaled = array_compact(scaled)
        return dataset.withColumn(
            "features", with_length_check("features", len(entries), scaled)
        )
