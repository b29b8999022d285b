"""Data profiling queries: column statistics, value ranges and outliers."""

from pyspark.sql import DataFrame, SparkSession

from sidewise.functions.arrays import lookup_by_index
from sidewise.ml.encoding import encode_features
from sidewise.operators import outliers, profiling
from sidewise.operators.cells import unpivot_expressions, unpivot_numeric_columns
from sidewise.operators.downcasting import downcast
from sidewise.operators.records import explode_players
from sidewise.operators.sides import difference_columns
from sidewise.operators.splits import exclude_mode, union_splits
from sidewise.queries.inputs import load_nested_matches, create_scratch_folder
from sidewise.schema import MATCH_KEY, METRICS, STATISTICS
from sidewise.sources.stored import StoredTable
from sidewise.sources.tables import read_table

_EXPORT_TABLES = ("train_features", "test_features")


def summarize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type, missing and distinct counts, samples and entropy per column of the wide train table."""
    return profiling.summarize_table(
        read_table(spark, data_dir, "train_features"), MATCH_KEY
    )


def downcast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast and store the wide train table, and report the size reduction per column."""
    result = downcast(read_table(spark, data_dir, "train_features"))
    StoredTable(create_scratch_folder(spark, "downcast")).replace(result.table)
    return result.report


def compare_split_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing rates, means and distinct counts across splits, and count values unseen in train."""
    return profiling.compare_splits(
        *(read_table(spark, data_dir, name) for name in _EXPORT_TABLES)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing counts and approximate distinct counts per column for both splits."""
    tables = (read_table(spark, data_dir, name) for name in _EXPORT_TABLES)
    return union_splits(*map(profiling.approximate_profile, tables))


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, zero and distinct counts and entropy for each feature in the train split."""
    feature_table = encode_features(exclude_mode(load_nested_matches(spark, data_dir)))
    return profiling.profile_features(feature_table.training_part())


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count three-sigma outliers in each numeric column of the wide train table."""
    return outliers.outlier_report(read_table(spark, data_dir, "train_features"))


def outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the wide train matches whose gold difference is within three standard deviations of the mean."""
    matches = read_table(spark, data_dir, "train_features")
    gold_differences = matches.select(
        MATCH_KEY, "game_time", *difference_columns(matches, ["gold"])
    )
    return outliers.keep_inliers(gold_differences, "gold_diff")


def outliers_by_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per hero and statistic, using each hero's own mean and standard deviation."""
    players = explode_players(
        read_table(spark, data_dir, "train_matches"), ["hero_id", *STATISTICS]
    )
    cells = unpivot_numeric_columns(
        players.dropna(subset="hero_id"), STATISTICS, keep=["hero_id"]
    )
    counts = outliers.outlier_counts(cells, ["hero_id", "position"])
    named_counts = counts.withColumn(
        "position", lookup_by_index(STATISTICS, "string", "position")
    )
    return named_counts.withColumnRenamed("position", "statistic")


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust range for each player metric by three-sigma clipping until convergence."""
    players = explode_players(read_table(spark, data_dir, "train_matches"), METRICS)
    trimmed = outliers.trim_until_stable(unpivot_expressions(players, METRICS), METRICS)
    return trimmed.withColumnRenamed("name", "metric")
