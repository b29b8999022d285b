"""Streaming jobs that score incoming matches and detect unseen categories."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, lit

from sidewise.operators.domains import unpivot_domains, text_domains
from sidewise.operators.joins import join_lookup
from sidewise.schema import MATCH_KEY, PROBABILITY_COLUMN
from sidewise.sources.locations import Location
from sidewise.streaming.jobs import StreamJob, create_append_job, create_snapshot_job


def prediction_stream(
    matches: DataFrame, model_path: str, folder: Location
) -> StreamJob:
    """Build a job that appends each match's win probability, using a fixed, saved pipeline."""
    scored_df = PipelineModel.load(model_path).transform(matches)
    return create_append_job(scored_df.select(MATCH_KEY, PROBABILITY_COLUMN), folder)


def unseen_category_stream(
    matches: DataFrame, train_df: DataFrame, folder: Location
) -> StreamJob:
    """Build a job that counts ``matches`` per hero, mode or item absent from the training data."""
    known_df = (
        unpivot_domains(train_df, text_domains(train_df))
        .select("domain", "value")
        .distinct()
    )
    distinct_values = {
        name: array_distinct(values) for name, values in text_domains(matches).items()
    }
    categories_df = unpivot_domains(matches, distinct_values).dropna()
    unseen_df = (
        join_lookup(
            categories_df,
            known_df.withColumn("known", lit(True)),
            ["domain", "value"],
            "left",
        )
        .filter(col("known").isNull())
        .groupBy("domain", "value")
        .agg(count("*").alias("matches"))
    )
    return create_snapshot_job(unseen_df, folder)
