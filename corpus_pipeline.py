"""Corpus pipeline: language filtering, line and near-dedup, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables.
All stages but the last preserve the input columns, including any extra ones, and empty input gives
empty output. ``run`` checkpoints each result to shared storage and reads it back, so losing an
executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from sidewise.llm.bpe import Tokenizer
from sidewise.llm.decontamination import drop_contaminated
from sidewise.llm.documents import read_documents, read_and_repartition
from sidewise.llm.jaccard import JaccardJoin
from sidewise.llm.language import fit_language_identifier
from sidewise.llm.line_dedup import drop_duplicate_chunks
from sidewise.session import new_scratch_path
from sidewise.sources.locations import Location
from sidewise.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop texts that match no known language.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` or id
    are classified like any other, and duplicate rows are all kept or all dropped.
    """
    return fit_language_identifier(docs).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents left empty.

    Null and empty texts pass through unchanged. Rows with the same id and text count as one
    document and are not deduplicated against each other.
    """
    return drop_duplicate_chunks(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows of the document with the smallest id in each near-duplicate cluster.

    Rows with a null id or no words belong to no cluster and are kept.
    """
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, token ids, token count and hashes of the token ids and decoded bytes.

    A null or empty text has no tokens.
    """
    return Tokenizer.load(spark).round_trip(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Intermediate outputs are deleted afterwards."""
    docs = read_documents(spark, sf_dir)
    output_path = new_scratch_path(spark, "corpus-tokens")
    *filter_stages, (_, final_stage) = STAGES
    with Location.temporary(spark, "corpus-stages") as staging_dir:
        for name, stage in filter_stages:
            stage(spark, docs, sf_dir).write.parquet((staging_dir / name).path)
            docs = read_and_repartition(staging_dir / name)
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
