"""Readers, column helpers and the join key for the documents table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from sidewise.session import estimate_core_count
from sidewise.sources.locations import Location

ID = "doc_id"
TEXT = "text"

_SMALL_PART_BYTES = 16 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_and_repartition(Location(spark, data_dir) / "documents.parquet")


def read_and_repartition(table: Location) -> DataFrame:
    """Read a Parquet documents table, repartitioning if it is small with fewer files than cores."""
    docs = table.spark.read.parquet(table.path)
    cores = estimate_core_count(table.spark)
    needs_repartition = (
        table.size() < cores * _SMALL_PART_BYTES and len(docs.inputFiles()) < cores
    )
    return docs.repartition(cores, ID) if needs_repartition else docs


def text_or_empty(text: Column | str = TEXT) -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def document_key() -> Column:
    """Build a composite join and grouping key from the document ID and a hash of its text.

    Unlike the ID alone, the key is never null and distinguishes rows with the same ID but
    different text.
    """
    return struct(col(ID).alias(ID), xxhash64(TEXT).alias("text_hash"))
