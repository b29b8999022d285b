"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality, toxic), and return one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    transform,
)

from sidewise.llm.bpe import Tokenizer
from sidewise.llm.decontamination import mark_contaminated
from sidewise.llm.documents import ID, read_documents
from sidewise.llm.jaccard import JaccardJoin
from sidewise.llm.language import fit_language_identifier
from sidewise.llm.licenses import scan_licenses
from sidewise.llm.line_dedup import dedup_lines
from sidewise.llm.quality import CoTraining
from sidewise.llm.secrets import RULES, scan_secrets
from sidewise.llm.surrogates import replace_entities
from sidewise.sources.tables import read_table

SURROGATE_KEY_SETTING = "spark.sidewise.surrogates.secret"
# For demos only: anyone who knows the key can verify guesses of the original values.
DEMO_KEY = "sidewise trial key"


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_KEY)
    return replace_entities(read_documents(spark, data_dir), key.encode())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the 25% excluded from training."""
    docs = read_documents(spark, data_dir)
    is_holdout = (crc32(col(ID).cast("string")) % 4).eqNullSafe(2)
    predictions = fit_language_identifier(docs.filter(~is_holdout)).identify(docs)
    return predictions.select(
        ID, is_holdout.alias("held_out"), *predictions.columns[1:]
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, range and labels of base license phrases, plus all labels and a score."""
    return (
        scan_licenses(read_documents(spark, data_dir))
        .summary()
        .select(
            ID,
            "n_words",
            array_size("phrase_starts").cast("long").alias("n_base"),
            array_min("phrase_starts").cast("long").alias("first_word"),
            array_max("phrase_starts").cast("long").alias("last_word"),
            array_join("phrase_labels", ",").alias("base_labels"),
            array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of plaintext secrets, plus all spans, including encoded ones."""
    plaintext = F.filter("findings", lambda finding: array_size(finding.codecs) == 0)

    def count_plaintext(kind: str) -> Column:
        return array_size(
            F.filter(plaintext, lambda finding: finding.kind == kind)
        ).cast("long")

    def format_spans(findings: Column | str) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        ID,
        *(count_plaintext(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        (array_size("findings") - array_size(plaintext))
        .cast("long")
        .alias("n_encoded"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return (
        Tokenizer.load(spark)
        .round_trip(read_documents(spark, data_dir))
        .drop("token_ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that already appeared earlier in the corpus."""
    deduplicated = dedup_lines(read_documents(spark, data_dir))
    return deduplicated.withColumn("n_removed", array_size("removed_lines"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different names and numbers."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contaminated(read_documents(spark, data_dir), benchmark)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag whether to ``keep`` it."""
    labels = read_table(spark, data_dir, "labels")
    scores = CoTraining(targets=("quality", "toxic")).score(
        read_documents(spark, data_dir), labels
    )
    return scores.withColumn(
        "keep", (scores.quality_score >= 0.5) & (scores.toxic_score <= 0.5)
    )
