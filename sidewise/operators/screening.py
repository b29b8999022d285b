"""Parse, validate and deduplicate raw JSON lines.

A line is rejected with the first reason that applies:

``malformed``   it is not exactly one JSON object matching the record schema
``no_key``      its match key is missing or empty
``bad_roster``  it does not have exactly ten players
``conflict``    another valid line in the same split has the same key but different text
``repeat``      it is an exact duplicate of an earlier line in the same split
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    schema_of_variant,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from sidewise.operators.joins import MAX_BROADCAST_ROWS, with_bloom_filter_flag
from sidewise.operators.records import flatten_matches
from sidewise.schema import MATCH_KEY, MATCH_SCHEMA, PLAYERS_PER_SIDE, SIDES
from sidewise.session import materialize, new_scratch_path
from sidewise.sources.tables import write_wide_table

KEPT = "kept"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ENVELOPE_SCHEMA = (
    StructType().add("records", ArrayType(MATCH_SCHEMA)).add("corrupt", "string")
)
_STRING_FIELDS_SCHEMA = (
    f"{MATCH_KEY} variant, targets struct<next_roshan_team: variant>, "
    "players array<struct<hero_inventory: array<struct<id: variant>>>>"
)
_NON_STRING_JSON_PATTERN = r"\A(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*)\z)"
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
_NUM_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class LineValidationResult:
    """The ``parsed`` lines, plus the IDs and verdicts of duplicates and conflicts (``surplus``).

    If ``is_small`` is true, ``surplus`` is broadcast. Otherwise a Bloom filter of its IDs is
    broadcast, and only lines that pass the filter are shuffled for the join. Nested records are
    never shuffled.
    """

    parsed: DataFrame
    surplus: DataFrame
    is_small: bool

    @property
    def verdicts(self) -> DataFrame:
        """The validation verdict for each input line."""
        return _select_verdicts(self.parsed.join(self._lookup, "line_id", "left"))

    @property
    def matches(self) -> DataFrame:
        """The valid, deduplicated matches in wide format."""
        records = self._valid.select("line_id", "split", "record.*")
        valid_df = self._sifted(flatten_matches(records, keep=["line_id"]))
        deduplicated_df = valid_df.filter("is_suspect").join(
            self._lookup, "line_id", "anti"
        )
        if not self.is_small:
            deduplicated_df = deduplicated_df.unionByName(
                valid_df.filter("NOT is_suspect")
            )
        return deduplicated_df.drop("line_id", "is_suspect")

    @property
    def rejected(self) -> DataFrame:
        """The rejection reason and raw text of each rejected line."""
        invalid_df = self.parsed.filter(col("defect").isNotNull()).withColumn(
            "verdict", lit(None)
        )
        duplicates_df = (
            self._sifted(self._valid).filter("is_suspect").join(self._lookup, "line_id")
        )
        return _select_verdicts(invalid_df, "line").union(
            _select_verdicts(duplicates_df, "line")
        )

    @property
    def _valid(self) -> DataFrame:
        return self.parsed.filter(col("defect").isNull())

    @property
    def _lookup(self) -> DataFrame:
        return broadcast(self.surplus) if self.is_small else self.surplus.hint("merge")

    def _sifted(self, lines: DataFrame) -> DataFrame:
        if self.is_small:
            return lines.withColumn("is_suspect", lit(True))
        return with_bloom_filter_flag(lines, self.surplus, "line_id", "is_suspect")


def parse_lines(lines: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """Parse each ``line`` into a ``record`` column and add ``defect``, null for valid lines.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, each
    line is wrapped in an array and must parse as exactly one element between two sentinel records
    derived from its hash.

    ``NaN`` is not valid JSON, but some writers emit it unquoted for missing numbers. It is read as
    null if ``nan_as_null`` is true; otherwise the line is marked as malformed.
    """
    json_text = col("line")
    if nan_as_null:
        without_nan = regexp_replace(json_text, _UNQUOTED_NAN_PATTERN, "$1null")
        json_text = when(json_text.contains("NaN"), without_nan).otherwise(json_text)
    sentinel_key = xxhash64("line").cast("string")
    sentinel = concat(lit(f'{{"{MATCH_KEY}":"'), sentinel_key, lit('"}'))
    elements = concat(sentinel, lit(","), json_text, lit(","), sentinel)
    envelope = concat(lit('{"records":['), elements, lit("]}"))
    # The generator blocks predicate pushdown, which would duplicate the expensive JSON parsing.
    parsed_df = lines.select(
        "*", inline(array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)))
    )

    start_sentinel, record, end_sentinel = (get("records", index) for index in range(3))
    is_well_formed = (
        col("corrupt").isNull()
        & start_sentinel[MATCH_KEY].eqNullSafe(sentinel_key)
        & record.isNotNull()
        & end_sentinel[MATCH_KEY].eqNullSafe(sentinel_key)
    )
    defect = (
        when(
            ~is_well_formed | _has_string_type_mismatch(json_text, record), "malformed"
        )
        .when(coalesce(record[MATCH_KEY], lit("")) == "", "no_key")
        .when(
            ~array_size(record["players"]).eqNullSafe(len(SIDES) * PLAYERS_PER_SIDE),
            "bad_roster",
        )
    )
    return parsed_df.select(
        *lines.columns, record.alias("record"), defect.alias("defect")
    )


def validate_lines(
    lines: DataFrame,
    strict: bool = False,
    nan_as_null: bool = True,
    stage: str | None = None,
) -> LineValidationResult:
    """Validate every ``line`` in each ``split``, adding a ``line_id`` column if it is missing.

    Lines are parsed once into a staging table at ``stage``, a new path that defaults to a location
    in the shared scratch directory. Only keys and digests are shuffled to find duplicates and
    conflicts. If ``strict`` is true, an invalid line raises ``ValueError``.
    """
    spark = lines.sparkSession
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", monotonically_increasing_id())
    parsed_df = parse_lines(lines.select("line_id", "split", "line"), nan_as_null)
    parsed_df = parsed_df.withColumn("digest", unhex(sha2("line", 256)))
    stage = stage or new_scratch_path(spark, "parsed-lines")
    write_wide_table(parsed_df, stage, filtered_by=["split", "defect"])
    parsed_df = spark.read.schema(parsed_df.schema).parquet(stage)
    if strict and (
        invalid_row := parsed_df.filter(col("defect").isNotNull())
        .drop("record")
        .first()
    ):
        raise ValueError(
            f"Invalid {invalid_row.split} line ({invalid_row.defect}): {invalid_row.line!r:.200}"
        )

    duplicates_df = materialize(
        _find_duplicates_and_conflicts(parsed_df.filter(col("defect").isNull()))
    )
    return LineValidationResult(
        parsed_df, duplicates_df, duplicates_df.count() <= MAX_BROADCAST_ROWS
    )


def _select_verdicts(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    has_key = col("defect").isNull() | (col("defect") == "bad_roster")
    return validated_df.select(
        "line_id",
        "split",
        when(has_key, col("record")[MATCH_KEY]).alias(MATCH_KEY),
        coalesce("defect", "verdict", lit(KEPT)).alias("verdict"),
        *extra_columns,
    )


def _find_duplicates_and_conflicts(valid_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and ``verdict`` of valid lines rejected as duplicates or conflicts.

    Both the aggregation and the join back to the lines are salted to handle key skew, so each
    task processes only a small fraction of the rows for a hot key.
    """
    salt = pmod(xxhash64("line_id"), lit(_NUM_SALT_BUCKETS)).alias("salt")
    salted_df = valid_df.select(
        "line_id", "split", f"record.{MATCH_KEY}", "digest", salt
    )
    bucket_stats = salted_df.groupBy("split", MATCH_KEY, "salt").agg(
        F.min("line_id").alias("first_id"),
        F.max("line_id").alias("last_id"),
        F.min("digest").alias("low"),
        F.max("digest").alias("high"),
    )
    key_window = Window.partitionBy("split", MATCH_KEY)
    duplicate_keys = bucket_stats.select(
        "split",
        MATCH_KEY,
        "salt",
        F.min("first_id").over(key_window).alias("first_id"),
        F.max("last_id").over(key_window).alias("last_id"),
        (F.min("low").over(key_window) != F.max("high").over(key_window)).alias(
            "texts_differ"
        ),
    ).filter(col("first_id") != col("last_id"))

    is_duplicate = col("line_id") != col("first_id")
    verdict = when(col("texts_differ"), "conflict").when(is_duplicate, "repeat")
    joined_df = salted_df.join(duplicate_keys, ["split", MATCH_KEY, "salt"])
    return joined_df.select("line_id", verdict.alias("verdict")).dropna()


def _has_string_type_mismatch(line: Column, record: Column) -> Column:
    """Check whether a string field contains a JSON number, boolean, array or object.

    The parser coerces these values to their JSON text. Only the rare lines with a string that
    looks like such a value are parsed again to check the actual types.
    """

    def any_string_field(
        match: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        in_inventory = exists(
            match["players"],
            lambda player: exists(player["hero_inventory"]["id"], predicate),
        )
        return (
            predicate(match[MATCH_KEY])
            | predicate(match["targets"]["next_roshan_team"])
            | in_inventory
        )

    needs_type_check = any_string_field(
        record, lambda text: text.rlike(_NON_STRING_JSON_PATTERN)
    )
    has_mismatch = any_string_field(
        from_json(line, _STRING_FIELDS_SCHEMA, _STRICT_JSON_OPTIONS),
        lambda value: ~schema_of_variant(value).isin("STRING", "VOID"),
    )
    return when(needs_type_check, has_mismatch)
