"""Incrementally upsert batches of raw lines into a stored table of matches."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from sidewise.operators.screening import parse_lines
from sidewise.operators.splits import is_train
from sidewise.operators.upserts import UpsertTable
from sidewise.schema import MATCH_KEY, LINE_SCHEMA, MATCH_SCHEMA
from sidewise.session import cached, repartition_small_scan
from sidewise.sources.locations import Location
from sidewise.sources.stored import StoredTable
from sidewise.sources.tables import create_local_dataframe

_KEY_COLUMNS = ("split", MATCH_KEY)
_VERSION_COLUMNS = ("exported_at", "line_id")


def whole_record(matches: DataFrame) -> list[Column | str]:
    """Return all non-key match columns, with ``targets`` set to null for test rows."""
    targets = when(is_train(matches), col("targets")).alias("targets")
    return [
        *(name for name in MATCH_SCHEMA.names if name not in (MATCH_KEY, "targets")),
        targets,
    ]


class MatchStore:
    """Store one row per split and key in ``matches``, and invalid lines in ``quarantine``.

    Each match uses the valid line with the latest ``exported_at``, with ties broken by the highest
    ``line_id``, so the result is independent of arrival order and batching. ``columns`` selects
    the columns to store for each match.
    """

    def __init__(
        self,
        base_dir: Location,
        columns: Callable[[DataFrame], list[Column | str]] = whole_record,
    ):
        self._columns = columns
        valid_df, invalid_df = _split_by_validity(
            self._parse(create_local_dataframe(base_dir.spark, [], LINE_SCHEMA))
        )
        table = StoredTable(base_dir / "matches", valid_df.schema)
        self.matches = UpsertTable(table, _KEY_COLUMNS, _VERSION_COLUMNS)
        self.quarantine = StoredTable(base_dir / "quarantine", invalid_df.schema)

    def merge(self, lines: DataFrame, batch_id: int | str) -> None:
        """Upsert the valid lines of a batch and quarantine the invalid ones.

        Retries are idempotent: an interrupted batch is completed and a committed batch is skipped.
        """
        if self.matches.table.has_batch(batch_id):
            return
        with cached(self._parse(repartition_small_scan(lines))) as parsed_df:
            valid_df, invalid_df = _split_by_validity(parsed_df)
            self.quarantine.append(invalid_df, batch_id)
            self.matches.upsert(valid_df, batch_id)

    def _parse(self, lines: DataFrame) -> DataFrame:
        parsed_df = parse_lines(lines).select(
            "split", *_VERSION_COLUMNS, "defect", "line", "record.*"
        )
        invalid_text = when(col("defect").isNotNull(), col("line")).alias("line")
        return parsed_df.select(
            *_KEY_COLUMNS,
            *_VERSION_COLUMNS,
            *self._columns(parsed_df),
            "defect",
            invalid_text
        )


def _split_by_validity(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = col("defect").isNull()
    return (
        parsed_df.filter(is_valid).drop("defect", "line"),
        parsed_df.filter(~is_valid).select(
            "split", *_VERSION_COLUMNS, "defect", "line"
        ),
    )


def split_into_batches(lines: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split lines into batches of roughly equal size by consecutive ``line_id`` ranges."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = lines.agg(percentile_approx("line_id", quantiles)).first()[0] or [0] * len(
        quantiles
    )
    cumulative_filters = [
        lit(False),
        *(col("line_id") <= bound for bound in bounds),
        lit(True),
    ]
    return [
        lines.filter(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]
