"""Read and write raw matches as JSON Lines: ``train_matches.jsonl`` and ``test_matches.jsonl``.

Each path may be a single file or a directory of part files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sidewise.schema import SPLITS
from sidewise.session import map_concurrently
from sidewise.sources.locations import Location


def match_file_path(base_dir: Location, split: str) -> Location:
    """Return the location of a split's raw match file."""
    return base_dir / f"{split}_matches.jsonl"


def fingerprint_raw_files(input_dir: Location) -> str:
    """Return a fingerprint for detecting changes to the raw files of either split."""
    return "-".join(match_file_path(input_dir, split).fingerprint() for split in SPLITS)


def read_match_lines(input_dir: Location) -> DataFrame:
    """Read the unparsed lines of both splits into ``split`` and ``line`` columns."""
    train, test = (
        input_dir.spark.read.text(match_file_path(input_dir, split).path).select(
            lit(split).alias("split"), col("value").alias("line")
        )
        for split in SPLITS
    )
    return train.unionByName(test)


def export_match_lines(lines: DataFrame, output_dir: Location) -> None:
    """Write the ``line`` column to text files for each ``split``. Nulls become blank lines."""

    def write_split(split: str) -> None:
        split_lines = lines.filter(col("split") == split).select("line")
        split_lines.write.text(match_file_path(output_dir, split).path)

    map_concurrently(output_dir.spark, write_split, SPLITS)
