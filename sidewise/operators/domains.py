"""Extract categorical values and compare them between the train and test splits.

A *domain* groups the columns that share a set of values: ``hero_r``, ``hero_d``, ``game_mode``,
``item_r`` and ``item_d``. The checks return reports and never raise on a mismatch.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)

from sidewise.operators.rosters import detect_player_layout
from sidewise.operators.splits import is_train
from sidewise.schema import SIDES, TEST, TRAIN
from sidewise.sources.tables import create_local_dataframe

Domains = Mapping[str, Column]

MODE_DOMAIN = "game_mode"


def hero_domains(matches: DataFrame) -> dict[str, Column]:
    """Return each side's hero ids as an array column, keyed by domain."""
    layout = detect_player_layout(matches)
    return {f"hero_{side}": layout.heroes(side) for side in SIDES}


def mode_domain() -> dict[str, Column]:
    """Return the game mode as an array column with one nullable element, keyed by domain."""
    return {MODE_DOMAIN: array("game_mode")}


def text_domains(matches: DataFrame) -> dict[str, Column]:
    """Return all domains, including items if present, with values cast to strings."""
    layout = detect_player_layout(matches)
    domains = hero_domains(matches) | mode_domain()
    if "items" in layout.fields:
        domains |= {f"item_{side}": layout.items(side) for side in SIDES}
    return {name: values.cast("array<string>") for name, values in domains.items()}


def unpivot_domains(matches: DataFrame, domains: Domains) -> DataFrame:
    """Explode the domain arrays into one ``split``, ``domain``, ``value`` row per element."""
    domain_structs = array(
        *(
            struct(lit(name).alias("domain"), v.alias("values"))
            for name, v in domains.items()
        )
    )
    split = when(is_train(matches), TRAIN).otherwise(TEST)
    return (
        matches.select(split.alias("split"), domain_structs.alias("pools"))
        .select("split", inline_outer("pools"))
        .select("split", "domain", explode("values").alias("value"))
    )


def domain_counts(matches: DataFrame, domains: Domains) -> DataFrame:
    """Count occurrences as ``n`` per split, domain and value, including null game modes."""
    long_df = unpivot_domains(matches, domains)
    return long_df.groupBy("split", "domain", "value").agg(count("*").alias("n"))


def compare_heroes(counts: DataFrame) -> DataFrame:
    """Report per side whether both splits have the same heroes, given ``domain_counts`` output."""
    in_train = col(TRAIN) > 0
    in_test = col(TEST) > 0
    sides_df = create_local_dataframe(
        counts.sparkSession,
        [(side, f"hero_{side}") for side in SIDES],
        "side string, domain string",
    )
    return (
        sides_df.join(_pivot_by_split(counts), "domain", "left")
        .groupBy("side")
        .agg(
            (count_if(in_train != in_test) == 0).alias("is_equal"),
            count_if(in_train).alias("train_heroes"),
            count_if(in_test).alias("test_heroes"),
            _collect_sorted_values(~in_test).alias("only_train"),
            _collect_sorted_values(~in_train).alias("only_test"),
        )
    )


def compare_modes(counts: DataFrame) -> DataFrame:
    """Return a one-row report of test modes unseen in training, given ``domain_counts`` output."""
    is_unseen = (col(TRAIN) == 0) & col("value").isNotNull()
    return _pivot_by_split(counts.filter(col("domain") == MODE_DOMAIN)).agg(
        (count_if(is_unseen) == 0).alias("is_subset"),
        _collect_sorted_values(is_unseen).alias("unseen_modes"),
        coalesce(F.sum(when(is_unseen, col(TEST))), lit(0)).alias("unseen_matches"),
        coalesce(F.sum(TEST), lit(0)).alias("test_rows"),
    )


def _pivot_by_split(counts: DataFrame) -> DataFrame:
    return counts.groupBy("domain", "value").agg(
        *(
            F.sum(when(col("split") == split, col("n")).otherwise(0)).alias(split)
            for split in (TRAIN, TEST)
        )
    )


def _collect_sorted_values(condition: Column) -> Column:
    return sort_array(collect_list(when(condition, col("value"))))
