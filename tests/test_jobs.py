"""End-to-end job tests on small projects: reruns, failure recovery, reports and the CLI."""

import json
import logging

import pyarrow.parquet as pq
import pytest
from pytest import approx
from sidewise.operators.records import flatten_matches
from sidewise.plans import features
from sidewise.plans.blending import blend_latest
from sidewise.plans.end_to_end import run_pipeline
from sidewise.plans.features import FeatureSet, build_features, store_features
from sidewise.plans.merging import MatchStore, split_into_batches
from sidewise.schema import MATCH_KEY
from tests.made_up import heroes, lines, match, matches
from tests.support import collect_sorted_rows, stop


def _make_match_record(index: int, **fields) -> dict:
    won = index % 2 == 0
    return match(
        f"m{index}", [{"gold": 100 * won + index, "hero_id": 1}], won=won, **fields
    )


def _write_raw_matches(root, split: str, records: list) -> None:
    (root / "data" / "raw").mkdir(parents=True, exist_ok=True)
    text = "".join(f"{json.dumps(record)}\n" for record in records)
    (root / "data" / "raw" / f"{split}_matches.jsonl").write_text(text)


def test_late_or_invalid_records_do_not_overwrite_existing_match(folder):
    store = MatchStore(folder)
    store.merge(lines(match("a", game_time=1), match("a", game_time=2), day=5), "first")
    store.merge(
        lines(match("a", game_time=3), match("b", game_time=4), first_id=2), "late"
    )
    store.merge(lines({MATCH_KEY: "a"}, first_id=4, day=9), "invalid")
    store.merge(lines({MATCH_KEY: "a"}, first_id=4, day=9), "invalid")
    assert collect_sorted_rows(store.matches.read(), MATCH_KEY, "game_time") == [
        ("a", 2),
        ("b", 4),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "line_id", "defect") == [
        (4, "bad_roster")
    ]


def test_retry_completes_failed_batch(folder, monkeypatch):
    store = MatchStore(folder)
    batch_df = lines(match("b"), "junk", first_id=1)
    store.merge(lines(match("a")), 0)
    monkeypatch.setattr(store.matches, "upsert", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        store.merge(batch_df, 1)
    assert collect_sorted_rows(store.matches.read(), MATCH_KEY) == [("a",)]
    MatchStore(folder).merge(batch_df, 1)
    assert collect_sorted_rows(store.matches.read(), MATCH_KEY) == [("a",), ("b",)]
    assert store.quarantine.read().count() == 1


def test_batches_cover_all_lines_in_arrival_order():
    batches = [
        collect_sorted_rows(batch_df, "line_id")
        for batch_df in split_into_batches(lines(*"abcdefghi"), 3)
    ]
    assert batches == [[(n,) for n in range(start, start + 3)] for start in (0, 3, 6)]
