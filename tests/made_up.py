"""Synthetic matches and tables for tests, including deliberate edge cases and corrupt records."""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sidewise.schema import (
    FRACTIONAL_SCALARS,
    MATCH_KEY,
    LINE_SCHEMA,
    MATCH_SCHEMA,
    PLAYER_SCALARS,
    PROBABILITY_COLUMN,
)
from tests.support import NAN, make_df

START_TIME = datetime(2024, 3, 1)

_MATCH_ARROW_SCHEMA = to_arrow_schema(MATCH_SCHEMA)
_NUM_PART_FILES = 3
_HEROES = [1, 9, 10, 10, 11, 100, -3]
_ITEMS = [
    "item_blade",
    "item_Blade",
    "item_blade ",
    "item_tango",
    "item_Tango",
    "item_flask",
    "item_",
    "n/a",
    "item_a.b `c`",
    "item_it's \"\\",
    "ítem_épée",
    "😀😀😀😀😀😀",
    "item_￮",
    None,
]


def make_player_with_items(*item_ids: str | None, **fields: Any) -> dict:
    """Build a player record with the given inventory items."""
    return {"hero_inventory": [{"id": item_id} for item_id in item_ids], **fields}


def match(
    key: str | None, r: Sequence = (), d: Sequence = (), won: Any = None, **fields
) -> dict:
    """Build a match record, padding Radiant (`r`) and Dire (`d`) to five players each with empty records."""
    players = [player for team in (r, d) for player in [*team, *[{}] * (5 - len(team))]]
    targets = {} if won is None else {"targets": {"radiant_win": won}}
    return {MATCH_KEY: key, "players": players, **targets, **fields}


def heroes(*hero_ids: int | None) -> list[dict]:
    """Build player records with only `hero_id` set."""
    return [{"hero_id": hero_id} for hero_id in hero_ids]


def matches(*records: dict) -> DataFrame:
    """Create a DataFrame from nested match records."""
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, _MATCH_ARROW_SCHEMA)
    )


def lines(
    *texts: dict | str | None, split: str = "train", first_id: int = 0, day: int = 0
):
    """Create a DataFrame of raw lines with consecutive IDs."""
    rows = [
        (
            line_id,
            split,
            START_TIME + timedelta(day),
            json.dumps(t) if isinstance(t, dict) else t,
        )
        for line_id, t in enumerate(texts, first_id)
    ]
    return make_df(LINE_SCHEMA, *rows)


def random_match(rng: random.Random, key: str, split: str = "train") -> dict:
    """Generate a match record with random nulls at every nesting level. The team with more gold tends to win."""

    def maybe_null(value: Any) -> Any:
        return None if rng.random() < 0.07 else value

    def make_counts() -> dict | None:
        return maybe_null(
            {name: maybe_null(rng.randrange(50)) for name in "abc"[: rng.randrange(4)]}
        )

    def make_player() -> dict:
        is_test = split == "test"
        items = rng.choices(_ITEMS + ["item_novel"] * is_test, k=rng.randrange(4))
        return {
            **{name: maybe_null(rng.randrange(-2, 30)) for name in PLAYER_SCALARS},
            **{
                f: maybe_null(rng.choice([NAN, 0.0, rng.uniform(-5, 90)]))
                for f in FRACTIONAL_SCALARS
            },
            "hero_id": maybe_null(
                rng.choice([*_HEROES, 7 + is_test, rng.randrange(300)])
            ),
            "gold": maybe_null(rng.randrange(5000)),
            "roshans_killed": 0,
            "sen_placed": rng.choice([127, 3]) if is_test else None,
            "obs_placed": rng.choice([0, 127]),
            "ability_upgrades": maybe_null([maybe_null("up")] * rng.randrange(4)),
            "max_hero_hit": maybe_null(
                {"value": maybe_null(int(rng.paretovariate(1.2)))}
            ),
            "purchase_log": maybe_null(["buy"] * int(rng.paretovariate(2))),
            "ability_uses": make_counts(),
            "damage": make_counts(),
            "damage_taken": make_counts(),
            "hero_inventory": maybe_null([maybe_null({"id": item}) for item in items]),
        }

    players = [
        maybe_null(make_player()) for _ in range(rng.choice([10] * 12 + [0, 3, 7, 12]))
    ]
    gold = [(player or {}).get("gold") or 0 for player in players]
    targets = {
        "game_time": maybe_null(rng.randrange(99)),
        "radiant_win": maybe_null(
            sum(gold[:5]) - sum(gold[5:10]) + rng.gauss(0, 3000) > 0
        ),
        "duration": maybe_null(rng.randrange(9999)),
        "time_remaining": maybe_null(rng.randrange(999)),
        "next_roshan_team": rng.choice([None, "Dire", " radiant ", "", 'a,"b"']),
    }
    return {
        MATCH_KEY: key,
        "game_time": maybe_null(rng.choice([32767, rng.randrange(4000)])),
        "game_mode": maybe_null(
            rng.choice([22, 22, 22, 2, 16, 3 if split == "train" else 23])
        ),
        "lobby_type": None if split == "train" else 7,
        "objectives": maybe_null(["{}"] * rng.randrange(5)),
        "chat": maybe_null([maybe_null("gg")] * rng.randrange(5)),
        "players": maybe_null(players),
        "targets": maybe_null(targets),
    }


def write_edge_case_tables(output_dir: Path) -> None:
    """Write a small version of every table, split into multiple Parquet part files to mimic cluster output."""
    rng = random.Random(7)
    train_keys = [
        "both",
        "Case",
        "case",
        " padded ",
        "ключ",
        *(f"m{n}" for n in range(165)),
    ]
    test_keys = [
        "both",
        "T1",
        "t1 ",
        'a,"b"',
        "#hash",
        "",
        *(f"t{n}" for n in range(30)),
    ]
    train = [random_match(rng, key) for key in train_keys]
    test = [random_match(rng, key, "test") for key in test_keys]
    targets = [
        {MATCH_KEY: record[MATCH_KEY], **record["targets"]}
        for record in train
        if record["targets"]
    ]
    submissions = _make_submissions(rng, test_keys)
    tables = {
        "train_matches": pa.Table.from_pylist(train, _MATCH_ARROW_SCHEMA),
        "test_matches": pa.Table.from_pylist(test, _MATCH_ARROW_SCHEMA).drop_columns(
            "targets"
        ),
        "train_features": _make_flat_table(train),
        "test_features": _make_flat_table(test),
        "train_targets": pa.Table.from_pylist(
            [
                *targets,
                *targets[:9],
                *targets[:1] * 60,
                {**targets[0], MATCH_KEY: "unknown"},
            ]
        ),
        "match_lines": _make_match_lines(rng),
        "submissions": submissions,
        "holdout_scores": _make_holdout_scores(rng, train_keys),
        "leaderboard": _make_leaderboard(
            rng, sorted(set(submissions["file_name"].to_pylist()))
        ),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(_NUM_PART_FILES):
            rows = table.take(list(range(part, len(table), _NUM_PART_FILES)))
            pq.write_table(
                rows, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _make_flat_table(records: list[dict]) -> pa.Table:
    columns = {MATCH_KEY: [record[MATCH_KEY] for record in records]}
    for name in ("game_time", "game_mode", "lobby_type"):
        columns[name] = pa.array([record[name] for record in records], pa.int64())
    for log in ("objectives", "chat"):
        columns[f"{log}_len"] = [
            None if r[log] is None else len(r[log]) for r in records
        ]
    for slot, prefix in enumerate(team + number for team in "rd" for number in "12345"):
        players = [
            ((record["players"] or []) + [None] * 10)[slot] or {} for record in records
        ]
        for name in PLAYER_SCALARS:
            data_type = pa.float64() if name in FRACTIONAL_SCALARS else pa.int64()
            columns[f"{prefix}_{name}"] = pa.array(
                [p.get(name) for p in players], data_type
            )
    return pa.table(columns)


def _make_match_lines(rng: random.Random) -> pa.Table:
    def make_line(key: str, split: str) -> str:
        return json.dumps(
            random_match(rng, key, split), ensure_ascii=rng.random() < 0.5
        )

    texts = [("train", make_line(f"m{n}", "train")) for n in [*range(70), 1, 2, 2, 3]]
    texts += [("test", make_line(f"m{n}", "test")) for n in [*range(60, 80), 61]]
    texts += texts[10:14] + [texts[20]] * 30
    valid_line = json.dumps(match("whole"))
    corrupt_lines = [
        None,
        "",
        "  ",
        "null",
        "3",
        f"[{valid_line}]",
        valid_line[:-9],
        f"{valid_line} x",
        valid_line * 2,
    ]
    invalid_records = [
        match(""),
        match(None),
        match(7),
        match("typo", game_time="5"),
        {MATCH_KEY: "alone"},
    ]
    texts += [
        ("train", text)
        for text in [
            *corrupt_lines,
            *map(json.dumps, invalid_records),
            f" {valid_line}\t",
        ]
    ]
    rng.shuffle(texts)
    return pa.table(
        {
            "line_id": [3 * i for i in range(len(texts))],
            "split": [split for split, _ in texts],
            "exported_at": [START_TIME + timedelta(rng.randrange(3)) for _ in texts],
            "line": [text for _, text in texts],
        }
    )


def _make_submissions(rng: random.Random, keys: list[str]) -> pa.Table:
    tags = ["LR", "XGB", "LGBM", "LR", "RF", "LGBM", "lr", "LR_tuned", "ENSEMBLE"]
    file_names = [
        f"submission_2024-03-{day:02d}_02_30_00_{tag}.csv"
        for day, tag in enumerate(tags, 7)
    ]
    file_names += [
        "submission_2024-04-31_00_00_00_LR.csv",
        "submission_2024-05-01_00_00_60_LR.csv",
        "submission_2024-05-01_24_00_01_LR.csv",
        "submission_2024-05-01_00_00_00_LR.csv.bak",
        "submission_2024-05-01_00_00_00_LR (copy).csv",
        "submission_2024-05-01_00_00_00_.csv",
        "old/submission_2024-05-01_00_00_00_LR.csv",
        "notes: [draft].txt",
        "..",
    ]
    rows = []
    for file_name in file_names:
        for key in [
            *rng.sample(keys, 30),
            *rng.sample(keys, 4),
            None,
            "unknown",
            "t2 ",
            "a\nb",
        ]:
            edge_case_value = rng.choice([None, NAN, -0.1, 1.5, 0.0, 1.0, 1e-300])
            rows.append(
                (
                    file_name,
                    key,
                    edge_case_value if rng.random() < 0.25 else rng.random(),
                )
            )
        rows += [rows[-20]] * 15
    rows += [("submission_2024-02-29_23_59_59_RF.csv", key, 0.5) for key in keys]
    rng.shuffle(rows)
    return pa.table(
        list(zip(*rows)), names=["file_name", MATCH_KEY, PROBABILITY_COLUMN]
    )


def _make_holdout_scores(rng: random.Random, keys: list[str]) -> pa.Table:
    scorers = {
        "LR": rng.random,
        "XGB": lambda: rng.choice([rng.random(), rng.random(), None, NAN, 1.2]),
        "LGBM": lambda: round(rng.random(), 1),
        "NB": lambda: rng.choice([0.0, -0.0, 1.0, 10.0 ** -rng.randrange(9)]),
        "lr": lambda: rng.gauss(0, 50),
        "broken": lambda: NAN,
    }
    holdouts = [[*rng.sample(keys, 40), "unknown"] for _ in range(4)] + [keys[7:8]]
    rows = [
        (key, model, split, score())
        for split, holdout in enumerate(holdouts)
        for key in holdout
        for model, score in scorers.items()
    ]
    table = pa.table(
        list(zip(*rows, *rows[:50])),
        names=[MATCH_KEY, "model", "split_no", PROBABILITY_COLUMN],
    )
    return table.set_column(2, "split_no", table["split_no"].cast(pa.int32()))


def _make_leaderboard(rng: random.Random, file_names: list[str]) -> pa.Table:
    uploads = [*file_names, *file_names, "submission_2024-01-01_00_00_00_GONE.csv"]
    return pa.table(
        {
            "file_name": uploads,
            "submitted_at": [START_TIME] * len(uploads),
            "public_score": [rng.choice([None, NAN, 0.7, 0.8]) for _ in uploads[1:]]
            + [0.99],
        }
    )
