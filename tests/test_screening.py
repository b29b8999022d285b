"""Tests for raw line validation and deduplication. The corrupt lines are synthetic."""

import json
import re

import pytest

from sidewise.operators.joins import with_bloom_filter_flag
from sidewise.operators.screening import parse_lines, validate_lines
from sidewise.schema import MATCH_KEY
from tests.made_up import lines, match
from tests.support import NAN, physical_plan, collect_sorted_rows

VALID_MATCH_JSON = json.dumps(match("a"))

INVALID_RECORDS_BY_REASON = {
    "malformed": [
        *(
            None,
            "",
            "  ",
            "null",
            "12",
            '"text"',
            "[]",
            "{",
            VALID_MATCH_JSON[:-1],
            f"[{VALID_MATCH_JSON}]",
        ),
        *(
            f"{VALID_MATCH_JSON} trailing",
            f"{VALID_MATCH_JSON} {VALID_MATCH_JSON}",
            f"{VALID_MATCH_JSON},{VALID_MATCH_JSON}",
            f"{VALID_MATCH_JSON}]}}",
            f"{VALID_MATCH_JSON},",
        ),
        f'{VALID_MATCH_JSON}],"more":[{VALID_MATCH_JSON}',
        f'{VALID_MATCH_JSON}],"records":[{VALID_MATCH_JSON}',
        VALID_MATCH_JSON.replace('"', "'"),
        match("a", game_time="5"),
        match("a", game_time=""),
        match("a", game_time=1.5),
        match("a", game_time=2**70),
        match("a", chat="gg"),
        match("a", won="true"),
        match("a", targets=[]),
        match("a", targets={"next_roshan_team": 2}),
        match("a", r=[7]),
        match("a", r=[{"stuns": "NaN"}]),
        *(
            "NaN",
            VALID_MATCH_JSON[:-1] + ', "x": -NaN}',
            VALID_MATCH_JSON[:-1] + ', "x": Infinity}',
        ),
        match("a", d=[{"damage": {"creep": "lots"}}]),
        match("a", d=[{"max_hero_hit": {"value": True}}]),
        match("a", d=[{"hero_inventory": [{"id": {"name": "x"}}]}]),
        match(12),
        match("", game_mode=[]),
    ],
    "no_key": ["{}", match(None), match(NAN), match(""), {"MATCH_ID_HASH": "a"}],
    "bad_roster": [
        {MATCH_KEY: "a"},
        *({MATCH_KEY: "a", "players": [{}] * size} for size in (0, 9, 11)),
    ],
    None: [
        f" \t{VALID_MATCH_JSON} ",
        match(" "),
        match("12", r=[{"hero_inventory": [{"id": "true"}, {"id": None}, None]}]),
        match("a", r=[None] * 5, d=[{"stuns": 3}]),
        match("a", chat=[1, None, {"text": "gg"}, [], "gg"]),
        match("a", corrupt="no", records=[], _corrupt_record="no"),
    ],
}


@pytest.mark.parametrize("defect", INVALID_RECORDS_BY_REASON)
def test_parse_lines_reports_expected_defect(defect):
    parsed_rows = parse_lines(lines(*INVALID_RECORDS_BY_REASON[defect])).collect()
    assert len(parsed_rows) == len(INVALID_RECORDS_BY_REASON[defect])
    assert [(row.line, row.defect) for row in parsed_rows if row.defect != defect] == []


def test_keeps_first_duplicate_and_rejects_all_conflicting_records():
    conflicting_match = match("b", game_time=1)
    train_df = lines(
        match("a"),
        match("b"),
        match("a"),
        conflicting_match,
        match("b"),
        {MATCH_KEY: "a"},
        "{",
    )
    result = validate_lines(
        train_df.unionByName(lines(conflicting_match, split="test", first_id=7))
    )
    assert collect_sorted_rows(result.verdicts, "line_id", MATCH_KEY, "verdict") == [
        (0, "a", "kept"),
        (1, "b", "conflict"),
        (2, "a", "repeat"),
        (3, "b", "conflict"),
        (4, "b", "conflict"),
        (5, "a", "bad_roster"),
        (6, None, "malformed"),
        (7, "b", "kept"),
    ]
    assert collect_sorted_rows(result.matches, "split", MATCH_KEY) == [
        ("test", "b"),
        ("train", "a"),
    ]
    assert (
        collect_sorted_rows(result.rejected, "line_id", "line")
        == collect_sorted_rows(train_df, "line_id", "line")[1:]
    )


def test_deduplicates_when_duplicates_exceed_broadcast_limit(monkeypatch):
    monkeypatch.setattr("sidewise.operators.screening.MAX_BROADCAST_ROWS", 100)
    result = validate_lines(
        lines(*[VALID_MATCH_JSON] * 5000).drop("line_id").repartition(7)
    )
    counts_df = result.verdicts.groupBy("verdict").count()
    assert collect_sorted_rows(counts_df) == [("kept", 1), ("repeat", 4999)]


def test_broadcast_fallback_shuffles_only_bloom_filter_hits_without_parsed_records(
    monkeypatch,
):
    raw_df = lines(
        *(match(f"m{n % 40}", game_time=n % 40 + n // 45) for n in range(50)), "junk"
    )
    broadcast_result = validate_lines(raw_df)
    monkeypatch.setattr("sidewise.operators.screening.MAX_BROADCAST_ROWS", 0)
    shuffle_result = validate_lines(raw_df)
    for output_name in ("verdicts", "matches", "rejected"):
        output_df = getattr(shuffle_result, output_name)
        plan = physical_plan(output_df)
        shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
        assert "record#" not in shuffled_columns
        assert ("line#" in shuffled_columns) == (output_name == "rejected")
        assert bool(re.search(r"Condition : .*sieve", plan)) == (
            output_name != "verdicts"
        )
        assert collect_sorted_rows(output_df) == collect_sorted_rows(
            getattr(broadcast_result, output_name)
        )
    flagged_df = with_bloom_filter_flag(
        shuffle_result.parsed, shuffle_result.surplus, "line_id", "is_suspect"
    )
    assert (
        flagged_df.filter("is_suspect").count() == shuffle_result.surplus.count() == 15
    )


def test_unquoted_nan_parses_as_null_unless_disabled():
    raw_df = lines(
        match('NaN \\" NaN', [{"gold": NAN, "stuns": NAN}], game_time=NAN, chat=[NAN])
    )
    (record,) = (
        parse_lines(raw_df).filter("defect IS NULL").select("record.*").collect()
    )
    assert (record[MATCH_KEY], record.game_time, record.chat) == (
        'NaN \\" NaN',
        None,
        [None],
    )
    assert (record.players[0].gold, record.players[0].stuns) == (None, None)
    assert collect_sorted_rows(parse_lines(raw_df, nan_as_null=False), "defect") == [
        ("malformed",)
    ]


def test_strict_validation_raises_on_invalid_line():
    with pytest.raises(ValueError, match="bad_roster"):
        validate_lines(lines(match("a"), {MATCH_KEY: "b"}), strict=True)
