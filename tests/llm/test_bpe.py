"""Tests for BPE parity with tiktoken, round trips, and incremental versus full encoding."""

import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sidewise.llm.bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN, PrefixEncoder, Tokenizer
from sidewise.llm.queries import token_round_trip
from tests.llm.support import collect_by_id, documents, random_text, values
from tests.support import make_df, physical_plan

EDGE_CASE_TEXT = st.text("ab e'sl1 \n\t\x1c\x85\xa0é=.😀", max_size=30)


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@settings(max_examples=500)
@given(st.one_of(st.text(), EDGE_CASE_TEXT))
def test_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode_all(pa.array([text])).to_pylist() == [expected_ids(text)]


@settings(max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=25),
)
def test_encoding_matches_tiktoken_with_arbitrary_merge_ranks(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoded = PrefixEncoder(ranks).encode_all(pa.array([text]))
    assert encoded.to_pylist() == [make_tiktoken_encoder(ranks)(text)]


@settings(max_examples=500)
@given(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT)
def test_incremental_prefix_table_matches_full_rebuild(
    encoder, expected_ids, head, old, new, tail
):
    table, _ = encoder.revise("", [], head + old + tail)
    revised, _ = encoder.revise(head + old + tail, table, head + new + tail)
    assert revised == encoder.revise("", [], head + new + tail)[0]
    assert encoder.read_back(revised) == expected_ids(head + new + tail)


def test_edge_case_texts_round_trip_without_shuffle(tokenizer, expected_ids):
    texts = [None, "", "<|endoftext|>", "=" * 5000, "ab" * 5000, " \0😀\r\n "]
    encoded_df = tokenizer.encode(documents(*texts)).withColumn(
        "data", tokenizer.decoded("token_ids")
    )
    for text, row in zip(texts, collect_by_id(encoded_df).values()):
        assert (row.token_ids, row.data) == (
            expected_ids(text or ""),
            (text or "").encode(),
        )
    assert "Exchange" not in physical_plan(encoded_df)


def test_unknown_ids_decode_to_null(tokenizer):
    ids_df = make_df(
        "doc_id int, ids array<int>",
        *enumerate([[64], [-1], None, [10**6], [None], []]),
    )
    decoded_df = ids_df.withColumn("data", tokenizer.decoded("ids"))
    assert values(decoded_df, "data") == [b"a", None, None, None, None, b""]


def test_appends_and_edits_recompute_only_nearby_positions(tokenizer, expected_ids):
    texts = [random_text(0, 500), "ab" * 2000, None]
    tables = tokenizer.prefix_tables(documents(*texts))
    appended = collect_by_id(tokenizer.append(tables, lit("ing up"))).values()
    assert [row.token_ids for row in appended] == [
        expected_ids(f"{t or ''}ing up") for t in texts
    ]
    assert [row.n_recomputed for row in appended] == [7, 7, 6]

    edited = collect_by_id(tokenizer.edit(tables, lit(1000), lit(1003), lit("é x")))[0]
    assert edited.text == texts[0][:1000] + "é x" + texts[0][1003:]
    assert edited.token_ids == expected_ids(edited.text)
    assert edited.n_recomputed < 25


def test_corpus_encoding_matches_tiktoken_and_round_trips(
    spark, corpus, corpus_texts, expected_ids
):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = collect_by_id(token_round_trip(spark, corpus.path))
    for doc_id, text in corpus_texts.items():
        ids = expected_ids(text)
        assert rows[doc_id] == (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
