"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes. Each prefix of a piece therefore has exactly one valid last token: the
one that ends there and forms a valid pair with the last token of the preceding prefix.
Backtracking through this prefix table gives the encoding. An entry depends only on earlier bytes
in its piece, so appending or editing text only recomputes the entries near the change.

Texts are pre-tokenized into pieces by a regex, and no token spans two pieces. There are no special
tokens. All operators work row by row, with no shuffle: document ids may be null or duplicated, and
null texts are treated as empty.
"""

import base64
import os
from array import array
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, length, lit, sha2

from sidewise.llm.batches import make_arrow_udf, sizes_to_offsets
from sidewise.llm.documents import ID, TEXT, text_or_empty

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
# Each worker clears its piece and token-pair caches when they exceed these limits.
_MAX_CACHE_BYTES = 3_000_000
_MAX_CACHED_PAIRS = 600_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "decoded": pa.binary()})
_EDIT_RESULT_TYPE = pa.struct(
    {
        TEXT: pa.string(),
        "last_tokens": _TOKEN_IDS_TYPE,
        "token_ids": _TOKEN_IDS_TYPE,
        "n_recomputed": pa.int64(),
    }
)


class Tokenizer:
    """A BPE tokenizer backed by a broadcast of its merge ranks and split pattern."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._shared = spark.sparkContext.broadcast(
            {"ranks": dict(ranks), "pattern": pattern}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a local file of base64 tokens and ranks, by default from ``TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        fields = rank_file.read_bytes().split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return cls(spark, ranks, pattern)

    def token_ids(self, text: Column | str = TEXT) -> Column:
        """Encode a text column as token ids."""
        return self._function(PrefixEncoder.encode_all, _TOKEN_IDS_TYPE)(
            text_or_empty(text)
        )

    def decoded(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, or null if the array is null or has a null or unknown id."""
        return self._function(PrefixEncoder.decode_all, pa.binary())(token_ids)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row."""
        encoded = docs.select(ID, self.token_ids().alias("token_ids"))
        return encoded.withColumn("n_tokens", array_size("token_ids").cast("long"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode each text as in ``encode``, then decode the ids in the same task.

        ``ids_sha256`` hashes the space-separated decimal ids, and ``decoded_sha256`` the decoded
        bytes. The latter equals the text's SHA-256 if and only if the round trip is lossless.
        """
        result = self._function(PrefixEncoder.round_trip_all, _ROUND_TRIP_TYPE)(
            text_or_empty()
        )
        joined_ids = array_join(result.token_ids.cast("array<string>"), " ")
        return docs.select(
            ID,
            result.token_ids.alias("token_ids"),
            array_size(result.token_ids).cast("long").alias("n_tokens"),
            sha2(joined_ids, 256).alias("ids_sha256"),
            sha2(result.decoded, 256).alias("decoded_sha256"),
        )

    def prefix_tables(self, docs: DataFrame) -> DataFrame:
        """Build the input to ``edit``: ``doc_id``, ``text``, ``token_ids`` and ``last_tokens``."""
        empty_table = F.array().cast("array<int>")
        result = self._edit(lit(""), empty_table, lit(0), lit(0), TEXT)
        return (
            docs.select(ID, result.alias("made"))
            .select(ID, "made.*")
            .drop("n_recomputed")
        )

    def edit(
        self,
        tables: DataFrame,
        start: Column | str,
        end: Column | str,
        replacement: Column | str,
    ) -> DataFrame:
        """Replace the code points in ``[start, end)`` of each text with ``replacement``.

        Returns the columns of ``prefix_tables`` for the edited texts, plus ``n_recomputed``, the
        number of entries that could not be reused. A null position means the end of the text.
        """
        result = self._edit(text_or_empty(), "last_tokens", start, end, replacement)
        return tables.select(ID, result.alias("made")).select(ID, "made.*")

    def append(self, tables: DataFrame, suffix: Column | str) -> DataFrame:
        """Append ``suffix`` to each text and return the same columns as ``edit``."""
        return self.edit(tables, length(TEXT), length(TEXT), suffix)

    def _edit(
        self, text: Column, table: Column | str, *edit_args: Column | str
    ) -> Column:
        start, end, replacement = edit_args
        edit_udf = self._function(PrefixEncoder.edit_all, _EDIT_RESULT_TYPE)
        return edit_udf(text, table, start, end, text_or_empty(replacement))

    def _function(
        self, method: Callable, return_type: pa.DataType
    ) -> Callable[..., Column]:
        broadcast = self._shared

        def byte_pairs(*arrays: pa.Array) -> pa.Array:
            # Workers retain the broadcast value, so the encoder's caches are reused across tasks.
            state = broadcast.value
            if "encoder" not in state:
                state["encoder"] = PrefixEncoder(state["ranks"], state["pattern"])
            return method(state["encoder"], *arrays)

        return make_arrow_udf(byte_pairs, return_type)


class PrefixEncoder:
    """The worker-side implementation of the dynamic programming encoder."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()} | {_NO_TOKEN: b""}
        self._by_id = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.binary()
        )
        self._split = regex.compile(pattern).findall
        self._may_follow: dict[int, bool] = {}
        self._packed: dict[str, bytes] = {}
        self._packed_bytes = 0

    def last_tokens(self, piece: bytes, precomputed: Sequence[int] = ()) -> list[int]:
        """Return the last token of every prefix of a piece, reusing precomputed leading entries."""
        table = [_NO_TOKEN, *precomputed]
        get_rank = self._ranks.get
        pair_cache = self._may_follow
        for end in range(len(table), len(piece) + 1):
            start, is_valid = end, False
            while not is_valid:
                start -= 1
                if (token := get_rank(piece[start:end])) is not None:
                    pair_key = table[start] << 32 | token
                    if (is_valid := pair_cache.get(pair_key)) is None:
                        is_valid = pair_cache[pair_key] = self._is_valid_pair(
                            table[start], token
                        )
            table.append(token)
        # A piece in the vocabulary encodes as one token, even if no merge sequence produces it.
        table[-1] = get_rank(piece, table[-1])
        return table[1:]

    def read_back(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through the prefix table of one or more pieces."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def revise(self, old: str, table: Sequence[int], new: str) -> tuple[list[int], int]:
        """Return the updated prefix table for an edited text and the count of new entries."""
        before, after = (
            [piece.encode() for piece in self._split(text)] for text in (old, new)
        )
        n_prefix = _common_prefix_length(before, after)
        n_suffix = _common_prefix_length(
            before[n_prefix:][::-1], after[n_prefix:][::-1]
        )
        prefix_bytes = sum(map(len, after[:n_prefix]))
        suffix_bytes = sum(map(len, after[len(after) - n_suffix :]))
        changed = after[n_prefix : len(after) - n_suffix]

        n_reused = (
            _common_prefix_length(before[n_prefix][:-1], changed[0])
            if changed and before[n_prefix:]
            else 0
        )
        precomputed = table[prefix_bytes : prefix_bytes + n_reused]
        changed_entries = []
        for piece in changed:
            changed_entries += self.last_tokens(piece, precomputed)
            precomputed = ()
        new_table = [
            *table[:prefix_bytes],
            *changed_entries,
            *table[len(table) - suffix_bytes :],
        ]
        return new_table, len(changed_entries) - n_reused

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, using the cache for previously seen pieces."""
        pieces_by_text = [self._split(text) for text in texts.to_pylist()]
        self._learn(set().union(*pieces_by_text))
        packed = [
            b"".join(map(self._packed.__getitem__, pieces)) for pieces in pieces_by_text
        ]
        offsets = sizes_to_offsets([len(ids) // 4 for ids in packed])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._by_id)))
        tokens = self._by_id.take(pc.if_else(in_range, ids, None))
        offsets = sizes_to_offsets(pc.list_value_length(lists).fill_null(0))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=lists.is_null()), b""
        )

    def round_trip_all(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids and the bytes they decode to."""
        ids = self.encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_all(ids)], fields=list(_ROUND_TRIP_TYPE)
        )

    def edit_all(self, *columns: pa.Array) -> pa.Array:
        """Apply one edit to each text. A text without a prefix table is encoded from scratch."""
        rows = []
        for text, table, start, end, replacement in zip(
            *(col.to_pylist() for col in columns)
        ):
            start, end = (
                len(text) if pos is None else max(pos, 0) for pos in (start, end)
            )
            edited = text[:start] + replacement + text[max(start, end) :]
            new_table, n_recomputed = self.revise(
                text if table else "", table or [], edited
            )
            rows.append((edited, new_table, self.read_back(new_table), n_recomputed))
        return pa.array(rows, _EDIT_RESULT_TYPE)

    def _learn(self, pieces: set[str]) -> None:
        """Encode and cache new pieces, in sorted order to reuse entries for common prefixes."""
        if self._packed_bytes > _MAX_CACHE_BYTES:
            self._packed, self._packed_bytes = {}, 0
        if len(self._may_follow) > _MAX_CACHED_PAIRS:
            self._may_follow = {}
        table, prefix = [], b""
        for piece in sorted(pieces.difference(self._packed)):
            data = piece.encode()
            while not data.startswith(prefix):
                prefix = prefix[:-1]
            table = self.last_tokens(data, table[: len(prefix)])
            prefix = data[:-1]
            self._packed[piece] = array("i", self.read_back(table)).tobytes()
            self._packed_bytes += len(data)

    def _is_valid_pair(self, left_id: int, right_id: int) -> bool:
        """Check that BPE on two tokens' bytes rebuilds both with no merge across their boundary."""
        left = self._tokens[left_id]
        right = self._tokens[right_id]
        data, get_rank = left + right, self._ranks.get
        boundaries = list(range(len(data) + 1))
        while True:
            merges = [
                (rank, middle)
                for start, middle, end in zip(
                    boundaries, boundaries[1:], boundaries[2:]
                )
                if (rank := get_rank(data[start:end])) is not None
            ]
            if not merges:
                return len(boundaries) == (3 if left else 2)
            _, middle = min(merges)
            if middle == len(left):
                return False
            boundaries.remove(middle)


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))
