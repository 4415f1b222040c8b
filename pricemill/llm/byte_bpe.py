"""Byte-level BPE encoding and decoding.

Each text is split into overlapping chunks that are pre-tokenised independently. A chunk starts at
an arbitrary character, so its first boundaries may be wrong, but it is correct from any boundary
it shares with the previous chunk. Chunks are stitched at that boundary and the resulting segments
are encoded. All chunks of a text are processed by the task that reads it, so there is no shuffle
and only one chunk's pre-tokens are in memory at a time.

Token IDs are packed as little-endian uint32 binary values, the format training loaders read.
"""

import heapq
import struct
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from pricemill.llm.arrays import split_batches, pack_binary, text_udf, unpacked
from pricemill.llm.documents import sanitized_text
from pricemill.llm.vocabulary import Vocabulary

CHUNK_CHARS = 512
OVERLAP_CHARS = 32

# Truncation can change a chunk's last two pre-tokens, e.g. when the chunk ends inside "'re".
_UNSTABLE_TAIL_LENGTH = 2
_PRE_TOKEN_CACHE_SIZE = 1 << 19
_SHORT_PRE_TOKEN_LIMIT = 48
_NO_RANK = 1 << 32


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Tokenise each row's text and return `doc_id`, `ids` and `n_tokens`.

    Null or empty text produces no IDs, and special token strings are treated as ordinary text.
    Ties between pairs merge leftmost first. Duplicate rows are each encoded; other columns are
    ignored. Chunk sizes do not affect the IDs, provided the pattern matches every character and
    has no lookbehind. `round_trip` decodes the IDs in the same pass into a binary `decoded` column.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "a chunk needs a character, and the overlap cannot be negative"
        )
    encoder = Encoder(vocabulary, chunk_chars, overlap_chars)
    texts_df = docs.select("doc_id", sanitized_text())
    decode = _make_decoder(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = pa.array(
                map(encoder.text_ids, batch["text"].to_pylist()), pa.binary()
            )
            extra_columns = {"decoded": decode(ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, **extra_columns}
            )

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids binary" + ", decoded binary" * round_trip
    return texts_df.mapInArrow(encode_batches, schema).selectExpr(
        "*", "octet_length(ids) DIV 4 AS n_tokens"
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode `ids` to bytes. Null is treated as empty, and unknown IDs are skipped.

    The result is binary because a slice of a text's IDs may end inside a multi-byte character.
    """
    return text_udf(_make_decoder(vocabulary), "binary")(coalesce(ids, lit(b"")))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 2)],
        pa.large_binary(),
    )

    def decode(column: pa.Array) -> pa.Array:
        token_ids, offsets = unpacked(column, "<u4")
        data, token_offsets = unpacked(
            tokens.take(np.minimum(token_ids, len(tokens) - 1))
        )
        return pack_binary(data, token_offsets[offsets])

    return decode


class Encoder:
    """Chunked BPE encoder for the texts of a single task."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> None:
        self._ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars

    @cached_property
    def _memo(self) -> "_Memo":
        return _Memo(self._ranks)

    def text_ids(self, text: str) -> bytes:
        """Encode one text as packed token IDs."""
        lookup_ids = self._memo.__getitem__
        return b"".join(
            [b"".join(map(lookup_ids, segment)) for segment in self.stitched(text)]
        )

    def chunks(self, text: str) -> Iterator[tuple[int, int, list[str]]]:
        """Yield `(start, end, pre_tokens)` per chunk, omitting pre-tokens later text can change."""
        for start in range(0, len(text), self._chunk_chars):
            end = start + self._chunk_chars + self._overlap_chars
            pre_tokens = self._pattern.findall(text, start, end)
            if end >= len(text):
                yield start, len(text), pre_tokens
                return
            unstable_tail = "".join(pre_tokens[-_UNSTABLE_TAIL_LENGTH:])
            yield start, end - len(unstable_tail), pre_tokens[:-_UNSTABLE_TAIL_LENGTH]

    def stitched(self, text: str) -> Iterator[list[str]]:
        """Yield the same pre-tokens as an unchunked scan, in per-chunk segments.

        If adjacent chunks share no boundary, e.g. in a word longer than the overlap, the text is
        rescanned from the last confirmed boundary until they align.
        """
        cursor = 0
        for boundary, end, pre_tokens in self.chunks(text):
            num_skipped = 0
            while boundary != cursor and cursor < end:
                if boundary < cursor:
                    boundary += len(pre_tokens[num_skipped])
                    num_skipped += 1
                else:
                    gap_match = self._pattern.match(text, cursor)
                    cursor = gap_match.end()
                    yield [gap_match.group()]
            if cursor < end:
                cursor = end
                yield pre_tokens[num_skipped:]


class _Memo(dict):
    """Maps pre-tokens to packed token IDs, caching a bounded number of short pre-tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks

    def __missing__(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        if len(data) > _SHORT_PRE_TOKEN_LIMIT and data not in self._ranks:
            return np.array(merge_by_heap(data, self._ranks), "<u4").tobytes()
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        ids = (
            [self._ranks[data]]
            if data in self._ranks
            else merge_by_scan(data, self._ranks)
        )
        self[pre_token] = packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return packed_ids


def merge_by_scan(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair until no merges remain. Fastest for short inputs."""
    get_rank = ranks.get
    parts = [data[i : i + 1] for i in range(len(data))]
    pair_ranks = [get_rank(data[i : i + 2], _NO_RANK) for i in range(len(data) - 1)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_RANK:
        i = pair_ranks.index(min_rank)
        merged = parts[i] = parts[i] + parts.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = get_rank(parts[i - 1] + merged, _NO_RANK)
        if i < len(pair_ranks):
            pair_ranks[i] = get_rank(merged + parts[i + 1], _NO_RANK)
    return [ranks[part] for part in parts]


def merge_by_heap(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Compute the same result as `merge_by_scan` in O(n log n), for pre-tokens of any length."""
    size = len(data)
    # Linked list indexed by part start: its end (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_candidate(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < size
            and (pair := data[start : ends[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, middle, ends[middle]))

    for i in range(size):
        push_candidate(i, i + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start], start)
            push_candidate(start, end)
    return [ranks[data[start:end]] for start, end in enumerate(ends) if end]
