"""Pack tokenised documents into full training sequences with balanced attention cost.

With attention confined to each piece, a piece of n tokens costs n + n^2 * `attention_weight`, so
sequences of equal length can differ widely in cost, and the most expensive one delays the training
step. Documents are hash-partitioned into groups of bounded size. Within a group they are assigned,
longest first, to the lowest-cost sequence with enough free space.
"""

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pricemill.llm.bulk_encoding import encode_in_bulk
from pricemill.llm.documents import assign_blocks, sanitized_text
from pricemill.llm.vocabulary import Vocabulary

# Cost of causal attention relative to a transformer's dense layers: 1 / (12 * width), width 1024.
ATTENTION_WEIGHT = 1 / 12_288

_PIECE_SCHEMA = """start long, length long, sequence_id long, offset long, doc_tokens long, cost double,
    ids binary"""


class Piece(NamedTuple):
    """A span of `length` tokens from `start` in a document, placed at `offset` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    *,
    attention_weight: float = ATTENTION_WEIGHT,
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    Each row has `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset`, `cost` and the
    token `ids` as little-endian 32-bit integers. `end_id` is appended to every document, so null or
    empty text yields one token. Each token belongs to exactly one piece. Duplicate rows are packed
    separately, ties in length are broken by `doc_id`, and other input columns are ignored. Each
    group of about `group_bytes` of text leaves fewer than `capacity` token slots unused in total.
    Sequence ids are unique but not consecutive.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    groups, _ = assign_blocks(docs.select("doc_id", sanitized_text()), group_bytes)
    end_token = end_id.to_bytes(4, "little")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids = [
            ids + end_token
            for ids in encode_in_bulk(group["text"], vocabulary).to_pylist()
        ]
        lengths = [len(ids) // 4 for ids in token_ids]
        pieces = list(pack_balanced(lengths, capacity, attention_weight))
        document, start, length, sequence, offset = np.array(pieces).T
        piece_tokens = [
            token_ids[p.document][4 * p.start : 4 * (p.start + p.length)]
            for p in pieces
        ]
        return pa.table(
            {
                "doc_id": group["doc_id"].take(document),
                "start": start,
                "length": length,
                "sequence_id": (group["block"][0].as_py() << 32) + sequence,
                "offset": offset,
                "doc_tokens": np.array(lengths)[document],
                "cost": piece_cost(length.astype(float), attention_weight),
                "ids": pa.array(piece_tokens, pa.binary()),
            }
        )

    schema = StructType([groups.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return groups.groupBy("block").applyInArrow(pack_group, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its token `ids`, ordered piece `lengths` and total `cost`.

    The ids are padded to `capacity` with `pad_id`, unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        token_ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("lengths"),
        "cost",
    )


def piece_cost(
    length: float | np.ndarray, attention_weight: float
) -> float | np.ndarray:
    """Estimate a piece's compute cost, in units of one token's pass through the dense layers."""
    return length + attention_weight * length * length


def pack_balanced(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> Iterator[Piece]:
    """Pack documents of the given lengths into the fewest sequences that can hold them.

    A document that fits in no sequence is split: the first part fills the sequence with the most
    free space, and the remainder is requeued by length.
    """
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Lengths never increase, so a sequence with enough space stays eligible until it gets a piece.
    space_heap = [
        (0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    cost_heap = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = -neg_length
        while space_heap and space_heap[0][0] + length <= capacity:
            used, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, used))
        if cost_heap:
            cost, sequence, used = heapq.heappop(cost_heap)
        else:
            used, cost, sequence = heapq.heappop(space_heap)
            length = capacity - used
            heapq.heappush(pending, (neg_length + length, document, start + length))
        yield Piece(document, start, length, sequence, used)
        cost += piece_cost(length, attention_weight)
        heapq.heappush(space_heap, (used + length, cost, sequence))
