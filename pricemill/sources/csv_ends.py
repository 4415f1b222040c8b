"""Extract the header and last record of CSV files without creating a row for every record.

A task reads a byte range and cannot know whether it starts inside quotes, so it summarizes the range
for both quote states. Summaries of adjacent ranges are then merged, with the quote parity of the
first determining the starting state of the second. Only one row per range is shuffled.

Both `csv_ends_*` functions return `file_id`, `folder`, `header`, and the last record's `record_no`
and `text`, for each file that has a record after its header.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, expr, get, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema

from pricemill.functions.binding import with_pushdown_barrier
from pricemill.functions.csv_text import split_fields, split_records
from pricemill.operators.keyed import latest
from pricemill.operators.staging import materialize
from pricemill.sources.csv_exports import CsvExports

# Lets executors run this module without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In the wrong quote state a whole range can parse as one record, so drop fragments above this size.
MAX_FRAGMENT_BYTES = 1 << 16

_ROWS_PER_BATCH = 256
_PARSE_STATE_TYPE = pa.struct(
    {
        "starts": pa.int64(),
        "lead": pa.binary(),
        "first": pa.binary(),
        "last": pa.binary(),
    }
)
_FILE_FIELDS = {"file_id": pa.int64(), "folder": pa.string()}
_SUMMARY_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        "block": pa.int64(),
        "flips": pa.bool_(),
        "outside": _PARSE_STATE_TYPE,
        "inside": _PARSE_STATE_TYPE,
    }
)


def _concat_fragments(left: bytes | None, right: bytes | None) -> bytes | None:
    is_within_limit = (
        left is not None
        and right is not None
        and len(left + right) <= MAX_FRAGMENT_BYTES
    )
    return left + right if is_within_limit else None


class Reading(NamedTuple):
    """Parse state of consecutive lines: record start count, leading text, first and last record.

    Each line of a fragment is prefixed with a line feed. A fragment over the size limit is None.
    """

    starts: int
    lead: bytes | None
    first: bytes | None
    last: bytes | None

    @classmethod
    def of(cls, lines: pa.Array, starts_in_quotes: np.ndarray) -> "Reading":
        """Parse lines, given which start inside quotes. Blank lines outside quotes are skipped."""
        is_blank = pc.is_in(lines, pa.array([b"", b"\r"])).to_numpy(
            zero_copy_only=False
        )
        keep_mask = starts_in_quotes | ~is_blank
        lines = lines.filter(keep_mask)
        record_starts = np.flatnonzero(~starts_in_quotes[keep_mask])

        def join_lines(chunk: pa.Array) -> bytes | None:
            if (
                pc.sum(pc.binary_length(chunk), min_count=0).as_py() + len(chunk)
                > MAX_FRAGMENT_BYTES
            ):
                return None
            return b"".join(b"\n" + line for line in chunk.to_pylist())

        first, second, *_ = *record_starts[:2], len(lines), len(lines)
        last = record_starts[-1] if len(record_starts) else len(lines)
        return cls(
            len(record_starts),
            join_lines(lines[:first]),
            join_lines(lines[first:second]),
            join_lines(lines[last:]),
        )

    def then(self, next_state: "Reading") -> "Reading":
        """Merge this parse state with that of the lines immediately after it."""
        if not self.starts:
            return next_state._replace(
                lead=_concat_fragments(self.lead, next_state.lead)
            )
        boundary_record = _concat_fragments(self.last, next_state.lead)
        first = boundary_record if self.starts == 1 else self.first
        last = next_state.last if next_state.starts else boundary_record
        return Reading(self.starts + next_state.starts, self.lead, first, last)


class Summary(NamedTuple):
    """Parse states of the byte range at `block`, assuming it starts `outside` or `inside` quotes."""

    file_id: int
    folder: str
    block: int
    flips: bool
    outside: Reading
    inside: Reading

    @classmethod
    def of(cls, lines: pa.RecordBatch) -> "Summary":
        """Summarize consecutive lines of one range. `flips` is true if the quote count is odd."""
        has_odd_quotes = pc.count_substring(lines["line"], '"').to_numpy() % 2 == 1
        ends_in_quotes = np.logical_xor.accumulate(has_odd_quotes)
        starts_in_quotes = ends_in_quotes ^ has_odd_quotes
        parse_states = (
            Reading.of(lines["line"], mask)
            for mask in (starts_in_quotes, ~starts_in_quotes)
        )
        range_key = (lines[name][0].as_py() for name in (*_FILE_FIELDS, "block"))
        return cls(*range_key, bool(ends_in_quotes[-1]), *parse_states)

    def then(self, next_summary: "Summary") -> "Summary":
        """Merge this summary with that of the lines immediately after it."""
        next_states = (
            (next_summary.inside, next_summary.outside)
            if self.flips
            else (next_summary.outside, next_summary.inside)
        )
        outside, inside = map(Reading.then, (self.outside, self.inside), next_states)
        return self._replace(
            flips=self.flips != next_summary.flips, outside=outside, inside=inside
        )


def _merge_summaries(
    summaries: Iterable[Summary], *keys: str
) -> Iterator[pa.RecordBatch]:
    groups = groupby(summaries, lambda summary: [getattr(summary, key) for key in keys])
    merged = (reduce(Summary.then, group) for _, group in groups)
    while rows := list(islice(merged, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_SUMMARY_SCHEMA))
        )


def _summarize_range_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def split_by_range(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_changes = np.diff(batch["file_id"].to_numpy()) | np.diff(
            batch["block"].to_numpy()
        )
        boundaries = [0, *np.flatnonzero(key_changes) + 1, len(batch)]
        return (batch[start:end] for start, end in pairwise(boundaries) if start < end)

    summaries = (
        Summary.of(lines) for batch in batches for lines in split_by_range(batch)
    )
    return _merge_summaries(summaries, "file_id", "block")


def _summarize_file_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def deserialize(outside: dict, inside: dict, **fields: object) -> Summary:
        return Summary(**fields, outside=Reading(**outside), inside=Reading(**inside))

    return _merge_summaries(
        (deserialize(**row) for batch in batches for row in batch.to_pylist()),
        "file_id",
    )


def summarize_byte_ranges(lines: DataFrame) -> DataFrame:
    """Return one summary row per byte range, given the output of `scan_lines`."""
    binary_lines = lines.select(*_FILE_FIELDS, "block", col("line").cast("binary"))
    return binary_lines.mapInArrow(
        _summarize_range_batches, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def csv_ends_from_lines(lines: DataFrame) -> DataFrame:
    """Return each file's header and last record, given the output of `scan_lines`.

    A file whose header or last record exceeds `MAX_FRAGMENT_BYTES` is reread record by record.
    """
    ranges = (
        summarize_byte_ranges(lines)
        .repartition("file_id")
        .sortWithinPartitions("file_id", "block")
    )
    files = ranges.mapInArrow(_summarize_file_batches, ranges.schema).select(
        *_FILE_FIELDS, "outside.*"
    )
    files = materialize(files.where("starts > 1"))
    header, last_record = (
        regexp_replace(col(name).cast("string"), r"\A\n|\r\z", "")
        for name in ("first", "last")
    )
    is_within_limit = expr("first IS NOT NULL AND last IS NOT NULL")
    result = files.where(is_within_limit).select(
        *_FILE_FIELDS, split_fields(header), col("starts") - 1, last_record
    )
    result = result.toDF(*_FILE_FIELDS, "header", "record_no", "text")
    if (fallback_files := files.where(~is_within_limit)).isEmpty():
        return result
    records = CsvExports.from_lines(
        materialize(lines.join(fallback_files, "file_id", "left_semi"))
    ).records
    return result.union(
        latest(records, ["file_id"], ["record_no"]).select(*result.columns)
    )


def csv_ends_from_contents(csv_files: DataFrame) -> DataFrame:
    """Return each file's header and last record from its `content` column, without a shuffle."""
    file_records = csv_files.select(
        *_FILE_FIELDS,
        with_pushdown_barrier(split_records(col("content"))).alias("texts"),
    )
    return file_records.where("size(texts) > 1").select(
        *_FILE_FIELDS,
        split_fields(get("texts", 0)).alias("header"),
        expr("size(texts) - 1L AS record_no"),
        element_at("texts", -1).alias("text"),
    )
