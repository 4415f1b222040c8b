"""Compact the stored tables into evenly sized files, removing duplicates caused by restarts."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    max_by,
    nullif,
    octet_length,
    spark_partition_id,
)

from pricemill.functions.fingerprints import row_hash
from pricemill.operators.bloom import MAX_SPLIT_KEYS, split_by_hash
from pricemill.operators.keyed import union_all
from pricemill.operators.staging import ScratchSpace, cached_on_disk, run_concurrently
from pricemill.phases import PHASES
from pricemill.sources import folders
from pricemill.sources.schemas import SOURCE_COLUMNS
from pricemill.sources.tables import Table
from pricemill.sources.workspace import Workspace

TARGET_FILE_BYTES = 256 << 20
TARGET_TASK_BYTES = 256 << 20

# Approximate memory per value during a sort, excluding string contents.
_VALUE_BYTES = 16

# Position and lineage metadata, excluded from the deduplication key.
_POSITION_COLUMNS = ("line_no", "original_line_no", "failure_id")


def _normalize_for_dedup(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the rows with redundant source values set to null, and the deduplication keys."""
    for column, source_column in SOURCE_COLUMNS.items():
        if source_column in rows.columns:
            rows = rows.withColumn(source_column, nullif(source_column, column))
    return rows, [column for column in rows.columns if column not in _POSITION_COLUMNS]


def without_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate, keeping each group's last row with its `first_line_no` and count of `copies`.

    Comparison is null-safe and strings must match exactly. Cleaned rows must also have the same
    raw values, since anchors and image download plans depend on them.
    """
    rows, dedup_keys = _normalize_for_dedup(rows)
    last_values = [
        max_by(name, "line_no").alias(name)
        for name in rows.columns
        if name not in dedup_keys
    ]
    return (
        rows.groupBy(*dedup_keys)
        .agg(
            *last_values,
            F.min("line_no").alias("first_line_no"),
            count("*").alias("copies"),
        )
        .select(*rows.columns, "first_line_no", "copies")
    )


class _SizeEstimate(NamedTuple):
    rows: int
    in_memory: int
    largest_split: int


def _estimate_memory_size(rows: DataFrame) -> _SizeEstimate:
    """Count the rows and estimate their in-memory size, in total and for the largest partition."""
    string_columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    byte_lengths = [coalesce(octet_length(name), lit(0)) for name in string_columns]
    row_bytes = sum(byte_lengths, lit(_VALUE_BYTES * len(rows.columns)).cast("long"))
    partition_stats_df = rows.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.sum(row_bytes).alias("size")
    )
    stats = partition_stats_df.agg(F.sum("rows"), F.sum("size"), F.max("size")).first()
    return _SizeEstimate(*(value or 0 for value in stats))


def _repartition_by_size(
    rows: DataFrame, size: _SizeEstimate, task_bytes: int
) -> DataFrame:
    """Repartition the rows if any partition is too large for a single task to aggregate."""
    if size.largest_split <= task_bytes:
        return rows
    # Partition by line number rather than content to avoid skew from large duplicate groups.
    return rows.repartition(math.ceil(size.in_memory / task_bytes), "line_no")


def _deduplicate_rows(
    rows: DataFrame, size: _SizeEstimate, task_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate like `without_copies`, but shuffle only candidate duplicates by content.

    A row with a unique hash has no duplicates. The remaining rows are compared in full, so a hash
    collision never merges distinct rows.
    """
    rows, dedup_keys = _normalize_for_dedup(rows)
    hashed_df = rows.selectExpr("*", f"{row_hash(dedup_keys)} AS _hash")
    # Grouping by hash needs about half the memory of grouping by even a narrow row.
    hashes_df = _repartition_by_size(
        hashed_df.select("line_no", "_hash"), size, 2 * task_bytes
    )
    duplicate_hashes_df = (
        hashes_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    with cached_on_disk(duplicate_hashes_df):
        group_count = duplicate_hashes_df.count()
        if group_count > min(size.rows / 4, MAX_SPLIT_KEYS):
            # Skip the hash prefilter: over half of the rows would need a full comparison anyway.
            return without_copies(_repartition_by_size(rows, size, task_bytes))
        task_count = max(math.ceil(size.in_memory / task_bytes), 1)
        candidates_df, unique_df = split_by_hash(
            hashed_df,
            duplicate_hashes_df.coalesce(task_count),
            "_hash",
            group_count,
            scratch,
        )
    candidates_df = scratch.materialize(candidates_df.drop("_hash"))
    deduped_df = without_copies(
        _repartition_by_size(
            candidates_df, _estimate_memory_size(candidates_df), task_bytes
        )
    )
    unique_df = unique_df.selectExpr(
        *rows.columns, "line_no AS first_line_no", "1L AS copies"
    )
    return union_all([unique_df, deduped_df])


def _deduplicate_and_partition(
    table: Table, file_bytes: int, task_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate the table and sort it by line number, with one partition per output file.

    Rows can take thirty times their on-disk size or more in memory, so file size alone does not
    determine how many rows a task can aggregate or sort.
    """
    df = table.read()
    disk_bytes = sum(
        folders.count_files_and_bytes(table.spark, path)[1] for path in table.paths()
    )
    size = _estimate_memory_size(df)
    file_count = max(
        math.ceil(disk_bytes / file_bytes), math.ceil(size.in_memory / task_bytes), 1
    )
    deduped_df = _deduplicate_rows(df, size, task_bytes, scratch)
    return deduped_df.repartitionByRange(file_count, "line_no").sortWithinPartitions(
        "line_no"
    )


def _compact_table(
    workspace: Workspace, name: str, file_bytes: int, task_bytes: int
) -> DataFrame:
    table = workspace.table(name)
    if table.exists():
        with ScratchSpace() as scratch:
            compacted_df = table.replace(
                _deduplicate_and_partition(table, file_bytes, task_bytes, scratch)
            )
    else:
        compacted_df = without_copies(table.read_or_empty())
    return compacted_df.select(
        lit(name).alias("table_name"), "line_no", "first_line_no", "copies"
    )


def compact_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_bytes: int = TARGET_FILE_BYTES,
    task_bytes: int = TARGET_TASK_BYTES,
) -> DataFrame:
    """Compact each stored table into fewer files, keeping the last row of each duplicate group.

    Rows are duplicates if they differ only in position metadata, so the same price from another
    sweep is retained. Each table is written in line order, with one file per `file_bytes` of its
    original size. A single task sorts each file, so there is also at least one file per
    `task_bytes` of in-memory size. Missing tables are not created.

    Returns each retained line number with its group's first line number and row count. These two
    columns are written with the rows to save a pass, but are not exposed to readers of the table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tasks = [
        partial(_compact_table, workspace, phase.result_table, file_bytes, task_bytes)
        for phase in PHASES
    ]
    return union_all(run_concurrently(*tasks))
