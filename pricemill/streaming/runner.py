"""Read landed tables as file streams and run streaming queries over all available data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pricemill.sources import folders
from pricemill.sources.schemas import LANDED_SCHEMAS
from pricemill.sources.tables import MissingTableError
from pricemill.sources.workspace import Workspace

# Target number of micro-batches per backlog, so that an interruption does not lose all progress.
BATCHES_PER_BACKLOG = 3
MAX_FILES_PER_BATCH = 10_000

_BYTES_PER_DELIVERY = 4 << 20


def read_landed_stream(workspace: Workspace, name: str) -> DataFrame:
    """Read a landed table as a stream. Directories are read in place."""
    spark = workspace.spark
    path = workspace.landed_path(name)
    if not folders.exists(spark, path):
        raise MissingTableError(f"table {name} is missing: there is nothing at {path}")
    reader = spark.readStream.schema(LANDED_SCHEMAS[name])
    latest_path = path
    if folders.is_file(spark, path):
        path, latest_path = _split_landed_file(workspace, name)
        reader = reader.option("recursiveFileLookup", True)
    num_files, _ = folders.count_files_and_bytes(spark, latest_path)
    files_per_batch = min(
        max(round(num_files / BATCHES_PER_BACKLOG), 1), MAX_FILES_PER_BATCH
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _split_landed_file(workspace: Workspace, name: str) -> tuple[str, str]:
    """Split a single-file landed table into smaller files, since micro-batches read whole files.

    Each version of the file is delivered once. Replacing the file redelivers its unchanged rows,
    which does not affect results. Returns the root directory of all deliveries and the directory
    of the current version.
    """
    spark = workspace.spark
    path = workspace.landed_path(name)
    deliveries_table = workspace.table(f"deliveries/{name}")
    version = folders.content_version(spark, path)
    if not deliveries_table.find(version):
        df = spark.read.schema(LANDED_SCHEMAS[name]).parquet(path)
        _, size_bytes = folders.count_files_and_bytes(spark, path)
        num_files = max(size_bytes // _BYTES_PER_DELIVERY, BATCHES_PER_BACKLOG)
        options = {"maxRecordsPerFile": str(math.ceil(df.count() / num_files))}
        workspace.table(f"deliveries/{name}", options=options).append(df, version)
    return deliveries_table.path, deliveries_table.find(version)


def run_available_now(
    workspace: Workspace, name: str, writer: DataStreamWriter
) -> None:
    """Run a streaming query over all available data, checkpointing to `progress/NAME`."""
    checkpoint_path = workspace.path(f"progress/{name}")
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `write_batch` with each available micro-batch of new or updated rows and its batch ID.

    On restart, Spark replays the interrupted batch with the same ID.
    """
    run_available_now(
        workspace,
        name,
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
    )


def materialize_aggregate(
    workspace: Workspace, name: str, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the table `name` and return its rows once caught up."""
    table = workspace.keyed_table(name, aggregate_df.schema, keys)
    run_foreach_batch(
        workspace, name, aggregate_df, lambda batch_df, _: table.merge(batch_df)
    )
    return table.read()


def batch_tag(batch_id: int) -> str:
    """Return the idempotency tag that lets a table skip a batch it has already written."""
    return f"batch-{batch_id}"
