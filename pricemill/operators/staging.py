"""Materialize or cache DataFrames for reuse, and run independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pricemill.sources.folders import ScratchFolder

T = TypeVar("T")

_ADAPTIVE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, which users tune to their data size."""
    get_conf = spark.conf.get
    return int(
        get_conf(_ADAPTIVE_PARTITIONS, None) or get_conf("spark.sql.shuffle.partitions")
    )


def _stored(rows: DataFrame, folder: ScratchFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the cluster's shared folder and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`, it also
    allows column pruning on later reads and gives Spark accurate sizes for broadcast decisions.
    The files are kept until the application ends; use `ScratchSpace` to delete them sooner.
    """
    return _stored(rows, ScratchFolder(rows.sparkSession))


class ScratchSpace:
    """Context manager that materializes temporary DataFrames and deletes their files on exit."""

    def __init__(self) -> None:
        self._held: list[tuple[DataFrame, ScratchFolder]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*(df for df, _ in self._held))

    def materialize(
        self, rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Materialize `rows`, then release the superseded DataFrame `replacing`, if given."""
        folder = ScratchFolder(rows.sparkSession)
        materialized = _stored(rows, folder)
        self._held.append((materialized, folder))
        if replacing is not None:
            self.release(replacing)
        return materialized

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing `dfs`, ignoring DataFrames not materialized by this instance."""
        released_ids = set(map(id, dfs))
        for df, folder in self._held:
            if id(df) in released_ids:
                folder.remove()
        self._held = [
            (df, folder) for df, folder in self._held if id(df) not in released_ids
        ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache `rows` on the executors and unpersist them when the block exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but use executor-local disk instead of memory to support data of any size."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results once all finish."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
