"""A bucketed index of a table's keys, for finding new keys without shuffling the existing ones.

Table parts are immutable, so each part's distinct keys are extracted and bucketed once, by the first
lookup that needs them. The index is derived from the table alone, so it stays consistent regardless
of which job wrote a part or where that job was interrupted.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricemill.functions.fingerprints import fingerprint_exprs
from pricemill.operators.staging import shuffle_partitions
from pricemill.sources import folders
from pricemill.sources.tables import Table


class KeyIndex:
    """An index of `keys` in a table after applying `transform`, stored as fingerprints at `path`."""

    def __init__(
        self,
        table: Table,
        path: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._spark = table.spark
        self._table = table
        self._path = path
        self._fingerprint = fingerprint_exprs(keys)
        self._view = transform
        self._buckets = shuffle_partitions(table.spark)

    def new_among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not yet in the table. Pre-aggregate any skewed keys."""
        return self.sieve()(df)

    def sieve(self) -> Callable[[DataFrame], DataFrame]:
        """Return a `new_among` filter bound to the table's current state, to be applied later."""
        paths = self._table.paths()
        if not paths:
            return lambda df: df
        existing_keys = self._bucketed(self._catch_up(paths))
        join_condition = " AND ".join(
            f"{sql} = {name}" for name, sql in self._fingerprint.items()
        )
        return lambda df: df.join(existing_keys, expr(join_condition), "left_anti")

    def _catch_up(self, paths: list[str]) -> str:
        """Index any of the table's `paths` that are not yet indexed and return the index folder."""
        folder = f"{self._path}/version-{self._table.version()}-buckets-{self._buckets}"
        if not paths[0].startswith(f"{self._table.path}/"):
            # Unlike table parts, landed data is mutable.
            folder += f"-landed-{folders.content_version(self._spark, paths[0])}"
        for path in paths:
            target_path = f"{folder}/{path.rpartition('/')[2]}"
            if not folders.exists(self._spark, target_path):
                self._extract(self._table.read_path(path), target_path)
        return folder

    def _extract(self, df: DataFrame, target_path: str) -> None:
        key_columns = list(self._fingerprint)
        staging_path = f"{self._path}/unfinished-{uuid.uuid4()}"
        keys = self._view(df).selectExpr(*self._fingerprint.values()).toDF(*key_columns)
        # The `distinct` shuffle already matches the bucket partitioning, so each bucket gets one file.
        writer = (
            keys.distinct()
            .write.format("parquet")
            .bucketBy(self._buckets, *key_columns)
        )
        with self._catalog_name() as table_name:
            writer.saveAsTable(
                table_name, path=folders.qualify_path(self._spark, staging_path)
            )
        folders.rename(self._spark, staging_path, target_path)

    def _bucketed(self, folder: str) -> DataFrame:
        location = (
            folders.qualify_path(self._spark, folder)
            .replace("\\", r"\\")
            .replace("'", r"\'")
        )
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({", ".join(f"{key} bigint" for key in self._fingerprint)})
                USING parquet OPTIONS (recursiveFileLookup true) LOCATION '{location}'
                CLUSTERED BY ({", ".join(self._fingerprint)}) INTO {self._buckets} BUCKETS"""
            )
            return self._spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
        """
        table_name = f"pricemill_keys_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
