"""Current-state tables in which an update rewrites only the buckets of the affected keys.

    latest_prices/bucket=0/
    latest_prices/bucket=1/

The folder is plain partitioned Parquet and holds each current row once. An update is a dynamic
partition overwrite that deletes nothing: all new buckets are staged first, and then each is swapped
with the old one, which is retained in `_superseded`. As soon as staging is complete, `read` returns
the updated table. If a swap is interrupted, the next update completes it.

As with Spark's streaming state, the bucket count is the number of shuffle partitions at creation
time. An extra folder holds an empty Parquet file, so even an empty table has a readable schema.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pricemill.functions.fingerprints import row_hash
from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.staging import cached, shuffle_partitions
from pricemill.sources import folders
from pricemill.sources.tables import create_empty_df

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _list_buckets(spark: SparkSession, folder: str) -> list[int]:
    names = folders.FolderListing(spark, folder, "bucket=*")
    return [int(name.removeprefix("bucket=")) for name in names]


def read_current(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet folder, using the staged version of any bucket with a pending swap."""
    reader = spark.read.schema(schema) if schema else spark.read
    pending_path = f"{path}/_trade/new"
    df = reader.parquet(path)
    if pending_buckets := _list_buckets(spark, pending_path):
        pending_rows = spark.read.schema(df.schema).parquet(pending_path)
        return df.where(~col("bucket").isin(pending_buckets)).unionByName(pending_rows)
    return df


class KeyedTable:
    """A table at `path`, hash-partitioned into buckets by `keys`.

    A DataFrame read from it is valid until the next update. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._partition_by = list(partition_by)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally only from `buckets`. An unwritten table is empty."""
        if not folders.FolderListing(self.spark, self.path, "bucket=*"):
            return create_empty_df(self.spark, self._schema)
        df = read_current(self.spark, self.path, self._schema)
        if buckets is not None:
            df = df.where(col("bucket").isin(*buckets))
        return df.select(*self._schema.names)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in `df` hash to."""
        return [bucket for (bucket,) in df.select(self._bucket).distinct().collect()]

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda existing, changes: changes,
    ) -> None:
        """Upsert each key in `changes` by applying `merge_fn` to its existing rows and its changes.

        By default the changes replace the existing rows. A key with no resulting rows is deleted.
        """
        with cached(changes):
            affected_buckets = self.buckets_of(changes)
            keys = changes.select(*self._keys).distinct()
            existing = self.read(affected_buckets)
            merged = merge_fn(
                lookup_join(existing, keys, self._keys, "left_semi"), changes
            )
            result = lookup_join(existing, keys, self._keys, "left_anti").union(
                merged.select(*existing.columns)
            )
            self._write(result, dict.fromkeys(affected_buckets, "_merged"))

    def derive(self, build_fn: Callable[..., DataFrame], *inputs: DataFrame) -> None:
        """Refresh the table to `build_fn(*inputs)`, rebuilding only buckets whose inputs changed.

        Inputs must have the key columns and no duplicate rows, and `build_fn` must process each key
        independently. Each bucket stores a digest of its inputs, so change detection does not
        shuffle the input rows.
        """
        hashes = union_all(
            df.select(self._bucket, expr(row_hash(df.columns, seed)).alias("hash"))
            for seed, df in enumerate(inputs)
        )
        digests = dict(hashes.groupBy("bucket").agg(bit_xor("hash")).collect())
        buckets = {*digests, *_list_buckets(self.spark, self.path)} - {
            self._bucket_count
        }
        markers = {bucket: f"_inputs{digests.get(bucket, 0):+x}" for bucket in buckets}
        changed = {
            bucket: marker
            for bucket, marker in markers.items()
            if not folders.exists(self.spark, f"{self.path}/bucket={bucket}/{marker}")
        }
        self._write(
            build_fn(*(df.where(self._bucket.isin(*changed)) for df in inputs)), changed
        )

    @cached_property
    def _bucket_count(self) -> int:
        """The bucket count. Updates start here, so this also creates the table or resumes a swap."""
        self._trade()
        if buckets := _list_buckets(self.spark, self.path):
            return max(buckets)
        num_buckets = shuffle_partitions(self.spark)
        staging_path = folders.new_staging_path(self.path)
        partition_suffix = "".join(
            f"/{name}={_NULL_PARTITION}" for name in self._partition_by
        )
        empty_df = create_empty_df(self.spark, self._schema).drop(*self._partition_by)
        empty_df.write.parquet(staging_path + partition_suffix)
        folders.rename(self.spark, staging_path, f"{self.path}/bucket={num_buckets}")
        return num_buckets

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(self._bucket_count)).alias("bucket")

    def _write(self, df: DataFrame, markers: Mapping[int, str]) -> None:
        """Overwrite the buckets in `markers`. Marker files ensure emptied buckets have a folder."""
        if not markers:
            return
        staging_path = folders.new_staging_path(self.path)
        partition_columns = ["bucket", *self._partition_by]
        bucketed = df.select(*self._schema.names, self._bucket).hint(
            "rebalance", "bucket"
        )
        bucketed.write.partitionBy(partition_columns).parquet(f"{staging_path}/new")
        for bucket, marker in markers.items():
            folders.create_empty_file(
                self.spark, f"{staging_path}/new/bucket={bucket}/{marker}"
            )
        folders.rename(self.spark, staging_path, f"{self.path}/_trade")
        self._trade()

    def _trade(self) -> None:
        swap_path = f"{self.path}/_trade"
        if not folders.exists(self.spark, swap_path):
            return
        for bucket in folders.FolderListing(self.spark, f"{swap_path}/new", "bucket=*"):
            if folders.exists(self.spark, f"{self.path}/{bucket}"):
                folders.rename(
                    self.spark, f"{self.path}/{bucket}", f"{swap_path}/old/{bucket}"
                )
            folders.rename(
                self.spark, f"{swap_path}/new/{bucket}", f"{self.path}/{bucket}"
            )
        folders.rename(self.spark, swap_path, f"{self.path}/_superseded/{uuid.uuid4()}")
