"""Versioned tables with atomic replace and append operations.

Each write goes to a hidden staging directory that is renamed on completion. A replace creates a
new version, and an append adds a write directory to the latest version:

    prices/version=00000002/write_id=8f3c.../
    prices/version=00000002/write_id=prices-session-4/

The latest version directory holds the current table and works with any Parquet reader. Files are
never overwritten or deleted, so a job can rewrite a table while reading it. Concurrent writers are
not supported.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pricemill.sources import folders


class MissingTableError(FileNotFoundError):
    """Raised when a required table has neither landed data nor a committed write."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame with the given columns and values."""
    columns = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*columns)


class Table:
    """A versioned table at `path`. If `schema` is omitted, it is inferred from the written files.

    `landed` is a Parquet path with the table's initial rows, which are read in place until the
    first replace. `defaults` maps partition columns to SQL expressions, used when a column is
    missing from the DataFrame being written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        landed: str | None = None,
        partition_by: Sequence[str] = (),
        defaults: Mapping[str, str] | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._landed = landed
        self._partition_by = list(partition_by)
        self._defaults = dict(defaults or {})
        self._format = file_format
        self._options = dict(options or {})

    @property
    def columns(self) -> list[str]:
        """The column names of the declared schema."""
        return self._schema.names

    def version(self) -> int:
        """Return the current version, which is the number of times the table has been replaced."""
        versions = folders.FolderListing(self.spark, self.path, "version=*")
        return int(versions[-1].removeprefix("version=")) if versions else 0

    def exists(self) -> bool:
        """Return whether the table has landed data or a committed write, even an empty one."""
        return bool(
            self._landed
            or folders.FolderListing(self.spark, self._folder(), "write_id=*")
        )

    def paths(self) -> list[str]:
        """Return the current write paths, preceded by any landed path until the first replace."""
        version = self.version()
        version_dir = self._folder(version)
        write_paths = [
            f"{version_dir}/{name}"
            for name in folders.FolderListing(self.spark, version_dir, "write_id=*")
        ]
        return (
            [self._landed, *write_paths]
            if self._landed and not version
            else write_paths
        )

    def partition_values(self, name: str, **partition: object) -> list[str]:
        """List a partition column's values from the written directories matching `partition`."""
        levels = ["write_id", *self._partition_by[: self._partition_by.index(name) + 1]]
        pattern = "/".join(f"{level}={partition.get(level, '*')}" for level in levels)
        dir_names = folders.FolderListing(self.spark, self._folder(), pattern)
        return [dir_name.removeprefix(f"{name}=") for dir_name in dir_names]

    def find(self, tag: str) -> str | None:
        """Return the path of the write with this tag in any version, or None if there is none."""
        matches = folders.FolderListing(
            self.spark, self.path, f"version=*/write_id={folders.escape_glob(tag)}"
        )
        return matches.path(0) if matches else None

    def read(self, **partition: object) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        `partition` values are used for partition pruning. Landed data is always read in full.
        """
        version, dfs = self.version(), []
        if folders.exists(self.spark, self._folder(version)):
            written_df = self._scan(self._folder(version), self._schema).drop(
                "write_id"
            )
            for name in partition.keys() & set(written_df.columns):
                written_df = written_df.where(col(name) == partition[name])
            dfs.append(
                written_df.selectExpr(*self.columns) if self._schema else written_df
            )
        if self._landed and not version:
            dfs.append(self._scan(self._landed, self._schema).selectExpr(*self.columns))
        if not dfs:
            raise MissingTableError(f"there is no table at {self.path}")
        return dfs[0].union(dfs[1]) if dfs[1:] else dfs[0]

    def read_or_empty(self, **partition: object) -> DataFrame:
        """Read the table, or return an empty DataFrame with its declared schema if it is missing."""
        return (
            self.read(**partition)
            if self.exists()
            else create_empty_df(self.spark, self._schema)
        )

    def read_path(self, path: str, schema: StructType | None = None) -> DataFrame:
        """Read one of the paths returned by `paths`."""
        schema = schema or self._schema
        df = self._scan(path, schema)
        return df.selectExpr(*schema.names) if schema and self._partition_by else df

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows."""
        return self._write(df, tag, True)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._write(df, tag, False)

    def _write(self, df: DataFrame, tag: str | None, is_new_version: bool) -> DataFrame:
        """Write `df` unless `tag` is already committed, which makes tagged retries idempotent."""
        if tag and (existing_path := self.find(tag)):
            return self.read_path(existing_path, df.schema)
        default_exprs = [
            f"{sql} AS {name}"
            for name, sql in self._defaults.items()
            if name not in df.columns
        ]
        writer = (
            df.selectExpr("*", *default_exprs) if default_exprs else df
        ).write.format(self._format)
        writer = writer.options(**self._options).partitionBy(self._partition_by)
        staging_path = folders.new_staging_path(self.path)
        write_dir = f"write_id={tag or uuid.uuid4()}"
        version_dir = self._folder(self.version() + is_new_version)
        writer.save(f"{staging_path}/{write_dir}" if is_new_version else staging_path)
        folders.rename(
            self.spark,
            staging_path,
            version_dir if is_new_version else f"{version_dir}/{write_dir}",
        )
        return self.read_path(f"{version_dir}/{write_dir}", df.schema)

    def _folder(self, version: int | None = None) -> str:
        return (
            f"{self.path}/version={self.version() if version is None else version:08d}"
        )

    def _scan(self, path: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(path, self._format, schema, **self._options)
