"""Access to a job's input and output tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from pricemill.sources import folders
from pricemill.sources.keyed_tables import KeyedTable, read_current
from pricemill.sources.known_keys import KeyIndex
from pricemill.sources.schemas import (
    LANDED_SCHEMAS,
    TABLE_LAYOUTS,
    METADATA_COLUMNS,
    METADATA_SCHEMAS,
    SOURCE_COLUMNS,
)
from pricemill.sources.tables import MissingTableError, Table, create_single_row_df

log = logging.getLogger(__name__)


def as_harvested(info_rows: DataFrame) -> DataFrame:
    """Restore the original, uncleaned descriptions and image URLs of stored info rows."""
    source_columns = {
        name: source
        for name, source in SOURCE_COLUMNS.items()
        if source in info_rows.columns
    }
    return info_rows.withColumns(
        {name: coalesce(source, name) for name, source in source_columns.items()}
    )


class Workspace:
    """Landed tables in `data_dir`, overlaid with job output in `out_dir`.

    `data_dir` is read-only and holds a `NAME.parquet` file or directory for each landed table.
    Rewriting a landed table stores the new version in `out_dir/NAME`, which takes precedence over
    the landed files for later jobs with the same `out_dir`. `out_dir` defaults to a new directory
    in the cluster's shared directory. `locations` overrides the paths of individual tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.out_dir = str(out_dir or folders.new_temp_path(spark, "output")).rstrip(
            "/"
        )
        self._locations = dict(locations or {})

    def section(self, name: str) -> "Workspace":
        """Return a workspace with the same landed tables that writes to a subdirectory."""
        return Workspace(
            self.spark, self.data_dir, f"{self.out_dir}/{name}", self._locations
        )

    def landed_path(self, name: str) -> str:
        """Return the path where the collector lands a table."""
        return f"{self.data_dir}/{name}.parquet"

    def path(self, name: str) -> str:
        """Return a table's output path."""
        return self._locations.get(name, f"{self.out_dir}/{name}")

    def table(
        self, name: str, schema: StructType | str | None = None, **layout: Any
    ) -> Table:
        """Return a writable table, initialized from the landed table of the same name, if any.

        Stored result tables also include the columns in `schemas.METADATA_SCHEMAS`, so that
        rewrites preserve them.
        """
        if name in LANDED_SCHEMAS:
            schema = (
                f"{LANDED_SCHEMAS[name]}, {METADATA_SCHEMAS[name]}"
                if name in METADATA_SCHEMAS
                else LANDED_SCHEMAS[name]
            )
            layout |= TABLE_LAYOUTS.get(name, {})
            if folders.exists(self.spark, self.landed_path(name)):
                layout["landed"] = self.landed_path(name)
        return Table(self.spark, self.path(name), schema, **layout)

    def keyed_table(
        self, name: str, schema: StructType | str, keys: Sequence[str], **layout: Any
    ) -> KeyedTable:
        """Return a table that supports upserts on `keys`."""
        return KeyedTable(self.spark, self.path(name), schema, keys, **layout)

    def known_keys(
        self,
        table: Table,
        name: str,
        keys: Sequence[str],
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> KeyIndex:
        """Return an index of the table's keys, stored in `keys/TABLE/NAME`."""
        path = self.path(f"keys/{table.path.rpartition('/')[2]}/{name}")
        return KeyIndex(table, path, keys, view)

    def existing_table(self, name: str) -> Table:
        """Return an existing table, or raise `MissingTableError` listing the paths searched."""
        table = self.table(name)
        if not table.exists():
            searched_paths = (
                f"{self.landed_path(name)} or {table.path}"
                if name in LANDED_SCHEMAS
                else table.path
            )
            raise MissingTableError(
                f"table {name} is missing: there is nothing at {searched_paths}"
            )
        return table

    def read(self, name: str) -> DataFrame:
        """Read the current rows of any type of table. The table must exist."""
        path = self.path(name)
        if name not in LANDED_SCHEMAS and folders.FolderListing(
            self.spark, path, "{bucket=*,_spark_metadata}"
        ):
            return read_current(self.spark, path).drop("bucket")
        df = self.existing_table(name).read()
        return df.drop(*METADATA_COLUMNS) if name in METADATA_SCHEMAS else df

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a landed table's current rows. Warn and return an empty DataFrame if it is missing."""
        table = self.table(name)
        if not table.exists():
            log.warning(
                "table %s is missing from %s and counts as empty", name, self.data_dir
            )
        df = table.read_or_empty()
        return df.drop(*METADATA_COLUMNS) if name in METADATA_SCHEMAS else df

    def json_table(self, name: str, **layout: Any) -> Table:
        """Return a JSON Lines table that writes explicit nulls, for consumers other than Spark."""
        return self.table(
            name, file_format="json", options={"ignoreNullFields": "false"}, **layout
        )

    def report(self, name: str, **metrics: object) -> None:
        """Log run metrics and save them as a JSON record in `reports/NAME`."""
        log.info("%s: %s", name, metrics)
        self.json_table(f"reports/{name}").replace(
            create_single_row_df(self.spark, **metrics)
        )
