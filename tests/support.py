"""Build small input tables, run jobs on them and compare results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricemill import crosscheck
from pricemill.sources.keyed_tables import KeyedTable
from pricemill.sources.schemas import LANDED_SCHEMAS
from pricemill.sources.tables import Table
from pricemill.sources.workspace import Workspace


def arrow_schema(name):
    """Return the Arrow schema of a landed table."""
    return to_arrow_schema(StructType.fromDDL(LANDED_SCHEMAS[name]))


class JobWorkspace:
    """A test workspace with an input directory to populate and an output directory shared by jobs."""

    def __init__(self, spark, root):
        self.spark = spark
        self.data_dir = root / "data"
        self.out_dir = root / "out"
        self.workspace = Workspace(spark, self.data_dir, self.out_dir)
        self._file_numbers = count()

    def land(self, **tables):
        """Append one Parquet file to each named table. Rows are dicts; omitted columns are null."""
        for name, rows in tables.items():
            table_dir = self.data_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            path = table_dir / f"part-{next(self._file_numbers):04d}.parquet"
            pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(name)), path)
        return self

    def run(self, job, **options):
        return job(self.spark, str(self.data_dir), str(self.out_dir), **options)

    def table(self, name):
        return self.workspace.read(name)

    def report(self, name):
        """Read a report's records as dicts."""
        return records(self.workspace.json_table(f"reports/{name}").read())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _as_records(table):
    return [
        {key: _normalize_value(value) for key, value in row.items()}
        for row in table.to_pylist()
    ]


def records(df):
    """Collect a DataFrame's rows as dicts, with timestamps as naive UTC datetimes."""
    return _as_records(df.toArrow())


def read_landed_records(data_dir, name):
    """Read a landed table's rows as dicts without using Spark."""
    return _as_records(pq.read_table(Path(data_dir) / f"{name}.parquet"))


def _sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, nulls first.

    If exactly one column is given, return scalars instead of tuples.
    """
    rows = records(df.select(*columns) if columns else df)
    sorted_rows = _sort_nulls_first(tuple(row.values()) for row in rows)
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to the inputs and return the results in input order."""
    input_df = spark.createDataFrame(
        list(enumerate(inputs)), f"place int, input {data_type}"
    )
    results = records(
        input_df.select("place", column_fn(input_df.input).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def assert_same_records(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and float rounding error."""

    def get_sort_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=get_sort_key), sorted(expected, key=get_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def create_duckdb_connection(data_dir):
    """Create an in-process DuckDB connection with a view for each landed table in `data_dir`."""
    conn = duckdb.connect()
    for name in LANDED_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return conn


def query_records(conn, query):
    return _as_records(conn.sql(query).to_arrow_table())


def run_reference_query(data_dir, name):
    """Run the named reference SQL query against the tables in `data_dir`."""
    return query_records(create_duckdb_connection(data_dir), crosscheck.load_sql(name))


@contextmanager
def stop_before_writing(table_name, skip=0):
    """Fail writes to `table_name` after the first `skip`, and expect the block to raise that error."""
    write_counter = count()

    def patch_write(table_cls):
        original_write = table_cls._write

        def write_or_fail(table, *args):
            if table.path.endswith(f"/{table_name}") and next(write_counter) >= skip:
                raise RuntimeError("stopped by the test")
            return original_write(table, *args)

        return patch.object(table_cls, "_write", write_or_fail)

    with patch_write(Table), patch_write(KeyedTable), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def list_data_files(directory):
    """Return relative Parquet file paths, excluding underscore-prefixed paths that readers ignore."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {
        path for path in paths if not any(part.startswith("_") for part in path.parts)
    }


def sort_by_line_number(df, *columns):
    """Collect the given columns ordered by `line_no`, asserting that line numbers are unique."""
    rows = values(df, "line_no", *columns)
    assert len({row[0] for row in rows}) == len(rows), "two rows share a line"
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_source_relations(df):
    """Replan a DataFrame and return the leaf node names of its optimized plan.

    Cached data appears as `InMemoryRelation` and file sources as `LogicalRelation`.
    """
    leaves = df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i).nodeName() for i in range(leaves.size())]


def get_executed_plan(df):
    """Execute a DataFrame and return the final plan chosen by adaptive query execution."""
    df.toArrow()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]
