"""Validate required columns and count missing values in the stored tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType, TimestampType

from pricemill.operators.keyed import union_all
from pricemill.phases import PHASES
from pricemill.sources.schemas import RESULT_COLUMNS
from pricemill.sources.workspace import Workspace


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    table_name: str, present: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnError`, naming the table and columns, if required columns are missing."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise MissingColumnError(
            f"table {table_name} lacks required columns: {', '.join(missing)}"
        )


def find_common_columns(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> list[str]:
    """Return the `schema` columns found in at least one Parquet file and in every non-empty one.

    Spark fills a column that is missing from a file with its default value but preserves stored
    nulls. Such a column therefore has a higher non-null count when read with a default.
    """

    def with_default(field: StructField) -> StructField:
        literal = "2000" if isinstance(field.dataType, TimestampType) else "0"
        default = f"CAST('{literal}' AS {field.dataType.simpleString()})"
        return StructField(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": default}
        )

    def count_non_nulls(read_schema: StructType) -> DataFrame:
        df = spark.read.schema(read_schema).parquet(*paths)
        return df.agg(*[count(name).alias(name) for name in schema.names])

    all_columns = spark.read.parquet(*paths, mergeSchema=True).columns
    schema_with_defaults = StructType([with_default(field) for field in schema])
    counts_a, counts_b = (
        count_non_nulls(schema).union(count_non_nulls(schema_with_defaults)).collect()
    )
    return [
        name
        for name in schema.names
        if name in all_columns and counts_a[name] == counts_b[name]
    ]


def count_missing_values(
    df: DataFrame, table_name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Count the nulls in each column and, for string columns, the empty or all-space values."""

    def build_counts_expr(name: str, data_type: str) -> str:
        blank_count_expr = (
            f"count_if(trim({name}) = '')" if data_type == "string" else "0L"
        )
        return f"""struct(
            '{table_name}' AS table_name,
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            {blank_count_expr} AS blank_count
        )"""

    count_exprs = ", ".join(
        build_counts_expr(name, data_type) for name, data_type in columns.items()
    )
    return df.selectExpr(f"array({count_exprs}) AS counts").selectExpr("inline(counts)")


def required_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the required columns of the stored tables and count the missing values in each.

    Placeholders such as `NA`, `No Price Found` or the id 0 do not count as missing. An explicit
    schema would read a missing column as nulls, so the columns of all files are checked first.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    counts = []
    for phase in PHASES:
        table_name = phase.result_table
        df = workspace.read(table_name)
        present_columns = find_common_columns(
            spark, workspace.table(table_name).paths(), df.schema
        )
        require_columns(table_name, present_columns, df.columns)
        counts.append(count_missing_values(df, table_name, RESULT_COLUMNS[phase.name]))
    return union_all(counts)
