"""Clean the raw strings in the stored tables and parse them into typed values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, lit, lpad, when

from pricemill.functions.numbers import parse_integer_list, parse_price, price_status
from pricemill.functions.text import strip_tags
from pricemill.operators.keyed import lookup_join
from pricemill.operators.staging import materialize, run_concurrently
from pricemill.sources.schemas import METADATA_COLUMNS, SOURCE_COLUMNS
from pricemill.sources.workspace import Workspace

BIN_DIGITS = 6


def clean_info(
    workspace: Workspace, column: str, clean_fn: Callable[[Column], Column]
) -> DataFrame:
    """Clean one column of `info_rows`, overwrite the table, and return the result.

    The raw value is kept in a source column, since anchors, upserts and image plans depend on it.
    """
    info_table = workspace.existing_table("info_rows")
    source_column = SOURCE_COLUMNS[column]
    info_df = info_table.read().withColumn(
        source_column, coalesce(source_column, column)
    )
    return info_table.replace(
        info_df.withColumn(column, clean_fn(col(source_column)))
    ).drop(*METADATA_COLUMNS)


def format_drug_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Strip HTML tags from the descriptions in `info_rows` and overwrite the table.

    HTML entities and whitespace are left unchanged.
    """
    return clean_info(Workspace(spark, data_dir, out_dir), "description", strip_tags)


def explode_quantities(combos_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per quantity and, separately, rows whose `qtys` is not a list of integers.

    A null or empty list yields one row with a null quantity, preserving its form and dosage.
    """
    parsed_df = combos_df.withColumn(
        "list", parse_integer_list(coalesce("qtys", lit("[]")))
    )
    drug_columns = ["drug_id", "drug_name", "generic_status", "form", "dosage"]
    explode_expr = (
        "posexplode(IF(array_size(list) = 0, array(NULL), list)) AS (pos, qty)"
    )
    exploded_df = parsed_df.selectExpr("line_no", *drug_columns, explode_expr)
    invalid_df = parsed_df.where("list IS NULL").drop("list")
    return (
        exploded_df.selectExpr("line_no", "pos + 1 AS pos", *drug_columns, "qty"),
        invalid_df,
    )


def format_drug_combos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode the stored quantity lists into one row per pack, as input for the prices phase.

    Overwrites `exploded_combos`. Rows with an invalid list are written unchanged to
    `exploded_combos_quarantine`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    packs_df, invalid_df = explode_quantities(workspace.read("combo_rows"))
    written_df, _ = run_concurrently(
        lambda: workspace.table("exploded_combos").replace(packs_df),
        lambda: workspace.table("exploded_combos_quarantine").replace(invalid_df),
    )
    return written_df


def parse_prices(prices_df: DataFrame) -> DataFrame:
    """Parse each price string into an amount and a status, and convert pharmacy ID 0 to null."""
    raw_price = col("price")
    return prices_df.withColumn("price_status", price_status(raw_price)).select(
        "line_no",
        "drug_id",
        "drug_name",
        "qty",
        expr("nullif(pharmacy_id, 0) AS pharmacy_id"),
        "pharmacy_name",
        "type",
        parse_price(raw_price).alias("price"),
        "price_status",
        expr("IF(price_status = 'INVALID', price, NULL) AS invalid_text"),
        "fetched_at",
    )


def clean_price_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the stored mixed-format price strings into an amount in cents and a status.

    Values that are not plain numbers, such as `$4.10`, go to `invalid_text` without coercion.
    Overwrites `typed_prices`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.table("typed_prices").replace(
        parse_prices(workspace.read("price_rows"))
    )


def restore_bin_zeros(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore missing leading zeros to the BINs in `adj_rows` and overwrite the table.

    Tools that read the column as a number drop the zeros, causing claims to be rejected. A short
    BIN is padded only if the padded value matches a full-length BIN already in the table.
    """
    adj_table = Workspace(spark, data_dir, out_dir).existing_table("adj_rows")
    adj_df = adj_table.read()
    is_digits = col("bin").rlike(rf"\A[0-9]{{1,{BIN_DIGITS}}}\z")
    full_length_df = adj_df.where(is_digits & (length("bin") == BIN_DIGITS))
    known_bins_df = materialize(
        full_length_df.selectExpr("bin AS padded", "bin AS known_bin").distinct()
    )
    padded_df = adj_df.withColumn(
        "padded", when(is_digits, lpad("bin", BIN_DIGITS, "0"))
    )
    restored_df = lookup_join(padded_df, known_bins_df, ["padded"]).withColumn(
        "bin", coalesce("known_bin", "bin")
    )
    return adj_table.replace(restored_df.select(*adj_df.columns)).drop(
        *METADATA_COLUMNS
    )
