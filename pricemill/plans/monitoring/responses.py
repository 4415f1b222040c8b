"""Validate and profile captured responses, including data that the harvest jobs skip."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
)

from pricemill.functions.attempts import parse_response
from pricemill.phases import PHASE_NAMES, PHASES, PRICES
from pricemill.plans.harvest.answers import PRICE_TYPES
from pricemill.sources.workspace import Workspace

FIELD_PATH_DEPTH = 3

_RESPONSE_ENVELOPE_SCHEMA = (
    "struct<errors: array<struct<message: string>>, data: struct<>>"
)
_PRICE_ENTRIES_SCHEMA = """struct<data: struct<apiV4Prices: struct<results: array<struct<
    pharmacy: struct<>, prices: array<struct<price: string, type: string>>>>>>>"""


def with_routes(captures: DataFrame) -> DataFrame:
    """Add the validation `outcome`, its `route` and any error `detail` to each capture."""
    is_missing_key = " OR ".join(
        f"(phase = '{phase.name}' AND {column} IS NULL)"
        for phase in PHASES
        for column in phase.request
    )
    outcome = f"""CASE
        WHEN phase NOT IN {PHASE_NAMES} THEN 'UNKNOWN_PHASE'
        WHEN {is_missing_key} THEN 'MISSING_KEY'
        WHEN status IS NULL THEN 'NO_RESPONSE'
        WHEN status <> 200 THEN 'HTTP_ERROR'
        WHEN doc IS NULL THEN 'MALFORMED'
        WHEN array_size(doc.errors) > 0 THEN 'API_ERROR'
        WHEN doc.data IS NULL THEN 'NO_DATA'
        ELSE 'OK'
    END"""
    route = """CASE
        WHEN outcome IN ('UNKNOWN_PHASE', 'MISSING_KEY') THEN 'invalid'
        WHEN outcome = 'API_ERROR' THEN 'errors'
        WHEN outcome = 'OK' THEN 'accepted'
        ELSE 'failed'
    END"""
    detail = """CASE outcome
        WHEN 'NO_RESPONSE' THEN error
        WHEN 'HTTP_ERROR' THEN string(status)
        WHEN 'API_ERROR' THEN get(doc.errors, 0).message
    END"""
    return (
        captures.withColumn("doc", parse_response(_RESPONSE_ENVELOPE_SCHEMA))
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr("*", f"{route} AS route", f"{detail} AS detail")
        .drop("doc")
    )


def route_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each capture and route it to `accepted`, `errors`, `failed` or `invalid`.

    Overwrites `routed_captures` in one pass. Each `route=NAME` partition is a standalone Parquet
    table containing the request fields and the raw body.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    routed = with_routes(workspace.read("captures").distinct())
    written = workspace.table("routed_captures", partition_by=["route"]).replace(routed)
    return written.select("seq", "phase", "outcome", "route", "detail")


def count_price_entry_outcomes(captures: DataFrame) -> DataFrame:
    """Count price entries and the captures containing them, by price type and outcome (`fate`)."""
    entries = f"""flatten(array_compact(transform(doc.data.apiV4Prices.results, result ->
        transform(result.prices, entry -> struct(
            entry.type AS type,
            CASE
                WHEN result.pharmacy IS NULL THEN 'NO_PHARMACY'
                WHEN entry.type IS NULL OR entry.type NOT IN {PRICE_TYPES} THEN 'OTHER_TYPE'
                WHEN entry.price IS NULL THEN 'NO_AMOUNT'
                ELSE 'KEPT'
            END AS fate
        ))
    )))"""
    return (
        captures.where(col("phase") == PRICES.name)
        .select("seq", parse_response(_PRICE_ENTRIES_SCHEMA).alias("doc"))
        .selectExpr("seq", f"{entries} AS entries")
        .distinct()
        .selectExpr("entries", "explode(array_distinct(entries)) AS kind")
        .groupBy("kind.type", "kind.fate")
        .agg(
            expr(
                "sum(size(entries) - size(array_remove(entries, kind))) AS entry_count"
            ),
            count("*").alias("capture_count"),
        )
    )


def price_entry_census(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the price entries that the harvest jobs keep or drop, by type and reason.

    Includes superseded responses, so a new price type is reported as soon as it appears.
    """
    return count_price_entry_outcomes(
        Workspace(spark, data_dir, out_dir).read("captures")
    )


def _extract_field_paths(fields: Column, depth: int, prefix: Column) -> Column:
    """Recursively extract paths from a map of JSON fields, flagging JSON null values."""

    def extract_entry_paths(field: Column) -> Column:
        path = concat(prefix, field.key)
        current_path = array(
            struct(path.alias("path"), is_variant_null(field.value).alias("is_null"))
        )
        if depth == 1:
            return current_path
        nested_fields = field.value.try_cast("map<string, variant>")
        nested_paths = _extract_field_paths(
            nested_fields, depth - 1, concat(path, lit("."))
        )
        return coalesce(concat(current_path, nested_paths), current_path)

    return flatten(transform(map_entries(fields), extract_entry_paths))


def profile_field_presence(captures: DataFrame) -> DataFrame:
    """Return response counts, null counts and first/last seen times per phase and field path."""
    shape = sort_array(_extract_field_paths(col("doc"), FIELD_PATH_DEPTH, lit("")))
    # Most responses share a few shapes, so paths are exploded per shape instead of per capture.
    shape_stats = (
        captures.withColumn("doc", parse_response("map<string, variant>"))
        .where("doc IS NOT NULL")
        .select("seq", "phase", "captured_at", shape.alias("shape"))
        .distinct()
        .groupBy("phase", "shape")
        .agg(
            count("*").alias("captures"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )
    is_null = "array_contains(shape, struct(path, true AS is_null))"
    return (
        shape_stats.selectExpr("*", "explode(array_distinct(shape.path)) AS path")
        .groupBy("phase", "path")
        .agg(
            F.sum("captures").alias("capture_count"),
            expr(f"sum(IF({is_null}, captures, 0)) AS null_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def response_field_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which response fields appear in each phase and when, to detect API schema drift.

    A path has up to three object keys. Arrays and JSON embedded in strings are not traversed.
    """
    return profile_field_presence(Workspace(spark, data_dir, out_dir).read("captures"))
