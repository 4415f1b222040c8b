"""Streaming jobs for price observations, latest prices and the coupon routing backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr

from pricemill.operators.keyed import latest, union_all, drop_null_rows
from pricemill.phases import ADJ, PRICES, Phase
from pricemill.plans.harvest.answers import FAILED, parse_responses, explode_result_rows
from pricemill.plans.pricing.offers import OFFER_KEY
from pricemill.sources.schemas import RESULT_COLUMNS
from pricemill.sources.workspace import Workspace
from pricemill.streaming.runner import (
    run_available_now,
    run_foreach_batch,
    materialize_aggregate,
    read_landed_stream,
)

# Columns of an offer observation, in order of sort precedence.
_OBSERVATION_COLUMNS = ("captured_at", "seq", "price")


def _answers(captures_df: DataFrame, phase: Phase) -> DataFrame:
    return parse_responses(captures_df, phase).where(col("outcome") != FAILED)


def _extract_observations(responses_df: DataFrame) -> DataFrame:
    prices_df = explode_result_rows(responses_df, PRICES)
    return prices_df.select("seq", "pos", "captured_at", *RESULT_COLUMNS[PRICES.name])


def stream_price_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract prices from landed captures into an append-only table of all observations.

    Each capture's rows are appended exactly once to `price_observations`: the state store
    deduplicates captures, and the file sink tracks committed batches.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    name = "price_observations"
    responses_df = _answers(read_landed_stream(workspace, "captures"), PRICES)
    observations_df = _extract_observations(responses_df.dropDuplicates(["seq"]))
    path = workspace.path(name)
    run_available_now(
        workspace,
        name,
        observations_df.writeStream.format("parquet").option("path", path),
    )
    return spark.read.schema(observations_df.schema).parquet(path)


def _get_last_two_observations(observations_df: DataFrame) -> DataFrame:
    """Return one row per offer with its two latest observations, ignoring duplicates.

    Spark applies the rank limit in each task before the shuffle, so frequently polled offers do
    not cause skew.
    """
    recency_rank = dense_rank().over(
        Window.partitionBy(*OFFER_KEY).orderBy(desc("captured_at"), desc("seq"))
    )
    last_two_df = observations_df.withColumn("age", recency_rank).where("age <= 2")
    return last_two_df.groupBy(*OFFER_KEY).agg(
        *(
            expr(f"max(IF(age = 1, {name}, NULL)) AS {name}")
            for name in _OBSERVATION_COLUMNS
        ),
        *(
            expr(f"max(IF(age = 2, {name}, NULL)) AS previous_{name}")
            for name in _OBSERVATION_COLUMNS
        ),
    )


def _merge_offers(stored: DataFrame, changes: DataFrame) -> DataFrame:
    offers_df = stored.unionByName(changes)
    previous_df = offers_df.select(
        *OFFER_KEY, *(f"previous_{name}" for name in _OBSERVATION_COLUMNS)
    )
    observations_df = offers_df.select(*OFFER_KEY, *_OBSERVATION_COLUMNS).union(
        previous_df
    )
    return _get_last_two_observations(observations_df.where("seq IS NOT NULL"))


def stream_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each pharmacy's latest and previous price for a pack.

    `latest_prices` also records when the previous price was observed. Late or duplicate data can
    only affect the last two observations, so the stream needs no other state.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    observations_df = _extract_observations(
        _answers(read_landed_stream(workspace, "captures"), PRICES)
    )
    valid_df = drop_null_rows(observations_df, [*OFFER_KEY, "price"]).select(
        *OFFER_KEY, *_OBSERVATION_COLUMNS, "pos"
    )
    table = workspace.keyed_table(
        "latest_prices", _get_last_two_observations(valid_df).schema, OFFER_KEY
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            _get_last_two_observations(latest(batch_df, [*OFFER_KEY, "seq"], ["pos"])),
            _merge_offers,
        )

    run_foreach_batch(workspace, "latest_prices", valid_df, write_batch)
    return table.read().select(
        *OFFER_KEY, "price", "captured_at", "seq", "previous_price"
    )


def stream_adj_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track which coupon prices still need routing IDs, as input for the adj phase.

    A coupon is WAITING if it has no routing, OUTDATED if it was repriced after routing, and CURRENT
    otherwise. Updates `adj_backlog`. The state store retains routing that arrives before its price.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    captures_df = read_landed_stream(workspace, "captures")
    coupon_prices_df = _extract_observations(_answers(captures_df, PRICES)).where(
        "type = 'COUPON'"
    )
    routing_df = _answers(captures_df, ADJ)
    events_df = union_all(
        [
            coupon_prices_df.selectExpr(*ADJ.request, "captured_at AS priced_at"),
            routing_df.selectExpr(*ADJ.request, "captured_at AS routed_at"),
        ]
    )
    state_sql = """CASE
        WHEN routed_at IS NULL THEN 'WAITING'
        WHEN routed_at < priced_at THEN 'OUTDATED'
        WHEN routed_at >= priced_at THEN 'CURRENT'
    END"""
    backlog_df = (
        drop_null_rows(events_df, ADJ.request)
        .groupBy(*ADJ.request)
        .agg(
            F.max("priced_at").alias("priced_at"), F.max("routed_at").alias("routed_at")
        )
        .withColumn("state", expr(state_sql))
        .where("priced_at IS NOT NULL")
    )
    return materialize_aggregate(workspace, "adj_backlog", backlog_df, ADJ.request)
