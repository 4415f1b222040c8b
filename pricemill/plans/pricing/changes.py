"""Detect changes between newly crawled prices and those stored by earlier runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from pricemill.functions.binding import with_pushdown_barrier
from pricemill.functions.numbers import MONEY_TYPE, parse_price
from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.keyed import latest, drop_null_rows
from pricemill.operators.staging import materialize
from pricemill.phases import PRICES
from pricemill.plans.harvest.answers import FAILED, parse_responses, explode_result_rows
from pricemill.plans.pricing.offers import OFFER_KEY, PACK_KEY, RECENCY_ORDER
from pricemill.sources.workspace import Workspace

_IS_OFFER = "pharmacy_id <> 0 AND price > 0"

_CHANGE_TYPE_EXPR = """CASE
    WHEN old_price IS NULL THEN 'ADDED'
    WHEN new_price IS NULL THEN 'DROPPED'
    WHEN new_price > old_price THEN 'RAISED'
    ELSE 'LOWERED'
END"""


def _get_latest_stored_offers(price_rows: DataFrame) -> DataFrame:
    """Return the offers in each pack's latest stored response, with their `old_price`.

    Non-offer rows still count toward the latest fetch time, so they enter the window with a null
    pharmacy id. The window holds one row per pharmacy and type, however often a pack was polled.
    """
    parsed_rows = (
        price_rows.withColumn("price", with_pushdown_barrier(parse_price(col("price"))))
        .withColumn("pharmacy_id", expr(f"IF({_IS_OFFER}, pharmacy_id, NULL)"))
        .select(*OFFER_KEY, *RECENCY_ORDER, "price")
    )
    return (
        latest(parsed_rows, OFFER_KEY, RECENCY_ORDER)
        .withColumn(
            "last_fetch", F.max("fetched_at").over(Window.partitionBy(*PACK_KEY))
        )
        .where("fetched_at = last_fetch AND pharmacy_id IS NOT NULL")
        .selectExpr(*OFFER_KEY, "price AS old_price")
    )


def detect_price_changes(price_rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Return offers that differ between each pack's latest stored and latest captured responses."""
    responses = parse_responses(drop_null_rows(captures, PACK_KEY), PRICES).where(
        col("outcome") != FAILED
    )
    latest_responses = materialize(
        latest(responses.select(*PACK_KEY, "seq", "rows"), PACK_KEY, ["seq"])
    )
    captured_offers = explode_result_rows(latest_responses, PRICES).where(_IS_OFFER)
    new_prices = captured_offers.groupBy(*OFFER_KEY).agg(
        max_by("price", "pos").alias("new_price")
    )
    old_prices = _get_latest_stored_offers(
        bloom_prefilter(
            drop_null_rows(price_rows, PACK_KEY), latest_responses, PACK_KEY
        )
    )
    return (
        old_prices.join(new_prices, OFFER_KEY, "full")
        .where("NOT old_price <=> new_price")
        .join(latest_responses.select(*PACK_KEY, "seq"), PACK_KEY)
        .selectExpr(
            *OFFER_KEY,
            f"{_CHANGE_TYPE_EXPR} AS change",
            "old_price",
            "new_price",
            f"CAST(new_price - old_price AS {MONEY_TYPE}) AS difference",
            "seq",
        )
    )


def fresh_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report prices that were added, dropped, raised or lowered in the new crawl.

    Each pack with a new response is compared with its latest stored response, regardless of drug
    name. Only positive prices with a nonzero pharmacy id count, and the last one per pharmacy and
    type is used. If a response has no such prices, all of the pack's stored prices are reported as
    dropped. `seq` identifies the new response.
    """
    read = Workspace(spark, data_dir, out_dir).read
    return detect_price_changes(read("price_rows"), read("captures"))
