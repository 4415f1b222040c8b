"""Shared definitions and transformations for the price reports.

A product is one form and dosage of a drug (`drug_id`), a pack is a quantity of a product, and an
offer is the latest valid price of one type that a pharmacy has quoted for a pack.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricemill.functions.binding import with_pushdown_barrier
from pricemill.functions.numbers import parse_price
from pricemill.operators.keyed import latest, lookup_join, drop_null_rows
from pricemill.plans.harvest.answers import PRICE_TYPES

PACK_KEY = ["drug_id", "qty"]
OFFER_KEY = [*PACK_KEY, "pharmacy_id", "type"]
RECENCY_ORDER = ["fetched_at", "line_no"]


def parse_pharmacy_prices(price_rows: DataFrame) -> DataFrame:
    """Parse `price` as a number, dropping placeholder pharmacies and invalid prices."""
    price = with_pushdown_barrier(parse_price(col("price")))
    return (
        price_rows.where("pharmacy_id <> 0")
        .withColumn("price", price)
        .where("price >= 0")
    )


def get_valid_prices(price_rows: DataFrame) -> DataFrame:
    """Return the pharmacy prices that are positive and have a non-null pack key."""
    return parse_pharmacy_prices(drop_null_rows(price_rows, PACK_KEY)).where(
        "price > 0"
    )


def current_offers(price_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest row per offer, with its `price`, `fetched_at` and `line_no`.

    However often a pack was polled, it has at most one offer per pharmacy and type, so window
    partitions by pack stay small.
    """
    columns = [*OFFER_KEY, *RECENCY_ORDER, "price", *extra_columns]
    return latest(
        get_valid_prices(price_rows).select(*columns), OFFER_KEY, RECENCY_ORDER
    )


def get_coupon_offers(price_rows: DataFrame) -> DataFrame:
    """Return the current COUPON `price` for each pack and pharmacy."""
    return current_offers(price_rows.where("type = 'COUPON'")).select(
        *PACK_KEY, "pharmacy_id", "price"
    )


def pivot_price_types(offers: DataFrame) -> DataFrame:
    """Pivot offers into `coupon_price`, `cash_price` and `gold_price` per pack and pharmacy."""
    price_columns = [
        expr(
            f"max(IF(type = '{price_type}', price, NULL)) AS {price_type.lower()}_price"
        )
        for price_type in PRICE_TYPES
    ]
    return offers.groupBy(*PACK_KEY, "pharmacy_id").agg(*price_columns)


def get_latest_products(combo_rows: DataFrame) -> DataFrame:
    """Return each product's name, generic status, form and dosage from its latest stored row."""
    products = drop_null_rows(combo_rows, ["drug_id"]).drop("qtys")
    return latest(products, ["drug_id"], ["line_no"]).drop("line_no")


def with_drug_info(df: DataFrame, info_rows: DataFrame, *columns: str) -> DataFrame:
    """Left-join `columns` from the latest info row per `drug_name`; unmatched rows get nulls."""
    drug_info = drop_null_rows(info_rows, ["drug_name"]).select(
        "drug_name", "line_no", *columns
    )
    return lookup_join(
        df, latest(drug_info, ["drug_name"], ["line_no"]).drop("line_no"), ["drug_name"]
    )
