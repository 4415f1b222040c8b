"""Enrich and analyze offers using product and drug attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from pricemill.functions.numbers import MONEY_TYPE
from pricemill.operators.keyed import earliest, lookup_join, drop_null_rows
from pricemill.operators.medians import exact_medians
from pricemill.operators.staging import materialize
from pricemill.plans.pricing.offers import (
    OFFER_KEY,
    PACK_KEY,
    get_coupon_offers,
    current_offers,
    get_latest_products,
    with_drug_info,
)
from pricemill.sources.workspace import Workspace


def enrich_offers(
    price_rows: DataFrame, combo_rows: DataFrame, info_rows: DataFrame
) -> DataFrame:
    """Left-join current offers to their product and drug attributes."""
    offers = current_offers(price_rows, "pharmacy_name")
    offers = offers.select(*OFFER_KEY, "price", "pharmacy_name", "fetched_at")
    products = with_drug_info(
        get_latest_products(combo_rows), info_rows, "drug_class", "schedule"
    )
    return lookup_join(offers, products, ["drug_id"])


def price_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `price_catalog` with every offer and its drug, form, dosage and class.

    Offers with no matching product are retained.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    offers = enrich_offers(
        *map(workspace.read, ["price_rows", "combo_rows", "info_rows"])
    )
    return workspace.table("price_catalog").replace(offers)


def summarize_by_class(
    price_rows: DataFrame, combo_rows: DataFrame, info_rows: DataFrame
) -> DataFrame:
    """Compute counts and min, median and max prices by type and drug class, with per-type totals."""
    offers = current_offers(price_rows).select("type", "drug_id", "price")
    products = with_drug_info(get_latest_products(combo_rows), info_rows, "drug_class")
    drug_classes = products.select("drug_id", "drug_class")
    rollup_levels = """array(
        struct(false AS is_total, drug_class), struct(true AS is_total, NULL AS drug_class)
    )"""
    rollup_rows = materialize(
        lookup_join(offers, drug_classes, ["drug_id"])
    ).selectExpr("type", f"inline({rollup_levels})", "drug_id", "price")
    group_keys = ["type", "is_total", "drug_class"]
    summary = rollup_rows.groupBy(*group_keys).agg(
        count("*").alias("offer_count"),
        count_distinct("drug_id").alias("product_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    medians = exact_medians(rollup_rows, group_keys, "price", "median_price")
    return lookup_join(summary, medians, group_keys).select(
        *group_keys,
        "offer_count",
        "product_count",
        "min_price",
        "median_price",
        "max_price",
    )


def class_price_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the offers by price type and drug class, with a total for each type.

    Offers with an unknown class form a separate group. Medians are exact.
    """
    read = Workspace(spark, data_dir, out_dir).read
    return summarize_by_class(read("price_rows"), read("combo_rows"), read("info_rows"))


def compare_brands_to_generics(
    price_rows: DataFrame, combo_rows: DataFrame, info_rows: DataFrame
) -> DataFrame:
    """Join each priced brand pack to its cheapest equivalent generic pack."""
    offers = get_coupon_offers(price_rows)
    min_prices = offers.groupBy(*PACK_KEY).agg(F.min("price").alias("price"))
    products = with_drug_info(
        get_latest_products(combo_rows), info_rows, "sub_name"
    ).selectExpr(
        "drug_id",
        "generic_status",
        "lower(IF(generic_status = 'brand', sub_name, drug_name)) AS generic_name",
        "form",
        "dosage",
    )
    join_keys = ["generic_name", "form", "dosage", "qty"]
    packs = materialize(
        drop_null_rows(
            lookup_join(min_prices, products, ["drug_id"], "inner"), join_keys
        )
    )

    brands = packs.where("generic_status = 'brand'").withColumnRenamed(
        "price", "brand_price"
    )
    generics = packs.where("generic_status = 'generic'").selectExpr(
        *join_keys, "price AS generic_price", "drug_id AS generic_drug_id"
    )
    cheapest_generics = earliest(
        generics, join_keys, ["generic_price", "generic_drug_id"]
    )
    return lookup_join(brands, cheapest_generics, join_keys, "inner").selectExpr(
        *PACK_KEY,
        "brand_price",
        "generic_drug_id",
        "generic_price",
        f"CAST(brand_price - generic_price AS {MONEY_TYPE}) AS saving",
    )


def generic_savings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the lowest coupon prices of each brand pack and its cheapest generic equivalent.

    A generic matches when its name equals the brand's `sub_name` (case-insensitive) and it has the
    same form, dosage and quantity. The saving can be negative.
    """
    read = Workspace(spark, data_dir, out_dir).read
    return compare_brands_to_generics(
        read("price_rows"), read("combo_rows"), read("info_rows")
    )
