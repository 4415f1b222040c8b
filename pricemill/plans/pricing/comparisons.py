"""Compare the current offers for a pack or a product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    min_by,
    rank,
    row_number,
    struct,
)

from pricemill.functions.numbers import MONEY_TYPE
from pricemill.operators.keyed import earliest, latest, drop_null_rows
from pricemill.plans.harvest.answers import PRICE_TYPES
from pricemill.plans.pricing.offers import (
    OFFER_KEY,
    PACK_KEY,
    get_coupon_offers,
    current_offers,
    pivot_price_types,
)
from pricemill.sources.workspace import Workspace

TOP_N_OFFERS = 3
OUTLIER_FACTOR = 5
MIN_OFFERS_FOR_OUTLIERS = 3

ROUTING_COLUMNS = ["group_id", "bin", "pcn"]


def find_cheapest_offers(price_rows: DataFrame, top_n: int = TOP_N_OFFERS) -> DataFrame:
    """Return the `top_n` cheapest offers per pack and type, with rank (`place`) and `saving`."""
    price_window = Window.partitionBy(*PACK_KEY, "type").orderBy("price", "pharmacy_id")
    unbounded_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = current_offers(price_rows, "pharmacy_name").select(
        *PACK_KEY,
        "type",
        row_number().over(price_window).alias("place"),
        "pharmacy_id",
        "pharmacy_name",
        "price",
        count("*").over(unbounded_window).alias("pharmacy_count"),
        (F.max("price").over(unbounded_window) - col("price"))
        .cast(MONEY_TYPE)
        .alias("saving"),
    )
    return ranked.where(col("place") <= top_n)


def cheapest_pharmacies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the three cheapest pharmacies for every pack and price type.

    `saving` is relative to the most expensive offer. Ties are broken by lowest pharmacy id.
    """
    return find_cheapest_offers(Workspace(spark, data_dir, out_dir).read("price_rows"))


def savings_by_pharmacy(price_rows: DataFrame) -> DataFrame:
    """Pivot prices per pack and pharmacy, adding the cheapest type and coupon savings over cash."""
    best_type = """CASE least(cash_price, coupon_price, gold_price)
        WHEN cash_price THEN 'CASH'
        WHEN coupon_price THEN 'COUPON'
        ELSE 'GOLD'
    END"""
    offers = current_offers(price_rows.where(col("type").isin(*PRICE_TYPES)))
    return pivot_price_types(offers).selectExpr(
        *PACK_KEY,
        "pharmacy_id",
        "cash_price",
        "coupon_price",
        "gold_price",
        f"{best_type} AS best_type",
        f"CAST(cash_price - coupon_price AS {MONEY_TYPE}) AS coupon_saving",
        "double(cash_price - coupon_price) / double(cash_price) AS saving_share",
    )


def coupon_savings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the cash, coupon and gold prices for every pack and pharmacy.

    Ties for `best_type` are broken by least customer effort: cash first, then coupon.
    """
    return savings_by_pharmacy(Workspace(spark, data_dir, out_dir).read("price_rows"))


def get_current_routes(adj_rows: DataFrame) -> DataFrame:
    """Return the latest routing ids per pack and nonzero pharmacy id, regardless of drug name."""
    keys = [*PACK_KEY, "pharmacy_id"]
    valid_rows = drop_null_rows(adj_rows, PACK_KEY).where("pharmacy_id <> 0")
    return latest(
        valid_rows.select(*keys, "line_no", *ROUTING_COLUMNS), keys, ["line_no"]
    ).drop("line_no")


def find_cheapest_claimable(price_rows: DataFrame, adj_rows: DataFrame) -> DataFrame:
    """Return each pack's cheapest coupon offer that has all three routing ids."""
    cheaper_count = (
        rank().over(Window.partitionBy(*PACK_KEY).orderBy("price")).cast("bigint") - 1
    )
    offers = get_coupon_offers(price_rows).withColumn("cheaper_unrouted", cheaper_count)
    routes = drop_null_rows(get_current_routes(adj_rows), ROUTING_COLUMNS)
    cheapest_offers = earliest(
        offers.join(routes, [*PACK_KEY, "pharmacy_id"]),
        PACK_KEY,
        ["price", "pharmacy_id"],
    )
    return cheapest_offers.select(
        *PACK_KEY, "pharmacy_id", "price", *ROUTING_COLUMNS, "cheaper_unrouted"
    )


def best_coupon_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the cheapest claimable coupon for each pack, with its routing ids.

    A coupon is claimable if its current routing has all three ids. `cheaper_unrouted` counts the
    cheaper coupons excluded for missing routing ids.
    """
    read = Workspace(spark, data_dir, out_dir).read
    return find_cheapest_claimable(read("price_rows"), read("adj_rows"))


def find_cheapest_per_unit(price_rows: DataFrame) -> DataFrame:
    """Return the coupon offer with the lowest `unit_price` for each product."""
    # The quotient has scale 23, enough to distinguish any two unit prices; doubles are too imprecise.
    unit_price = expr("CAST(price AS decimal(22,12)) / qty")
    return (
        get_coupon_offers(price_rows.where("qty > 0"))
        .withColumn("unit_price", unit_price)
        .groupBy(*PACK_KEY)
        .agg(F.min(struct("unit_price", "qty", "pharmacy_id", "price")).alias("offer"))
        .groupBy("drug_id")
        .agg(
            F.min("offer").alias("best"),
            count("*").alias("pack_sizes"),
            min_by("offer.unit_price", "qty")
            .cast("double")
            .alias("smallest_pack_unit_price"),
        )
        .selectExpr(
            "drug_id",
            "best.qty",
            "best.pharmacy_id",
            "best.price",
            "double(best.unit_price) AS unit_price",
            "pack_sizes",
            "smallest_pack_unit_price",
        )
    )


def best_pack_size(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the coupon offer with the lowest unit price for each product.

    Ties are broken by smallest pack, then lowest pharmacy id. `smallest_pack_unit_price` is the
    lowest unit price for the smallest pack.
    """
    return find_cheapest_per_unit(
        Workspace(spark, data_dir, out_dir).read("price_rows")
    )


def find_outlier_offers(
    price_rows: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return offers priced above `median * factor` or below `median / factor`, per pack and type."""
    pack_type_window = Window.partitionBy(*PACK_KEY, "type")
    middle_price = expr("IF(abs(2 * place - 1 - pharmacy_count) <= 1, price, NULL)")
    direction = f"""CASE
        WHEN price > median * {factor} THEN 'HIGH'
        WHEN price * {factor} < median THEN 'LOW'
    END"""
    return (
        current_offers(price_rows)
        .withColumn("place", row_number().over(pack_type_window.orderBy("price")))
        .withColumn("pharmacy_count", count("*").over(pack_type_window))
        .where(col("pharmacy_count") >= MIN_OFFERS_FOR_OUTLIERS)
        .withColumn("median", avg(middle_price).over(pack_type_window))
        .selectExpr(
            *OFFER_KEY,
            "line_no",
            "price",
            "double(median) AS median_price",
            "pharmacy_count",
            f"{direction} AS direction",
        )
        .where("direction IS NOT NULL")
    )


def price_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag offers above five times or below a fifth of their pack's median price for refetching.

    At least three offers per pack and type are required to identify an outlier.
    """
    return find_outlier_offers(Workspace(spark, data_dir, out_dir).read("price_rows"))
