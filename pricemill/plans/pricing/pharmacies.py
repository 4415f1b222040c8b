"""Pharmacy reports. Data is skewed to a few chains, so no task collects all rows of a pharmacy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    ln,
    percentile_approx,
    struct,
)

from pricemill.operators.keyed import lookup_join, drop_null_rows
from pricemill.operators.linear import solve_symmetric
from pricemill.operators.pairwise import aggregate_pairs
from pricemill.operators.staging import materialize
from pricemill.plans.pricing.comparisons import ROUTING_COLUMNS, get_current_routes
from pricemill.plans.pricing.offers import (
    PACK_KEY,
    RECENCY_ORDER,
    get_coupon_offers,
    parse_pharmacy_prices,
)
from pricemill.sources.workspace import Workspace

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def summarize_pharmacies(price_rows: DataFrame) -> DataFrame:
    """Return each non-placeholder pharmacy's latest name, counts and first and last seen times."""
    pharmacy_rows = price_rows.where("pharmacy_id <> 0")
    per_name = pharmacy_rows.groupBy("pharmacy_id", "pharmacy_name").agg(
        expr("bool_or(type = 'GOLD') AS has_gold"),
        F.min("fetched_at").alias("first_seen"),
        F.max(struct(*RECENCY_ORDER)).alias("last"),
    )
    pharmacies = per_name.groupBy("pharmacy_id").agg(
        expr(
            "max_by(pharmacy_name, last) FILTER (WHERE pharmacy_name IS NOT NULL) AS name"
        ),
        count("pharmacy_name").alias("name_count"),
        bool_or("has_gold").alias("has_gold"),
        F.min("first_seen").alias("first_seen"),
        F.max("last.fetched_at").alias("last_seen"),
    )
    packs = (
        drop_null_rows(pharmacy_rows, PACK_KEY)
        .select("pharmacy_id", *PACK_KEY)
        .distinct()
    )
    return pharmacies.join(
        packs.groupBy("pharmacy_id").count(), "pharmacy_id", "left"
    ).selectExpr(
        "pharmacy_id",
        "name AS pharmacy_name",
        "name_count",
        "coalesce(count, 0) AS pack_count",
        "has_gold",
        "first_seen",
        "last_seen",
    )


def pharmacy_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the list of pharmacies from the stored prices, with current names and coverage."""
    return summarize_pharmacies(Workspace(spark, data_dir, out_dir).read("price_rows"))


def summarize_route_usage(adj_rows: DataFrame) -> DataFrame:
    """Return one row per pharmacy and current route, with its share of the pharmacy's packs."""
    routes = (
        get_current_routes(adj_rows)
        .where(coalesce(*ROUTING_COLUMNS).isNotNull())
        .groupBy("pharmacy_id", *ROUTING_COLUMNS)
        .agg(count("*").alias("pack_count"))
    )
    nulls_last = ", ".join(f"{column} IS NULL, {column}" for column in ROUTING_COLUMNS)
    routes = routes.withColumn("precedence", expr(f"struct(-pack_count, {nulls_last})"))
    pharmacies = routes.groupBy("pharmacy_id").agg(
        F.sum("pack_count").alias("all_packs"), F.min("precedence").alias("first")
    )
    return lookup_join(routes, pharmacies, ["pharmacy_id"]).selectExpr(
        "pharmacy_id",
        *ROUTING_COLUMNS,
        "pack_count",
        "pack_count / all_packs AS share",
        "precedence <=> first AS is_main",
        r"bin IS NOT NULL AND bin RLIKE r'\A[0-9]{6}\z' AS bin_valid",
    )


def routing_by_pharmacy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each pharmacy's claim routes, flagging its main route and any invalid BINs.

    The main route has the most packs; ties go to the lowest ids, nulls last. A valid BIN has six
    digits.
    """
    return summarize_route_usage(Workspace(spark, data_dir, out_dir).read("adj_rows"))


def compute_price_quantiles(price_rows: DataFrame) -> DataFrame:
    """Compute the exact count and approximate percentiles of prices per pharmacy and type."""
    prices = parse_pharmacy_prices(price_rows)
    fractions = [percent / 100 for percent in PERCENTILES]
    price_stats = prices.groupBy("pharmacy_id", "type").agg(
        count("*").alias("price_count"),
        percentile_approx("price", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
    )
    quantiles = [
        f"quantiles[{index}] AS p{percent}" for index, percent in enumerate(PERCENTILES)
    ]
    return price_stats.selectExpr("pharmacy_id", "type", "price_count", *quantiles)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of all historical prices per pharmacy and type."""
    return compute_price_quantiles(
        Workspace(spark, data_dir, out_dir).read("price_rows")
    )


def _aggregate_pharmacy_pairs(offers: DataFrame) -> DataFrame:
    offers_with_cents = offers.withColumn("cents", expr("bigint(price * 100)"))
    return aggregate_pairs(offers_with_cents, PACK_KEY, "pharmacy_id", "cents")


def compare_pharmacy_pairs(price_rows: DataFrame) -> DataFrame:
    """Return one row per pair of pharmacies with a coupon offer for the same pack."""
    offers = get_coupon_offers(price_rows)
    return _aggregate_pharmacy_pairs(offers).selectExpr(
        "a AS pharmacy_a",
        "b AS pharmacy_b",
        "shared AS shared_packs",
        "a_lower AS a_cheaper",
        "b_lower AS b_cheaper",
        "CAST(difference / 100 AS decimal(22,2)) AS total_difference",
    )


def pharmacy_head_to_head(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each pair of pharmacies on the coupon prices of the packs that both sell.

    `total_difference` is the sum of `pharmacy_a`'s prices minus `pharmacy_b`'s.
    """
    return compare_pharmacy_pairs(
        Workspace(spark, data_dir, out_dir).read("price_rows")
    )


def fit_price_levels(price_rows: DataFrame) -> DataFrame:
    """Return one row per pharmacy with its coupon offer count and fitted `price_level`."""
    offers = materialize(get_coupon_offers(price_rows))
    pack_window = Window.partitionBy(*PACK_KEY)
    centered = offers.select(
        col("pharmacy_id").alias("id"),
        (ln("price") - avg(ln("price")).over(pack_window)).alias("excess"),
        count("*").over(pack_window).alias("pack_offers"),
    )
    equations = materialize(
        centered.groupBy("id").agg(
            count("*").alias("offer_count"),
            expr("1 + sum(1 - 1 / pack_offers) AS diagonal"),
            F.sum("excess").alias("target"),
        )
    )
    off_diagonal = _aggregate_pharmacy_pairs(offers).selectExpr(
        "a", "b", "-closeness AS entry"
    )
    return equations.join(solve_symmetric(equations, off_diagonal), "id").selectExpr(
        "id AS pharmacy_id", "offer_count", "exp(solution) AS price_level"
    )


def pharmacy_price_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each pharmacy's relative coupon price level, controlling for its pack mix.

    Fits ln(price) = pack effect + pharmacy effect by least squares, with a unit ridge penalty on
    the pharmacy effects; `price_level` is exp(pharmacy effect). The optimal pack effect is the mean
    log price after subtracting the pharmacy effects. Substituting it gives one equation per
    pharmacy, whose terms are sums over the offers, so the solver need not iterate over the offers.
    """
    return fit_price_levels(Workspace(spark, data_dir, out_dir).read("price_rows"))
