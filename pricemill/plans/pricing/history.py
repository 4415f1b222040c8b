"""Price history across crawls, and stale price requests that are due for a refresh."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, struct, unix_micros

from pricemill.functions.attempts import parse_response
from pricemill.functions.clock import MICROS_PER_DAY, utc_week_start
from pricemill.operators.keyed import latest, drop_null_rows
from pricemill.operators.ordered import Sequences, max_before, min_after, sum_after
from pricemill.operators.staging import materialize
from pricemill.phases import PRICES
from pricemill.plans.pricing.offers import OFFER_KEY, RECENCY_ORDER, get_valid_prices
from pricemill.sources.workspace import Workspace

STALE_AFTER_DAYS = 30


def build_price_periods(price_rows: DataFrame) -> DataFrame:
    """Return one row per period of consecutive observations of an offer at the same price.

    A period starts wherever the price differs from the previous observation (`before`). Its
    observation count is the number of `later` observations at its start minus the number at the
    start of the next period.
    """
    prices = get_valid_prices(price_rows)
    observations = latest(
        prices.select(*OFFER_KEY, *RECENCY_ORDER, "price"),
        [*OFFER_KEY, "fetched_at"],
        ["line_no"],
    )
    return (
        Sequences.of(
            materialize(observations.drop("line_no")), OFFER_KEY, ["fetched_at"]
        )
        .with_running(
            before=max_before(struct("fetched_at", "price")), later=sum_after(lit(1))
        )
        .where("NOT price <=> before.price")
        .with_running(next_change=min_after(struct("fetched_at", "later")))
        .rows.selectExpr(
            *OFFER_KEY,
            "fetched_at AS valid_from",
            "next_change.fetched_at AS valid_to",
            "price",
            "before.price AS previous_price",
            "coalesce(later - next_change.later, later + 1) AS observations",
        )
    )


def price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collapse repeated crawls into validity periods for each pharmacy's price (SCD Type 2).

    Each period ends where the next begins, and the last is open-ended. Rows are ordered by fetch
    time regardless of storage order; for equal timestamps, the highest `line_no` is kept.
    """
    return build_price_periods(Workspace(spark, data_dir, out_dir).read("price_rows"))


def compute_weekly_changes(price_rows: DataFrame) -> DataFrame:
    """Count price increases and decreases per week and type, with the geometric mean ratio."""
    prices = get_valid_prices(price_rows)
    week_start = utc_week_start(col("fetched_at")).alias("week_start")
    prices_with_week = prices.select(*OFFER_KEY, week_start, *RECENCY_ORDER, "price")
    previous_price = lag("price").over(
        Window.partitionBy(*OFFER_KEY).orderBy("week_start")
    )
    return (
        latest(prices_with_week, [*OFFER_KEY, "week_start"], RECENCY_ORDER)
        .withColumn("earlier", previous_price)
        .where("earlier IS NOT NULL")
        .groupBy("week_start", "type")
        .agg(
            count("*").alias("compared"),
            expr("count_if(price > earlier) AS raised"),
            expr("count_if(price < earlier) AS lowered"),
            expr("exp(avg(ln(double(price) / double(earlier)))) AS mean_ratio"),
        )
    )


def weekly_price_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure weekly price changes for the same packs at the same pharmacies.

    Each offer's last price in a week is compared with that of its previous observed week.
    `mean_ratio` is the geometric mean of new price / previous price. Weeks start on Monday, UTC.
    """
    return compute_weekly_changes(
        Workspace(spark, data_dir, out_dir).read("price_rows")
    )


def find_stale_requests(
    price_rows: DataFrame, captures: DataFrame, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return requests whose last response is more than `days` older than the latest overall."""
    request_key = ["drug_id", "drug_name", "qty"]
    captured_responses = (
        captures.where(col("phase") == PRICES.name)
        .withColumn(
            "doc", parse_response("struct<data: struct<apiV4Prices: struct<>>>")
        )
        .where("doc.data.apiV4Prices IS NOT NULL")
        .select(*request_key, "captured_at")
    )
    responses = price_rows.select(*request_key, "fetched_at").union(captured_responses)
    last_answered = F.max("fetched_at").alias("last_answered")
    requests = materialize(
        drop_null_rows(responses, request_key).groupBy(*request_key).agg(last_answered)
    )

    reference_time = requests.agg(F.max("last_answered")).scalar()
    return (
        requests.withColumn(
            "age", unix_micros(reference_time) - unix_micros("last_answered")
        )
        .where(col("age") > days * MICROS_PER_DAY)
        .selectExpr(
            *request_key, "last_answered", f"int(age DIV {MICROS_PER_DAY}) AS age_days"
        )
    )


def stale_price_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the price requests whose latest response is over 30 days old, for the next crawl.

    Both stored rows and captured responses count. Age is measured from the latest response in the
    data rather than the current time, so the result is deterministic.
    """
    read = Workspace(spark, data_dir, out_dir).read
    return find_stale_requests(read("price_rows"), read("captures"))
