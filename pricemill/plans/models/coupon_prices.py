"""Estimate coupon prices from related prices.

A linear regression on log prices uses the pharmacy's own cash and gold prices, competitor prices
for the same pack and the prices of the product's other packs, plus categorical effects for
pharmacy, form and generic status.

Products are split into folds, and each fold is predicted by a model trained on the others. A
coupon price is used only in the features of other rows of the same product, which share its fold,
so it cannot leak into its own prediction.
"""

from functools import partial

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from pricemill.functions.scoring import linear_score
from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.staging import materialize, run_concurrently
from pricemill.plans.pricing.offers import (
    PACK_KEY,
    current_offers,
    get_latest_products,
    pivot_price_types,
)
from pricemill.sources.workspace import Workspace

NUM_FOLDS = 3

# Log prices used to predict a row's coupon price, ordered from most to least informative.
_REFERENCE_PRICE_COLUMNS = [
    "gold",
    "rival_coupon",
    "cash",
    "pack_cash",
    "other_pack_coupon",
]
_CATEGORICAL_COLUMNS = ["pharmacy", "form", "generic_status"]
_HASH_BUCKETS = 512
_REG_PARAM = 1e-3
_LOWEST_PRICE, _HIGHEST_PRICE = 0.01, 1e9


def _with_reference_prices(prices: DataFrame) -> DataFrame:
    """Add the reference price columns. Decimal sums are exact, so excluded prices cannot leak."""
    log_prices = prices.selectExpr(
        "*",
        "CAST(ln(coupon_price) AS decimal(8,6)) AS coupon",
        "ln(cash_price) AS cash",
        "ln(gold_price) AS gold",
        "ln(greatest(qty, 1)) AS size",
        "IF(coupon_price IS NULL, 0, 1) AS own",
    )
    product_totals = log_prices.groupBy("drug_id").agg(
        F.sum("coupon").alias("product_sum"),
        F.sum("own").alias("product_count"),
        expr("sum(size * own) AS product_size"),
    )
    pack_window = Window.partitionBy(*PACK_KEY)
    with_pack_totals = log_prices.withColumns(
        {
            "pack_sum": zeroifnull(F.sum("coupon").over(pack_window)),
            "pack_count": F.sum("own").over(pack_window),
            "pack_cash": avg("cash").over(pack_window),
        }
    )
    other_pack_price_count = "nullif(product_count - pack_count, 0)"
    return lookup_join(with_pack_totals, product_totals, ["drug_id"]).selectExpr(
        "*",
        "double(pack_sum - zeroifnull(coupon)) / nullif(pack_count - own, 0) AS rival_coupon",
        f"double(product_sum - pack_sum) / {other_pack_price_count} AS other_pack_coupon",
        f"zeroifnull(size - (product_size - size * pack_count) / {other_pack_price_count}) AS relative_size",
    )


def _with_features(rows: DataFrame) -> DataFrame:
    """Add features to predict the residual from `guess`, the row's best available reference price.

    Each term gets a separate coefficient for each reference price that can serve as this baseline.
    """
    rows = rows.withColumn("best_hint", coalesce(*_REFERENCE_PRICE_COLUMNS))
    rows = rows.withColumn("guess", coalesce("best_hint", lit(0.0)))
    terms = []
    for rank, reference in enumerate(_REFERENCE_PRICE_COLUMNS):
        is_baseline = " AND ".join(
            [
                *(f"{c} IS NULL" for c in _REFERENCE_PRICE_COLUMNS[:rank]),
                f"{reference} IS NOT NULL",
            ]
        )
        deviations = [
            f"zeroifnull({fallback} - guess)"
            for fallback in _REFERENCE_PRICE_COLUMNS[rank + 1 :]
        ]
        terms += [
            f"IF({is_baseline}, {term}, 0D)"
            for term in ["1D", "relative_size", *deviations]
        ]
    term_columns = [f"term_{index}" for index in range(len(terms))]
    rows = rows.selectExpr(
        "*", *(f"{term} AS {name}" for term, name in zip(terms, term_columns))
    )

    # Omit the pharmacy effect when there is a gold price, which already reflects its price level.
    rows = rows.withColumn(
        "pharmacy", expr("IF(gold IS NULL, string(pharmacy_id), NULL)")
    )
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS, outputCol="effects", numFeatures=_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*term_columns, "effects"], outputCol="features"
    )
    return assembler.transform(hasher.transform(rows))


def _predict_fold(rows: DataFrame, fold: int) -> DataFrame:
    held_out = rows.where(col("fold") == fold)
    training = rows.where((col("fold") != fold) & col("coupon").isNotNull())
    if training.isEmpty():
        # Without training data, fall back to the best reference price, then the leave-one-out mean.
        total, count = rows.selectExpr(
            "zeroifnull(sum(coupon))", "count(coupon)"
        ).first()
        leave_one_out_count = f"nullif({count} - IF(coupon IS NULL, 0, 1), 0)"
        leave_one_out_mean = (lit(total) - zeroifnull("coupon")).cast("double") / expr(
            leave_one_out_count
        )
        estimate = when(
            leave_one_out_mean.isNotNull(), coalesce("best_hint", leave_one_out_mean)
        )
        return held_out.withColumn("estimate", estimate)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(
        training.selectExpr("features", "coupon - guess AS label")
    )
    return held_out.withColumn("estimate", col("guess") + linear_score(model))


def coupon_estimates(price_rows: DataFrame, combo_rows: DataFrame) -> DataFrame:
    """Return `actual_price` and `predicted_price` for each pack and pharmacy with any offer."""
    reference_prices = _with_reference_prices(
        materialize(pivot_price_types(current_offers(price_rows)))
    )
    features = materialize(
        _with_features(
            lookup_join(reference_prices, get_latest_products(combo_rows), ["drug_id"])
        )
        .withColumn("fold", pmod(xxhash64("drug_id"), lit(NUM_FOLDS)))
        .select(
            *PACK_KEY,
            "pharmacy_id",
            "coupon_price",
            "coupon",
            "best_hint",
            "guess",
            "features",
            "fold",
        )
    )
    fold_predictions = run_concurrently(
        *[partial(_predict_fold, features, fold) for fold in range(NUM_FOLDS)]
    )
    clipped_price = (
        f"least(greatest(exp(estimate), {_LOWEST_PRICE}D), {_HIGHEST_PRICE}D)"
    )
    return union_all(
        predictions.selectExpr(
            *PACK_KEY,
            "pharmacy_id",
            "coupon_price AS actual_price",
            f"IF(estimate IS NULL, NULL, {clipped_price}) AS predicted_price",
        )
        for predictions in fold_predictions
    )


def estimate_coupon_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate coupon prices to impute missing values and validate listed ones.

    Overwrites the `coupon_estimates` table and reports the mean absolute log error alongside a
    baseline that always predicts the median.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    estimates = workspace.table("coupon_estimates").replace(
        coupon_estimates(workspace.read("price_rows"), workspace.read("combo_rows"))
    )
    median = estimates.selectExpr(
        "percentile_approx(double(actual_price), 0.5)"
    ).scalar()
    metrics = estimates.agg(
        F.count("actual_price").alias("unseen_prices"),
        expr("avg(abs(ln(predicted_price / actual_price))) AS error"),
        avg(F.abs(ln(median / col("actual_price")))).alias("baseline_error"),
    )
    workspace.report("coupon_estimates", **metrics.first().asDict())
    return estimates
