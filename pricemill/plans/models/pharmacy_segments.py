"""Cluster pharmacies by their prices relative to competitors."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from pricemill.operators.medians import exact_medians
from pricemill.operators.staging import materialize, run_concurrently
from pricemill.plans.pricing.offers import PACK_KEY, current_offers
from pricemill.sources.workspace import Workspace

NUM_SEGMENTS = 4

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 8
_PRICE_INDEX_COLUMNS = ["coupon_index", "cash_index"]


def compute_price_indexes(price_rows: DataFrame) -> DataFrame:
    """Return each pharmacy's median ratio of price to mean pack price, for coupon and cash offers.

    Only pharmacies with both offer types are included.
    """
    offers = current_offers(price_rows.where("type IN ('COUPON', 'CASH')"))
    pack_type_window = Window.partitionBy(*PACK_KEY, "type")
    scaled_price = (col("price") * count("*").over(pack_type_window)).cast("double")
    indexed = offers.withColumn(
        "index", scaled_price / F.sum("price").over(pack_type_window).cast("double")
    )
    return (
        exact_medians(indexed, ["pharmacy_id", "type"], "index", "median")
        .groupBy("pharmacy_id")
        .pivot("type", ["COUPON", "CASH"])
        .max("median")
        .toDF("pharmacy_id", *_PRICE_INDEX_COLUMNS)
        .dropna()
    )


def with_segments(price_indexes: DataFrame) -> DataFrame:
    """Add each pharmacy's k-means `segment`, numbered by ascending centroid coupon index."""
    assembler = VectorAssembler(inputCols=_PRICE_INDEX_COLUMNS, outputCol="features")
    features = assembler.transform(materialize(price_indexes))
    if features.isEmpty():
        return features.select(*price_indexes.columns, lit(1).alias("segment"))
    fit_tasks = [
        partial(KMeans(k=NUM_SEGMENTS, seed=seed).fit, features)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(
        run_concurrently(*fit_tasks), key=lambda model: model.summary.trainingCost
    )
    centers = [tuple(center) for center in best_model.clusterCenters()]
    segment_ids = lit([sorted(centers).index(center) + 1 for center in centers])
    segment = get(segment_ids, "prediction").alias("segment")
    return best_model.transform(features).select(*price_indexes.columns, segment)


def segment_pharmacies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster pharmacies into four segments by their coupon and cash price indexes.

    An index of 1 means that a pharmacy typically charges the mean price for a pack.
    """
    return with_segments(
        compute_price_indexes(Workspace(spark, data_dir, out_dir).read("price_rows"))
    )
