"""Predict request failures from each attempt's context and the outcomes of previous attempts.

The features are categorical and have low cardinality, so attempts are pre-aggregated by feature
combination. The logistic regression trains on the weighted counts instead of individual attempts.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, struct, unix_micros

from pricemill.functions.clock import MICROS_PER_DAY, utc_hour
from pricemill.functions.scoring import linear_score
from pricemill.operators.keyed import lookup_join
from pricemill.operators.ordered import Sequences, max_before
from pricemill.operators.staging import materialize
from pricemill.phases import ADJ, REQUEST_KEY, SESSION_KEY
from pricemill.plans.monitoring.attempts import distinct_attempts
from pricemill.sources.workspace import Workspace

HOLDOUT_DAYS = 7

_FEATURE_COLUMNS = ["phase", "hour", "request_failed_before", "session_failed_before"]
_FEATURE_BUCKETS = 4096
_REG_PARAM = 0.01
_MAX_ITERATIONS = 25


def _with_previous_outcome(
    attempts: DataFrame, group_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Flag whether the group's previous attempt failed, or null if it was not strictly earlier."""
    return (
        Sequences.of(materialize(attempts), group_keys, ["time", "seq"])
        .with_running(before=max_before(struct("time", "seq", "failed")))
        .rows.withColumn(
            output_col, expr("IF(before.time < time, before.failed, NULL)")
        )
        .drop("before")
    )


def _build_attempt_features(captures: DataFrame) -> DataFrame:
    """Return the features, `failed` label and `is_held_out` flag for each attempt."""
    captured_micros = unix_micros("captured_at")
    cutoff = captures.agg(
        F.max(captured_micros) - HOLDOUT_DAYS * MICROS_PER_DAY
    ).scalar()
    attempts = distinct_attempts(
        captures, *REQUEST_KEY, "session_id", "captured_at"
    ).withColumns(
        {
            "time": captured_micros,
            "hour": utc_hour(col("captured_at")),
            "failed": ~col("succeeded"),
        }
    )
    attempts = _with_previous_outcome(attempts, REQUEST_KEY, "request_failed_before")
    attempts = _with_previous_outcome(
        attempts.drop(*ADJ.request), SESSION_KEY, "session_failed_before"
    )
    is_held_out = (col("time") >= cutoff).alias("is_held_out")
    return attempts.select("seq", *_FEATURE_COLUMNS, "failed", is_held_out)


def failure_risks(captures: DataFrame) -> DataFrame:
    """Predict `risk` for attempts in the last seven days with a model trained on earlier ones."""
    attempts = materialize(_build_attempt_features(captures))
    counts = materialize(
        attempts.groupBy(*_FEATURE_COLUMNS, "failed", "is_held_out").count()
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=["hour"],
        outputCol="features",
        numFeatures=_FEATURE_BUCKETS,
    )
    training = counts.where("NOT is_held_out").withColumn(
        "label", expr("double(failed)")
    )
    holdout_features = counts.where("is_held_out").select(*_FEATURE_COLUMNS).distinct()

    failure_count, total_count = (
        training.selectExpr("sum(label * count)", "sum(count)").fillna(0).first()
    )
    if 0 < failure_count < total_count:
        regression = LogisticRegression(
            weightCol="count", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS
        )
        log_odds = linear_score(regression.fit(hasher.transform(training)))
        risk = (1 / (1 + exp(-log_odds))).alias("risk")
        risks = hasher.transform(holdout_features).select(*_FEATURE_COLUMNS, risk)
    else:
        risks = holdout_features.withColumn(
            "risk", lit((failure_count + 1) / (total_count + 2))
        )
    predictions = lookup_join(attempts.where("is_held_out"), risks, _FEATURE_COLUMNS)
    return predictions.select("seq", "phase", "failed", "risk")


def predict_request_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict when requests are likely to fail, so crawls can be scheduled to avoid those times.

    Overwrites `failure_risks` with predictions for the last seven days and reports their ROC AUC:
    the probability that a failed attempt is scored higher than a successful one.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    risks = workspace.table("failure_risks").replace(
        failure_risks(workspace.read("captures"))
    )
    counts = risks.groupBy("risk", expr("double(failed) AS label")).count()
    failure_count, attempt_count = risks.selectExpr(
        "count_if(failed)", "count(*)"
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(counts) if 0 < failure_count < attempt_count else None
    workspace.report(
        "failure_risks",
        attempts=attempt_count,
        failures=failure_count,
        area_under_roc=auc,
    )
    return risks
