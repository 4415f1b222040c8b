"""Score texts for toxicity with gradient-boosted trees over dense features, then calibrate.

The lexicon behind the density features is learned from the labels, so it adapts to the language of
the corpus. A lexicon overfits its own training texts. To avoid target leakage, the labelled texts
are split into folds, and each text is featurized with a lexicon version that excludes its fold. One
fold is also held out from the trees to fit an isotonic regression from raw score to probability.
"""

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    when,
    xxhash64,
)

from pricemill.llm.arrays import text_udf
from pricemill.llm.documents import unwrap_docs, sanitized_text, wrap_docs
from pricemill.llm.toxicity_features import (
    MAX_VOTES,
    Lexicon,
    term_votes,
    text_features,
)
from pricemill.operators.staging import ScratchSpace

FOLDS = 5
# Each lower-numbered lexicon version excludes its own fold; this one is fitted on all folds.
_FULL_LEXICON_VERSION = FOLDS
_CALIBRATION_FOLD = 0
_MIN_TERM_WEIGHT = 0.3
_ROWS_PER_TASK = 5_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees and their calibration. Without trees, all texts score `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and `predicted`, which is 1 when the score is at least 0.5.

        Only `text` is used, so identical texts get identical scores. Null or empty text scores like
        any text with no toxicity signals.
        """
        rows = wrap_docs(docs, sanitized_text())
        if self.trees is None:
            rows = rows.withColumn("score", lit(self.base_rate))
        else:
            featurized = rows.withColumn(
                "features", _feature_vector(self.lexicon, lit(_FULL_LEXICON_VERSION))
            )
            rows = self.calibration.transform(_with_raw_score(featurized, self.trees))
        return unwrap_docs(
            rows, {"score": "score", "predicted": expr("int(score >= 0.5)")}
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving all input columns."""
        return (
            self.score(wrap_docs(docs, sanitized_text()))
            .where("predicted = 0")
            .select("doc.*")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    n_trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    At most `max_training_rows` labelled ids are sampled by hash, which also bounds the lexicon
    size. Null labels are ignored. Duplicate ids and texts count once, as toxic if any of their
    labels is toxic. Unless the training folds contain both classes, the model gives every text the
    smoothed rate of toxic labels, which is 0.25 when there are no labels.
    """
    with ScratchSpace() as scratch:
        sample = scratch.materialize(
            _sample_training_data(docs, labels, max_training_rows)
        )
        is_training = col("fold") != _CALIBRATION_FOLD
        train_labels = when(is_training, col("label"))
        n_rows, n_toxic, has_both_classes = sample.agg(
            count("*"),
            count_if(col("label") == 1),
            F.min(train_labels) < F.max(train_labels),
        ).first()
        base_rate = (n_toxic + 0.5) / (n_rows + 2)
        if not has_both_classes:
            return ToxicityModel(base_rate)

        lexicon = _fit_lexicon(sample, base_rate)
        features = _feature_vector(lexicon, col("fold")).alias("features")
        # Boosting runs one job per level of each tree, so use few tasks and a deterministic order.
        featurized = scratch.materialize(
            sample.select("draw", "fold", "label", features)
        )
        featurized = featurized.coalesce(
            n_rows // _ROWS_PER_TASK + 1
        ).sortWithinPartitions("draw")
        gbt = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, maxBins=128, stepSize=0.3, seed=0
        )
        gbt.setMinInstancesPerNode(min(n_rows // 50 + 1, 20))
        gbt_model = gbt.fit(featurized.where(is_training))
        calibration = _calibrate(
            _with_raw_score(featurized.where(~is_training), gbt_model)
        )
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.where(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", sanitized_text())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .selectExpr(
            "*", "xxhash64(text) AS draw", f"int(pmod(xxhash64(text), {FOLDS})) AS fold"
        )
    )


def _fit_lexicon(sample: DataFrame, base_rate: float) -> Lexicon:
    """Weight each term by how far the lower bound of its toxic vote rate exceeds the base rate.

    To be included, a term needs more votes than a single text can contribute.
    """
    versions = range(FOLDS + 1)
    vote_sums = [
        expr(f"sum(IF(fold <> {version}, {votes}, 0)) AS {name}_{version}")
        for version in versions
        for name, votes in [("votes", "votes"), ("toxic", "votes * label")]
    ]

    def compute_weight(version: int) -> Column:
        votes = col(f"votes_{version}")
        toxic = col(f"toxic_{version}")
        # Lower bound of the Wilson score interval with z = 2.
        margin = 2 * sqrt(toxic * (votes - toxic) / greatest(votes, lit(1)) + 1)
        lift = ((toxic + 2 - margin) / (votes + 4) - base_rate) / (1 - base_rate)
        return when((toxic > MAX_VOTES) & (lift >= _MIN_TERM_WEIGHT), lift).otherwise(
            0.0
        )

    entries = (
        sample.mapInArrow(term_votes, "term long, fold int, label int, votes long")
        .groupBy("term")
        .agg(*vote_sums)
        .select("term", array(*map(compute_weight, versions)).alias("weights"))
        .where("array_max(weights) > 0")
        .toArrow()
        .sort_by("term")
    )
    weights = pc.list_flatten(entries["weights"]).to_numpy().reshape(-1, len(versions))
    return Lexicon(entries["term"].to_numpy(), weights)


def _feature_vector(lexicon: Lexicon, version: Column) -> Column:
    features_udf = text_udf(
        lambda *columns: text_features(*columns, lexicon), "array<double>"
    )
    return array_to_vector(features_udf("text", version))


def _with_raw_score(
    featurized: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(featurized).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def _calibrate(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from raw scores to probabilities.

    Three low-weight points on the diagonal keep it defined and increasing where data is sparse.
    """
    points = scored.selectExpr("raw", "double(label) AS label", "1D AS weight")
    diagonal = scored.sparkSession.range(3, numPartitions=1).selectExpr(
        "id / 2", "id / 2", "0.5D"
    )
    regression = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="score"
    )
    return regression.fit(points.union(diagonal))
