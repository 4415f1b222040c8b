"""Predict drug classes from descriptions with a bag-of-words naive Bayes classifier.

The model consists only of counts, so each drug's own contribution can be subtracted. This gives
leave-one-out predictions in a single pass, and the vocabulary stays in a DataFrame at any size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
)

from pricemill.functions.text import strip_tags
from pricemill.operators.keyed import latest, lookup_join, drop_null_rows
from pricemill.operators.staging import materialize
from pricemill.sources.workspace import Workspace

SMOOTHING = 0.5

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# A drug's own contribution to a candidate class's counts, subtracted for leave-one-out scoring.
_IS_OWN_CLASS = "IF(candidate <=> drug_class, 1, 0)"


def _tokenize_descriptions(info_rows: DataFrame) -> DataFrame:
    columns = ["drug_id", "line_no", "drug_class", "description"]
    drugs = latest(
        drop_null_rows(info_rows, ["drug_id"]).select(*columns),
        ["drug_id"],
        ["line_no"],
    )
    normalized_text = lower(upper(strip_tags(col("description"))))
    words = array_distinct(regexp_extract_all(normalized_text, lit(_WORD_PATTERN), 0))
    with_description = drugs.where("description IS NOT NULL")
    return with_description.select("drug_id", "drug_class", words.alias("words"))


def _build_vocabulary(occurrences: DataFrame) -> DataFrame:
    """Return per-class document frequencies for words that appear in more than one description."""
    return (
        occurrences.groupBy("word", col("drug_class").alias("candidate"))
        .agg(count("*").alias("uses"))
        .groupBy("word")
        .agg(
            F.sum("uses").alias("all_uses"),
            expr(
                "collect_list(IF(candidate IS NULL, NULL, struct(candidate, uses))) AS classes"
            ),
        )
        .where("all_uses > 1")
        .select("word", "classes")
    )


def _select_best_classes(drugs: DataFrame, class_stats: DataFrame) -> DataFrame:
    """Return each drug's top `candidate` among classes where another drug shares one of its words.

    The score is ln(members) plus, for each word, ln((uses + s) / (class_length + s * V)), where s
    is `SMOOTHING` and V is the vocabulary size. Only words that occur in the class need a row; the
    contribution of the others is computed in closed form.
    """
    occurrences = drugs.selectExpr(
        "drug_id", "drug_class", "size(words) AS length", "explode(words) AS word"
    )
    vocabulary = materialize(_build_vocabulary(occurrences))

    # Decimal sums are order-independent, so near ties resolve deterministically across runs.
    weight = f"CAST(log1p((uses - {_IS_OWN_CLASS}) / {SMOOTHING}D) AS decimal(8,6))"
    evidence = (
        lookup_join(occurrences, vocabulary, ["word"], "inner")
        .selectExpr("drug_id", "drug_class", "length", "inline(classes)")
        .where(f"uses > {_IS_OWN_CLASS}")
        .groupBy("drug_id", "drug_class", "length", "candidate")
        .agg(expr(f"sum({weight}) AS evidence"))
    )
    smoothed_length = (
        f"class_length - {_IS_OWN_CLASS} * length + {SMOOTHING * vocabulary.count()}D"
    )
    score = f"ln(members - {_IS_OWN_CLASS}) + evidence - length * ln({smoothed_length}) AS score"
    scored = lookup_join(evidence, class_stats, ["candidate"]).selectExpr(
        "drug_id", score, "candidate"
    )
    return latest(scored, ["drug_id"], ["score", "candidate"])


def _with_most_common_class(drugs: DataFrame, class_stats: DataFrame) -> DataFrame:
    """Add the leave-one-out most common class, which is always one of the two largest classes."""
    two_largest = class_stats.orderBy(desc("members"), desc("candidate")).limit(2)
    top_class_counts = two_largest.agg(
        collect_list(struct("members", "candidate"))
    ).scalar()

    def exclude_current_drug(class_count: Column) -> Column:
        is_own_class = class_count.candidate.eqNullSafe(col("drug_class")).cast("int")
        return class_count.withField("members", class_count.members - is_own_class)

    largest = array_max(transform("contenders", exclude_current_drug))
    most_common = when(largest.members > 0, largest.candidate)
    return drugs.withColumn("contenders", top_class_counts).withColumn(
        "most_common", most_common
    )


def class_predictions(info_rows: DataFrame) -> DataFrame:
    """Return the stored `drug_class` and `predicted_class` for each `drug_id` with a description.

    A drug that shares no words with another labeled drug falls back to the most common class among
    the other drugs.
    """
    drugs = materialize(_tokenize_descriptions(info_rows))
    class_stats = (
        drugs.where("drug_class IS NOT NULL")
        .groupBy(col("drug_class").alias("candidate"))
        .agg(count("*").alias("members"), expr("sum(size(words)) AS class_length"))
    )
    predicted_class = coalesce("candidate", "most_common").alias("predicted_class")
    return (
        _with_most_common_class(drugs, class_stats)
        .join(_select_best_classes(drugs, class_stats), "drug_id", "left")
        .select("drug_id", "drug_class", predicted_class)
    )


def predict_drug_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify drugs by description to suggest classes that are missing from the catalog.

    Overwrites the `class_predictions` table and reports the accuracy on labeled drugs alongside a
    baseline that always predicts the most common class.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    predictions = workspace.table("class_predictions").replace(
        class_predictions(workspace.read("info_rows"))
    )
    metrics = (
        predictions.where("drug_class IS NOT NULL")
        .groupBy("drug_class")
        .agg(
            count("*").alias("drugs"),
            expr("count_if(predicted_class = drug_class) AS right"),
        )
        .selectExpr(
            "zeroifnull(sum(drugs)) AS unseen_drugs",
            "sum(right) / sum(drugs) AS accuracy",
            "max(drugs) / sum(drugs) AS baseline_accuracy",
        )
    )
    workspace.report("class_predictions", **metrics.first().asDict())
    return predictions
