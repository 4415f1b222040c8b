"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the document schema.

In every stage, texts are never truncated, empty input produces empty output, and extra columns
do not affect the result, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, struct

from pricemill.llm.documents import unwrap_docs
from pricemill.llm.jaccard_join import JaccardJoin
from pricemill.llm.line_dedup import dedup_lines
from pricemill.llm.quality_rules import drop_low_quality
from pricemill.llm.queries import packed_pieces, read_table, training_labels
from pricemill.llm.toxicity import fit_toxicity
from pricemill.operators.staging import ScratchSpace, materialize

# Minimum fraction of shared content for documents to count as near-duplicates.
SIMILARITY = 0.8


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts.

    A null language or source forms its own group. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def filter_by_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop documents predicted to be toxic.

    All documents are kept if there are no labels. Null text is scored as empty text. Duplicate
    rows are kept or dropped together.
    """
    return fit_toxicity(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines from the texts and update `n_chars`.

    A document that loses 80% or more of its text is dropped, because it was a near-duplicate that
    the next stage could no longer detect. Documents with no lines (e.g. null text) are kept.
    Duplicate rows count as one document and get the same result.
    """
    doc_struct = struct("*").withField("text", lit("")).alias("doc")
    deduped = dedup_lines(
        docs.select("doc_id", "text", doc_struct, length("text").alias("before"))
    )
    retains_enough_text = (
        f"n_lines_removed < n_lines AND before - length(text) < {SIMILARITY} * before"
    )
    filtered = deduped.where(f"n_lines = 0 OR {retains_enough_text}")
    return unwrap_docs(
        filtered, {"text": "text", "n_chars": length("text").cast("long")}
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard >= 0.8 on 5-word shingles).

    Null and empty texts never match and are kept. Duplicate rows that contain words are reduced
    to one row.
    """
    return JaccardJoin(shingle_words=5, threshold=SIMILARITY).drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces, with token ids, into 2048-token sequences.

    Null or empty text yields only the end-of-document id. Duplicate rows are each packed.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("toxicity", filter_by_toxicity),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet`, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))
