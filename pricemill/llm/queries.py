"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id,
toxic) and `embeddings.parquet` (vec_id, embedding). Documents are split into training and
`held_out` sets by a checksum of the id. Rows with a null id belong to neither set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    crc32,
    expr,
    floor,
    get,
    lit,
    sha2,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zeroifnull,
    zip_with,
)

from pricemill.llm.byte_bpe import encode_texts
from pricemill.llm.context_mixing import fit_context_mixing
from pricemill.llm.documents import row_key
from pricemill.llm.jaccard_join import JaccardJoin
from pricemill.llm.kd_search import quantize_embeddings, top_inner_products
from pricemill.llm.language_id import LanguageModel
from pricemill.llm.line_dedup import dedup_lines
from pricemill.llm.packing import pack_documents
from pricemill.llm.quality_rules import evaluate_quality
from pricemill.llm.sharding import write_shards
from pricemill.llm.toxicity import fit_toxicity
from pricemill.llm.unigram import unigram_scores
from pricemill.llm.vocabulary import Vocabulary, tokenizer_file
from pricemill.llm.whitening import Moments, Whitening, is_finite
from pricemill.operators.staging import materialize
from pricemill.sources.folders import ScratchFolder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

# Embeddings are converted to fixed point before whitening so that their sums are exact.
FIXED_POINT_SCALE = 1024
FIXED_POINT_ZERO = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag rows where the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds == fold).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 2048-token sequences and return the pieces with token ids and checksums."""
    vocabulary = Vocabulary.from_tokenizer_json(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    return pack_documents(
        docs, vocabulary, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 3-word shingles have a Jaccard similarity of 0.9 or more."""
    join = JaccardJoin(shingle_words=3, threshold=0.9)
    return join.components(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each `vec_id` divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be labelled toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return model.score(docs).select("doc_id", held_out(), "score", "predicted")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.where(~held_out()))
    return model.predict(docs).select("doc_id", held_out(), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and the unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=7, fold=2)
    scores = fit_context_mixing(docs.where(~is_held_out)).scores(docs)
    baseline = unigram_scores(docs, ~is_held_out, is_held_out, row_key())
    return baseline.join(scores, "row_key").drop("row_key")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute SHA-256 digests of each document's token ids and of their decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards to `out_dir/shards` and return their shard assignments.

    Without `out_dir`, the shards go to a scratch directory that lasts until the application ends.
    """
    path = f"{out_dir or ScratchFolder(spark).path}/shards"
    manifest = write_shards(read_table(spark, data_dir, "documents"), path)
    return manifest.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight whitened components of each embedding, one per row, with diagnostics.

    `n` is the vector count and `explained` is the component's explained variance ratio. `deviation`
    is the squared distance from the mean times n squared, as an exact integer, or null on 64-bit
    overflow. `identity_error` measures how far the output covariance is from the identity matrix.
    """

    def to_fixed_point(value: Column) -> Column:
        return floor(value.cast("double") * FIXED_POINT_SCALE) + FIXED_POINT_ZERO

    valid_embeddings = read_table(spark, data_dir, "embeddings").where(
        is_finite("embedding")
    )
    vectors = materialize(
        valid_embeddings.select(
            "vec_id", transform("embedding", to_fixed_point).alias("x")
        )
    )
    model = Whitening.fit(vectors, components=8, column="x")
    deviation = _exact_deviation(vectors, model.moments.count).alias("deviation")
    whitened = materialize(
        model.transform(vectors, "x").select("vec_id", deviation, "whitened")
    )
    exploded = whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    )
    return exploded.select(
        "vec_id",
        expr("place + 1 AS component"),
        lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(Moments.of(whitened, "whitened").identity_error()).alias("identity_error"),
    )


def _exact_deviation(vectors: DataFrame, n_vectors: int) -> Column:
    exploded = vectors.selectExpr("posexplode(x) AS (place, entry)")
    totals = sorted(exploded.groupBy("place").agg(try_sum("entry")).collect())
    dimension_sums = array(*(lit(total).cast("long") for _, total in totals)).cast(
        "array<long>"
    )

    def scaled_deviation(value: Column, total: Column) -> Column:
        return try_subtract(try_multiply(zeroifnull(value), lit(n_vectors)), total)

    def add_square(acc: Column, x: Column) -> Column:
        return try_add(acc, try_multiply(x, x))

    return aggregate(
        zip_with("x", dimension_sums, scaled_deviation), lit(0).cast("long"), add_square
    )
