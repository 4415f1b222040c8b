"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    """doc row_key block id weight score predicted kept features probability raw path
    shard prefix n_words n_lines lines counted first draw serial start a.b""".split()
)


def words(seed, count, syllables="ka lo mi ne su ta ri vo pe du"):
    """Generate synthetic words of two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(seed, num_words=80, **options):
    """Generate synthetic text with twelve words per line."""
    word_list = words(seed, num_words, **options)
    return "\n".join(
        " ".join(word_list[i : i + 12]) + "." for i in range(0, num_words, 12)
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts or row tuples.

    Texts use their index as the ID. Missing trailing fields are filled with defaults.
    """
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    padded_rows = [row + (None, None, "en", "web")[len(row) :] for row in rows]
    return table(spark, padded_rows, SCHEMA)


def table(spark, rows, schema):
    """Create a DataFrame with up to three partitions, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def with_clashing_columns(df):
    """Add a placeholder column for each name in `CLASHING_NAMES`."""
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_NAMES])


def edge_case_rows():
    """Return empty, blank and very long texts, duplicate rows and IDs, and nulls in every column."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r\n"),
        (904, generate_text("long", 30_000)),
        (905, generate_text("repeated")),
        (905, generate_text("repeated")),
        (906, generate_text("first under its id")),
        (906, generate_text("second under its id")),
        (None, generate_text("no id")),
        (907, generate_text("no group"), None, None),
        (None, None, None, None),
        (-(2**63), "Ünï 漢字 🙂 \x00 a b   c"),
    ]


def reference_tokenize(text):
    """Split on ASCII whitespace and lowercase A-Z, as a reference implementation."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def sort_nulls_first(rows):
    """Sort tuples with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def generate_toxic_text(seed):
    """Generate synthetic text in which every twentieth word is a made-up insult."""
    rng = random.Random(seed)
    tokens = generate_text(seed, rng.randrange(80, 300)).split(" ")
    for i in range(3, len(tokens), 20):
        tokens[i] = rng.choice(["zorgblat", "quexling", "quexler"])
    return " ".join(tokens)
