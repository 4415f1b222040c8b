"""Group rare spelling variants under a frequent word at edit distance 1.

Each prefix is a node in the trie of the words, and each suffix is a node in the trie of the
reversed words. A node pair therefore encodes a word of any length with one wildcard position as two
integers (Belazzougui, "Faster and space-optimal edit distance 1 dictionary", 2009). Words that skip
a letter at the same pair differ by a substitution. A word with nothing between the two nodes
differs by a deletion. Matching pairs are exact neighbours, so no verification step is needed.

A pair has at most one word per letter of the alphabet plus one, so there are no hot keys.
Neighbours are counted per pair and never enumerated.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    split,
    translate,
    when,
)

from pricemill.llm.documents import stepwise, sanitized_text
from pricemill.llm.trie_nodes import trie_paths
from pricemill.operators.keyed import lookup_join
from pricemill.operators.staging import ScratchSpace, materialize

LETTER = r"[A-Za-z\u00C0-\u00FF]"
MIN_LENGTH = 6


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return `doc_id` and `word` per maximal run of `min_length` or more Latin-1 letters in `text`.

    Only A-Z is lowercased. Null or empty text produces no words, and duplicate rows each produce
    their own.
    """
    runs = regexp_extract_all(sanitized_text(), lit(f"{LETTER}{{{min_length},}}"), 0)
    # With an inner explode, Spark would filter on the array first and run the regex twice per text.
    exploded = docs.select("doc_id", explode_outer(runs).alias("run")).where(
        "run IS NOT NULL"
    )
    lowercased = when(length("run") == octet_length("run"), lower("run")).otherwise(
        translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    return exploded.select("doc_id", lowercased.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    ratio: int = 5,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and count `n` >= `min_count`.

    `n_near` counts the words that are one code point insertion, deletion or substitution away.
    `form` is the most frequent of them (the first in code point order on a tie) if its count
    `form_n` is at least `ratio` times `n`; otherwise both are null. `root` is the end of the chain
    of forms, or the word itself if it has no form. Null words and other columns are ignored, and
    empty input produces empty output.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError(
            "a word needs a letter, and its form must be more frequent than it"
        )
    word = make_valid_utf8(col("word").cast("string")).alias("word")
    counts = occurrences.groupBy(word).agg(count("*").alias("n"))
    with stepwise(occurrences.sparkSession) as scratch:
        frequent = scratch.materialize(counts.where(col("n") >= min_count))
        words = scratch.materialize(
            _with_trie_nodes(frequent.where(length("word") >= min_length), scratch)
        )
        neighbours = scratch.materialize(
            _aggregate_neighbours(_node_pairs(words), ratio)
        )
        rows = words.select("id", "word", "n").join(neighbours, "id", "left")
        rows = rows.join(_resolve_roots(neighbours, scratch), "id", "left")
        for role in ("form", "root"):
            word_lookup = words.selectExpr(f"id AS {role}_id", f"word AS {role}")
            rows = lookup_join(rows, word_lookup, [f"{role}_id"])
        root = "coalesce(root, word) AS root"
        n_near = "zeroifnull(n_near) AS n_near"
        return materialize(rows.selectExpr("word", "form", root, "n", n_near, "form_n"))


def _with_trie_nodes(counts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add the trie nodes `before` and `after` each split point, and an `id` in word sort order."""
    forward = trie_paths(counts, scratch).selectExpr("word", "nodes AS before")
    backward = trie_paths(counts.selectExpr("reverse(word) AS word"), scratch)
    backward = backward.selectExpr("reverse(word) AS word", "reverse(nodes) AS after")
    joined = counts.join(forward, "word").join(backward, "word")
    return joined.selectExpr("*", "element_at(before, -1) AS id")


def _node_pairs(words: DataFrame) -> DataFrame:
    """Explode each word into one row per split point and one `skips` row per letter.

    Deleting any letter in a run of equal letters gives the same word, so `shortens` is set only for
    the first.
    """
    with_letters = words.withColumn("letter", split("word", "")).withColumns(
        {
            "after_letter": expr("slice(after, 2, size(after))"),
            "letter_before": array_prepend("letter", ""),
        }
    )
    zipped = "inline(arrays_zip(before, after, after_letter, letter, letter_before))"
    entries = """stack(2, after, false, false, after_letter, true, letter <> letter_before)
        AS (suffix, skips, shortens)"""
    pairs = with_letters.selectExpr("id", "n", zipped).selectExpr(
        "id", "n", "before AS prefix", entries
    )
    return pairs.where("suffix IS NOT NULL")


def _aggregate_neighbours(pairs: DataFrame, ratio: int) -> DataFrame:
    """Compute `n_near` per word `id` with neighbours, plus `form_id` and `form_n` if it has a form.

    Each word is ranked along with its neighbours. If it ranks first, none of them could have
    qualified as its form.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    pair_stats = pairs.withColumns(
        {
            "words": count("*").over(pair_window),
            "skipping": count_if("skips").over(pair_window),
            "shortening": count_if("shortens").over(pair_window),
            "best": F.max(expr("struct(n, -id AS minus_id)")).over(pair_window),
        }
    )
    neighbour_count = "IF(skips, IF(shortens, words, skipping) - 1, shortening)"
    has_form = f"best.n >= {ratio} * n"
    return (
        pair_stats.where("words > 1")
        .groupBy("id", "n")
        .agg(expr(f"sum({neighbour_count}) AS n_near"), F.max("best").alias("best"))
        .selectExpr(
            "id",
            "n_near",
            f"IF({has_form}, -best.minus_id, NULL) AS form_id",
            f"IF({has_form}, best.n, NULL) AS form_n",
        )
    )


def _resolve_roots(neighbours: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve `root_id` for each word with a form. Pointer jumping doubles the hops each pass."""
    links = neighbours.where("form_id IS NOT NULL").selectExpr(
        "id", "form_id AS root_id"
    )
    while True:
        joined = lookup_join(
            links, links.selectExpr("id AS root_id", "root_id AS next"), ["root_id"]
        )
        updated = joined.selectExpr("id", "coalesce(next, root_id) AS root_id", "next")
        links = scratch.materialize(updated)
        if links.where("next IS NOT NULL").isEmpty():
            return links.drop("next")
        links = links.drop("next")
