"""Quality rules with adaptive thresholds per language and source. Uses only built-in functions.

Five ratios are computed for every document and summarized in quantile sketches per language and
source. Each group's sketch is merged with a language-level prior worth a fixed number of rows, so
larger groups rely more on their own data. A document fails if a ratio falls outside its group's
outlier fences, which lie a multiple of the spread beyond the quartiles. Unlike a percentile cutoff,
fences do not reject a fixed fraction of a clean source, and they are robust to extreme outliers
until those make up a quarter of the group.

The spread is the larger of the interquartile range and the distance from the quartile to the tail
percentile. Extreme outliers are excluded from the tails; otherwise a few percent of them would
widen the fences enough to pass. When nearly all values are equal, the margin is still at least the
change that one line makes to the ratio in the group's documents. That minimum also comes from a
sketch, so none of these thresholds is hard-coded.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricemill.functions.binding import let
from pricemill.llm import quantile_sketch
from pricemill.llm.documents import row_key, sanitized_text, wrap_docs
from pricemill.operators.keyed import lookup_join
from pricemill.operators.staging import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

_GROUP_KEYS = ["lang", "source"]
_SKETCH_KEYS = [*_GROUP_KEYS, "rule"]
_QUARTILES = {"lower": 0.25, "upper": 0.75}
_TAIL_QUANTILES = {"lowest": 0.01, "highest": 0.99}


class Rule(NamedTuple):
    """SQL for a ratio and its `grain`: the increase from one bad line, or one defect per line."""

    ratio: str
    grain: str
    has_lower_fence: bool = False


RULES = {
    "word_length": Rule(
        "word_chars / n_words", "n_lines / n_words", has_lower_fence=True
    ),
    "symbols": Rule("n_symbols / n_words", "n_lines / n_words"),
    "capitals": Rule("n_capitals / word_chars", "n_lines / word_chars"),
    "duplicate_lines": Rule("n_dup_lines / n_lines", "1 / n_lines"),
    "repeated_words": Rule("n_repeat_words / n_words", "1 / n_lines"),
}


def evaluate_quality(
    docs: DataFrame, spread_factor: float = 3.0, prior_rows: int = 200
) -> DataFrame:
    """Return each row's `doc_id`, text counts, `base_failed`, `failed_rules` and `kept`.

    The base rule rejects texts under 50 words (including null and empty ones) and texts with over
    half their words in repeated word 3-grams. These are excluded from the sketches; all other rows
    are included, even duplicates. A null `lang` or `source` is treated as a regular group key. The
    language prior has a weight of `prior_rows` rows in every group. The bounds in `fences` are
    inclusive.
    """
    return (
        _apply_rules(docs, spread_factor, prior_rows)
        .select("row_key.doc_id", "*")
        .drop("row_key")
    )


def drop_low_quality(
    docs: DataFrame, spread_factor: float = 3.0, prior_rows: int = 200
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    join_key = struct("row_key", *_GROUP_KEYS).alias("identity")
    rejected = (
        _apply_rules(docs, spread_factor, prior_rows).where("NOT kept").select(join_key)
    )
    rows = wrap_docs(docs, row_key(), *_GROUP_KEYS).select("doc", join_key)
    return rows.join(materialize(rejected), "identity", "left_anti").select("doc.*")


def _apply_rules(docs: DataFrame, spread_factor: float, prior_rows: int) -> DataFrame:
    counts = docs.select(
        row_key(), *_GROUP_KEYS, inline(array(text_counts(sanitized_text())))
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics = materialize(counts).selectExpr(
        "*", f"{base_failed} AS base_failed", f"{_rule_map_sql('ratio')} AS ratios"
    )
    sketches = [
        materialize(
            quantile_sketch.build_sketch(
                metrics.selectExpr(*_GROUP_KEYS, explode_sql), _SKETCH_KEYS, "value"
            )
        )
        for explode_sql in (
            f"explode({_rule_map_sql(field)}) AS (rule, value)"
            for field in ("ratio", "grain")
        )
    ]
    group_fences = (
        compute_fences(*sketches, spread_factor, prior_rows)
        .groupBy(*_GROUP_KEYS)
        .agg(expr("sort_array(collect_list(struct(rule, low, high))) AS fences"))
    )
    violations_sql = "filter(fences, fence -> ratios[fence.rule] NOT BETWEEN fence.low AND fence.high)"
    return (
        lookup_join(metrics, materialize(group_fences), _GROUP_KEYS)
        .withColumn("failed_rules", expr(f"coalesce({violations_sql}.rule, array())"))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("ratios")
    )


def _rule_map_sql(field: str) -> str:
    """Build SQL for a map of rule name to ratio or grain, null for texts that fail the base rule."""
    entries = ", ".join(
        f"'{name}', {getattr(rule, field)}" for name, rule in RULES.items()
    )
    return f"IF(base_failed, NULL, map({entries}))"


def compute_fences(
    ratios: DataFrame, grains: DataFrame, spread_factor: float, prior_rows: int
) -> DataFrame:
    """Compute `low` and `high` bounds per `lang`, `source` and `rule` from the two sketches."""
    is_two_sided = col("rule").isin(
        [name for name, rule in RULES.items() if rule.has_lower_fence]
    )
    q1 = col("lower")
    q3 = col("upper")
    grain = col("grain")

    def bounds(lower_margin: Column, upper_margin: Column) -> tuple[Column, Column]:
        return when(is_two_sided, q1 - lower_margin).otherwise(0.0), q3 + upper_margin

    def margin(tail_length: Column) -> Column:
        return greatest(spread_factor * greatest(q3 - q1, tail_length), grain)

    ratios = materialize(_with_prior(ratios, prior_rows))
    typical_grains = quantile_sketch.quantiles(
        _with_prior(grains, prior_rows), _SKETCH_KEYS, {"grain": 0.75}
    )
    quartiles = quantile_sketch.quantiles(ratios, _SKETCH_KEYS, _QUARTILES)
    group_stats = materialize(
        lookup_join(quartiles, typical_grains, _SKETCH_KEYS).drop("count")
    )
    is_inlier = quantile_sketch.bucket_value().between(
        *bounds(margin(grain), margin(grain))
    )
    inliers = lookup_join(ratios, group_stats, _SKETCH_KEYS).where(is_inlier)
    tails = quantile_sketch.quantiles(inliers, _SKETCH_KEYS, _TAIL_QUANTILES)
    low, high = bounds(margin(q1 - col("lowest")), margin(col("highest") - q3))
    return lookup_join(group_stats, tails, _SKETCH_KEYS).select(
        *_SKETCH_KEYS, low.alias("low"), high.alias("high")
    )


def _with_prior(sketches: DataFrame, prior_rows: int) -> DataFrame:
    """Merge each group's sketch with its language's sketch, rescaled to `prior_rows` values."""
    language_keys = ["lang", "rule"]
    pooled = quantile_sketch.merge(sketches, language_keys)
    priors = quantile_sketch.rescale_sketches(pooled, language_keys, prior_rows)
    group_priors = lookup_join(
        sketches.select(*_SKETCH_KEYS).distinct(), priors, language_keys, "inner"
    )
    return quantile_sketch.merge(sketches.unionByName(group_priors), _SKETCH_KEYS)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Blank lines are not counted."""

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    def split_and_count(text: Column) -> Column:
        all_words = regexp_extract_all(text, lit(WORD), 0)
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            all_words,
            lambda words: let(non_blank_lines, partial(build_counts, text, words)),
        )

    return let(text, split_and_count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integers is far cheaper than sorting strings, so the n-grams are first sorted as longs
    with a hash in the high 32 bits and the position in the low 32 bits. Only those with equal
    hashes are compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def encode_ngram(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS))
        )

    codes = transform(F.slice(words, WINDOW_WORDS, size(words)), encode_ngram)
    candidates = _filter_repeated_keys(codes, lambda code: shiftright(code, 32))
    duplicates = _filter_repeated_keys(
        transform(candidates, decode_ngram), lambda ngram: ngram["text"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_repeated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Items must sort by that key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, i: Column) -> Column:
            prev_item = get(sorted_items, i - 1)
            next_item = get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, matches_neighbour)

    return let(sort_array(items), keep_adjacent_duplicates)
