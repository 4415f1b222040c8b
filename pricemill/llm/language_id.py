"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in an exemplar (reference text) of
each language. A closer language yields fewer, longer phrases. A suffix automaton of each exemplar
finds the phrases with one transition per byte.

All sampled text is used. It is hash-partitioned into exemplars of bounded size, so a language may
have several. Their automata are stored as DataFrame rows and applied to the texts one group at a
time.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from pricemill.llm.arrays import row_sums, make_struct_array, text_udf, unpacked
from pricemill.llm.documents import unwrap_docs, sanitized_text, wrap_docs
from pricemill.operators.staging import ScratchSpace, materialize

UNDETERMINED = "und"

# An automaton uses about 30 bytes per exemplar byte, and a few hundred while parsing.
EXEMPLAR_BYTES = 1 << 17
GROUP_BYTES = 1 << 21

_PASSAGE_CHARS = 512
_AUTOMATON_SCHEMA = "lang string, exemplar long, exemplar_bytes long, edges binary"
_RANKING_SCHEMA = "lang string, bits double, runner_up_bits double"
# This byte never occurs in valid UTF-8, so it always terminates the current phrase.
_SEPARATOR = 0xFF
_LANE_BYTES = 512
_CHUNK_BYTES = 4 << 20


class Automaton(NamedTuple):
    """The suffix automaton of an exemplar. Each row of `edges` is (state, byte, next state)."""

    exemplar_bytes: int
    edges: np.ndarray

    @classmethod
    def of(cls, exemplar: bytes) -> "Automaton":
        """Build the automaton online (Blumer et al., 1985). State 0 is the initial state."""
        transitions = [{}]
        suffix_links = [-1]
        depths = [0]
        last = 0

        def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            depths.append(depth)
            return len(transitions) - 1

        for byte in exemplar:
            state, last = last, add_state({}, 0, depths[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if depths[target] > depths[state] + 1:
                clone = add_state(
                    dict(transitions[target]), suffix_links[target], depths[state] + 1
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(exemplar), np.array(edges, np.int32).reshape(-1, 3))

    def count_phrases(self, texts: pa.Array) -> np.ndarray:
        """Count the phrases in each text. A byte absent from the exemplar counts as one phrase."""
        data, offsets = unpacked(texts)
        stream = np.insert(data, offsets[:-1], _SEPARATOR)
        byte_to_symbol, table = self._parser()
        is_phrase_start = (
            _run_automaton(table.ravel(), byte_to_symbol[stream]) < table.shape[1] ** 2
        )
        return row_sums(is_phrase_start, offsets + np.arange(len(offsets))) - 1

    def _parser(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-symbol lookup and a dense transition table.

        A mismatch starts a new phrase. Row s represents a phrase that has just started with symbol
        s, and the automaton's own states follow. Each entry is a row offset in the flattened table.
        """
        state, byte, target = self.edges.T
        alphabet = byte[state == 0]
        byte_to_symbol = np.zeros(256, np.uint8)
        width = len(alphabet) + 1
        byte_to_symbol[alphabet] = np.arange(1, width)
        fallback_offsets = np.arange(width, dtype=np.int32) * width
        table = np.tile(fallback_offsets, (width + target.max(initial=0) + 1, 1))
        table[width + state, byte_to_symbol[byte]] = (width + target) * width
        table[1:width] = table[width + target[state == 0]]
        return byte_to_symbol, table


def _run_automaton(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the automaton's state after each symbol.

    The stream is split into vectorized lanes, each run speculatively as if it began at a phrase
    boundary. Each lane is then replayed from its actual start state until the two runs converge,
    which usually takes a few phrases.
    """
    rows = (
        np.pad(symbols, (0, -len(symbols) % _LANE_BYTES))
        .reshape(-1, _LANE_BYTES)
        .T.copy()
    )
    speculative_states = np.empty(rows.shape, np.int32)
    state = np.zeros(rows.shape[1], np.int32)
    for step, row in enumerate(rows):
        state = speculative_states[step] = table.take(state + row)

    states = speculative_states.T.ravel()
    size = len(symbols)
    transitions, stream, state_view = map(memoryview, (table, symbols, states))
    for pos in range(_LANE_BYTES, size, _LANE_BYTES):
        while (
            pos < size
            and (true_state := transitions[state_view[pos - 1] + stream[pos]])
            != state_view[pos]
        ):
            state_view[pos] = true_state
            pos += 1
    return states[:size]


def letters_only(text: Column) -> Column:
    """Lowercase the text and replace each run of non-letter, non-mark characters with a space."""
    return regexp_replace(lower(text), r"[^a-z\p{L}\p{M}]{2,}|[^ a-z\p{L}\p{M}]", " ")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier backed by a table of `automata` with `lang` and `exemplar_bytes`."""

    automata: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        documents_per_language: int = 50,
        exemplar_bytes: int = EXEMPLAR_BYTES,
    ) -> "LanguageModel":
        """Train on rows that have a non-null `lang` and at least one letter in `text`.

        Any number of languages is supported. The only limit is the sample size: at most
        `documents_per_language` distinct rows per language are sampled by hash. Their full texts
        are used, partitioned into exemplars of about `exemplar_bytes`.
        """
        labelled = docs.select(
            "doc_id", col("lang").cast("string"), sanitized_text()
        ).where(col("lang").isNotNull() & _has_letter(col("text")))
        chunks = regexp_extract_all(
            letters_only("text"), lit(f".{{1,{_PASSAGE_CHARS}}}"), 0
        )
        with ScratchSpace() as scratch:
            sampled = _sample_per_language(labelled, documents_per_language, scratch)
            passages = sampled.select(
                "lang", explode_outer(chunks).alias("passage")
            ).distinct()
            passages = scratch.materialize(passages)
            num_exemplars = ceil(F.sum(octet_length("passage")) / exemplar_bytes).alias(
                "exemplars"
            )
            automata = (
                passages.join(passages.groupBy("lang").agg(num_exemplars), "lang")
                .withColumn("exemplar", expr("pmod(xxhash64(passage), exemplars)"))
                .groupBy("lang", "exemplar")
                .applyInArrow(_build_automaton_table, _AUTOMATON_SCHEMA)
            )
            return cls(materialize(automata))

    def predict(self, docs: DataFrame, *, group_bytes: int = GROUP_BYTES) -> DataFrame:
        """Add `lang_pred` and a `score` from 0 to 1 to each row, based only on `text`.

        Each phrase costs the bits needed to encode a position in its exemplar, which normalizes for
        exemplar length. Each language is ranked by its lowest-cost exemplar. The score is the
        fraction of bits that the best language saves over the runner-up. Ties are broken by
        language name and score 0. A text that is null or has no letters gets `und` with score 0, as
        does every text if the model has no languages.

        One pass is made per `group_bytes` of exemplars. This limits the broadcast size and does not
        affect the results.
        """
        num_groups = (
            self.automata.agg(F.sum("exemplar_bytes")).first()[0] or 0
        ) // group_bytes + 1
        initial_ranking = expr(
            f"struct('{UNDETERMINED}', double('inf'), double('inf'))"
        )
        text = letters_only(sanitized_text())
        ranking = initial_ranking.cast(f"struct<{_RANKING_SCHEMA}>")
        ranked = wrap_docs(docs, text.alias("text"), ranking.alias("standing"))
        with ScratchSpace() as scratch:
            checkpoint = None
            for group in range(num_groups):
                if 0 < group < num_groups - 1:
                    ranked = checkpoint = scratch.materialize(
                        ranked, replacing=checkpoint
                    )
                elif group:
                    ranked = materialize(ranked)
                group_automata = self.automata.where(
                    f"pmod(xxhash64(lang, exemplar), {num_groups}) = {group}"
                )
                ranked = ranked.withColumn("standing", _update_ranking(group_automata))

        has_prediction = _has_letter(col("text")) & (col("standing.bits") < np.inf)
        margin = expr("1 - standing.bits / greatest(standing.runner_up_bits, 1)")
        lang = when(has_prediction, col("standing.lang")).otherwise(UNDETERMINED)
        return unwrap_docs(
            ranked,
            {"lang_pred": lang, "score": when(has_prediction, margin).otherwise(0.0)},
        )


def _sample_per_language(
    labelled: DataFrame, sample_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return up to `sample_size` rows per language, choosing those with the lowest hashes.

    A hash cutoff filters out most other rows during the scan.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53
    cutoff = greatest((2 * sample_size + 20) / count("*"), F.min(sample_key)).alias(
        "cutoff"
    )
    cutoffs = scratch.materialize(labelled.groupBy("lang").agg(cutoff))
    candidates = (
        labelled.join(cutoffs, "lang").where(sample_key <= col("cutoff")).distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return candidates.withColumn("place", rank).where(col("place") <= sample_size)


def _build_automaton_table(passages: pa.Table) -> pa.Table:
    size, edges = Automaton.of(
        "\n".join(sorted(passages["passage"].to_pylist())).encode()
    )
    group_keys = {name: passages[name][:1] for name in ("lang", "exemplar")}
    return pa.table(
        {**group_keys, "exemplar_bytes": [size], "edges": [edges.tobytes()]}
    )


def _update_ranking(automata: DataFrame) -> Column:
    """Return the updated ranking (`standing`) after parsing `text` with a group of automata.

    The group is collected to the driver, so its size must be bounded.
    """
    entries = sorted(
        map(tuple, automata.select("lang", "exemplar_bytes", "edges").collect())
    )

    def compute_bit_cost(
        exemplar_bytes: int, edges: bytes, texts: pa.Array
    ) -> np.ndarray:
        automaton = Automaton(exemplar_bytes, np.frombuffer(edges, (np.int32, 3)))
        # A phrase is encoded as a position in the exemplar or as one of 256 literal bytes.
        return np.log2(exemplar_bytes + 256) * automaton.count_phrases(texts)

    def rank_languages(texts: pa.Array, ranking: pa.StructArray) -> pa.Array:
        best_lang, best_bits, runner_up_bits = map(np.asarray, ranking.flatten())
        for lang, lang_entries in groupby(entries, lambda entry: entry[0]):
            bits = np.min(
                [compute_bit_cost(*entry[1:], texts) for entry in lang_entries], axis=0
            )
            worse_bits = np.where(
                best_lang == lang, np.inf, np.maximum(bits, best_bits)
            )
            best_lang = np.where(
                (bits < best_bits) | (bits == best_bits) & (best_lang > lang),
                lang,
                best_lang,
            )
            best_bits = np.minimum(bits, best_bits)
            runner_up_bits = np.minimum(runner_up_bits, worse_bits)
        return make_struct_array(
            lang=pa.array(best_lang, pa.string()),
            bits=best_bits,
            runner_up_bits=runner_up_bits,
        )

    return text_udf(rank_languages, _RANKING_SCHEMA, _CHUNK_BYTES)("text", "standing")
