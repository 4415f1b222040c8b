"""Dense text features for toxicity scoring."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricemill.llm.arrays import (
    sliding_uint64,
    split_batches,
    sizes_to_offsets,
    partial_sums,
    row_sums,
    find_true_runs,
    hash_byte_ranges,
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre
    tú te usted ustedes"""
# Leetspeak digits and symbols, mapped to the letters they replace.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_LETTERS = (3, 5, 7)
# Maximum number of occurrences of a term counted per text.
MAX_VOTES = 3
NEAR_WORDS = 3
PEAK_WORDS = 100
STRONG_WEIGHT = 0.7

FEATURES = (
    "word_density",
    "stem_density",
    "lexicon_density",
    "strong_density",
    "lexicon_peak",
    "strongest_term",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "lookalike_rate",
    "stretching_rate",
)

_SPACE, _PUNCTUATION, _EXCLAMATION, _DIGIT, _LOOKALIKE, _LETTER, _CAPITAL = range(7)


def _classify_char(character: str) -> int:
    if character in LOOKALIKES:
        return _LOOKALIKE
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _EXCLAMATION if character in "!?" else _PUNCTUATION


def _normalize_char(character: str) -> int:
    """Normalize case and lookalikes to one byte. Non-ASCII characters share the upper half."""
    code = ord(LOOKALIKES.get(character, character).lower()[0])
    return code if code < 0x80 else 0x80 + code % 127


class Words(NamedTuple):
    """Word hashes for a batch of texts, with case, lookalikes and repeated letters normalized.

    `stems` has one row of word prefixes per length in `STEM_LETTERS`, with 0 for shorter words.
    `kinds` and `repeats` are per-character arrays, and `char_offsets` marks their text boundaries.
    """

    whole: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray
    kinds: np.ndarray
    repeats: np.ndarray
    char_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts, appending a space to each so that nothing spans two texts."""
        codes = np.frombuffer(
            " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        char_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        alphabet = [*range(0x100), *np.unique(codes[codes > 0xFF]).tolist()]
        lookup = np.zeros(alphabet[-1] + 1, np.uint16)
        lookup[alphabet] = [
            _classify_char(chr(code)) << 8 | _normalize_char(chr(code))
            for code in alphabet
        ]
        encoded = lookup.take(codes)
        kinds = (encoded >> 8).astype(np.uint8)
        letters = encoded.astype(np.uint8)

        in_word = kinds >= _DIGIT
        repeats = np.append(
            False, (letters[1:] == letters[:-1]) & in_word[1:] & in_word[:-1]
        )
        collapsed_offsets = char_offsets - np.searchsorted(
            np.flatnonzero(repeats), char_offsets
        )
        letters = letters[~repeats]
        starts, ends, offsets = find_true_runs(in_word[~repeats], collapsed_offsets)
        word_hashes = hash_byte_ranges(letters, starts, ends).view(np.int64)
        prefixes = sliding_uint64(letters)[starts].view(np.int64)
        sizes = np.array(STEM_LETTERS)[:, None]
        stems = (prefixes & (1 << 8 * sizes) - 1) * (ends - starts >= sizes)
        return cls(word_hashes, stems, offsets, kinds, repeats, char_offsets)


def term_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial term counts by `term`, `fold` and `label`, capped at `MAX_VOTES` per text."""

    def count_votes(batch: pa.RecordBatch) -> pa.Table:
        words = Words.of(batch["text"])
        by_text = np.split(
            np.vstack([words.whole, words.stems]), words.offsets[1:-1], axis=1
        )
        term_counts = [
            np.unique(hashes[hashes != 0], return_counts=True) for hashes in by_text
        ]
        terms, counts = map(np.concatenate, zip(*term_counts, strict=True))
        sizes = [len(hashes) for hashes, _ in term_counts]
        group_keys = {
            name: np.repeat(batch[name].to_numpy(), sizes) for name in ("fold", "label")
        }
        return pa.table(
            {"term": terms, **group_keys, "votes": np.minimum(counts, MAX_VOTES)}
        )

    return partial_sums(map(count_votes, split_batches(batches)))


class Lexicon(NamedTuple):
    """Hashed `terms`, each with a row of `weights` from 0 to 1, one per lexicon version."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray, versions: np.ndarray) -> np.ndarray:
        """Look up weights for a term matrix using each column's version. Unknown terms get 0."""
        rows = pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        weights = np.zeros(terms.size)
        matched = np.flatnonzero(rows >= 0)
        weights[matched] = self.weights[
            rows[matched], versions[matched % len(versions)]
        ]
        return weights.reshape(terms.shape)


def text_features(texts: pa.Array, versions: pa.Array, lexicon: Lexicon) -> pa.Array:
    """Compute `FEATURES` for each text using its lexicon version. All are 0 for an empty text."""
    words = Words.of(texts)
    sizes, kinds = np.diff(words.offsets), words.kinds
    text_indices = np.repeat(np.arange(len(texts)), sizes)
    word_versions = versions.to_numpy()[text_indices]
    weights = lexicon.weigh(np.vstack([words.whole, words.stems]), word_versions)
    word_weight = weights[0]
    stem_weight = weights[1:].max(axis=0)
    weight = np.maximum(word_weight, stem_weight)
    hits = np.flatnonzero(weight)
    pronouns = Words.of(pa.array([SECOND_PERSON])).whole
    is_pronoun = pc.is_in(words.whole, pa.array(pronouns)).to_numpy(
        zero_copy_only=False
    )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.offsets, float) / np.maximum(sizes, 1)

    def rate_per_char(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), words.char_offsets))
        return counts / np.diff(words.char_offsets)

    def sum_near_hits(values: np.ndarray, radius: int) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        hit_texts = text_indices[hits]
        ends = np.minimum(hits + radius + 1, words.offsets[hit_texts + 1])
        return (
            prefix_sums[ends]
            - prefix_sums[np.maximum(hits - radius, words.offsets[hit_texts])]
        )

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_indices[hits], hit_values)
        return maxima

    is_letter = kinds >= _LETTER
    between_letters = np.roll(is_letter, 1) & np.roll(is_letter, -1)
    features = {
        "word_density": mean_per_word(word_weight),
        "stem_density": mean_per_word(stem_weight),
        "lexicon_density": mean_per_word(weight**2),
        "strong_density": mean_per_word(weight >= STRONG_WEIGHT),
        "lexicon_peak": max_per_text(
            sum_near_hits(np.rint(100 * weight**2), PEAK_WORDS // 2)
        )
        / 100,
        "strongest_term": max_per_text(weight[hits]),
        "second_person_rate": mean_per_word(is_pronoun),
        "second_person_proximity": max_per_text(
            weight[hits] * (sum_near_hits(is_pronoun, NEAR_WORDS) > 0)
        ),
        "capital_rate": rate_per_char(kinds == _CAPITAL),
        "exclamation_rate": rate_per_char(kinds == _EXCLAMATION),
        "punctuation_rate": rate_per_char(kinds == _PUNCTUATION),
        "lookalike_rate": rate_per_char(
            between_letters & ~is_letter & (kinds != _SPACE)
        ),
        "stretching_rate": rate_per_char(
            words.repeats & np.roll(words.repeats, 1) & is_letter
        ),
    }
    values = np.column_stack([features[name] for name in FEATURES])
    offsets = np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())
