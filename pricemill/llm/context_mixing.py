"""A byte-level language model using logistic context mixing, as in PAQ (Mahoney, 2005).

Each bit is predicted from the preceding zero to five bytes, using exact counts of what followed
each context. A mixer computes a weighted sum of their log-odds. A gate selects the weights from
the bit's position in its byte and the counts of the two longest contexts. An adaptive probability
map (APM) then refines the mixed log-odds.

The model's only input at a position is its n-gram: the byte and the five before it. Training
therefore counts n-grams over the whole corpus, and both training and scoring run once per distinct
n-gram. The mixer and APM are trained online on each partition in parallel, then averaged. They are
frozen during scoring, so no information leaks between held-out texts.

Counts are stored in a table whose partition count scales with the number of distinct n-grams.
N-grams are partitioned by the last three bytes of their context, so each partition has complete
counts for its contexts of three or more bytes. Only the counts for shorter contexts, which are
bounded by the alphabet size, are sent to every task. During scoring, each block of texts sends its
distinct n-grams to their partitions, in one request per partition, and receives their coding costs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.types import StructType

from pricemill.llm import arrays
from pricemill.llm.documents import (
    assign_blocks,
    row_key,
    stepwise,
    unwrap_docs,
    sanitized_text,
    wrap_docs,
)
from pricemill.llm.tally import BLOCK_BYTES
from pricemill.operators.staging import materialize

CONTEXT_BYTES = 5

_NUM_PREDICTORS = CONTEXT_BYTES + 1
_PARTITION_KEY_BYTES = 3
_END_BYTE = 0x0A
_PSEUDO_COUNT = 0.3
# A context's confidence level is the number of these thresholds that its count exceeds.
_CONFIDENCE_THRESHOLDS = (0.5, 2.5, 8.5, 32.5, 256.5)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = _NUM_CONFIDENCE_LEVELS * _NUM_CONFIDENCE_LEVELS * 8
# For each partial byte, the APM has a knot at every integer log-odds from -12 to 12.
_NUM_KNOTS = 25
_STEPS_PER_PASS = 1024
_NGRAM_BATCH_SIZE = 2048
_MIXER_RATE = 0.08
_MAP_RATE = 0.02
_BLOCKS_PER_TASK = 4

# For each bit of each byte, MSB first: the preceding bits prefixed with a 1, and the bit itself.
_NODES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.int32)
_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.float32)


def extract_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a little-endian n-gram for each byte of the normalised texts, and per-text offsets.

    Normalised text consists of each word with A-Z lowercased and a trailing space, followed by an
    end byte. The context is left-padded with end bytes.
    """
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = arrays.unpacked(terminated)
    word_mask = arrays.is_word_byte(data)
    keep_mask = word_mask | np.append(False, word_mask[:-1])
    sizes = arrays.row_sums(keep_mask, offsets)
    pad_positions = np.repeat(arrays.sizes_to_offsets(sizes), CONTEXT_BYTES)
    stream = np.insert(
        np.where(word_mask, data, 0x20)[keep_mask], pad_positions, _END_BYTE
    )

    lengths = np.column_stack(
        [sizes + 1, np.full(len(sizes), CONTEXT_BYTES - 1)]
    ).ravel()
    is_modelled = np.repeat(np.tile([True, False], len(sizes)), lengths)
    ngrams = arrays.sliding_uint64(stream)[: len(is_modelled)][is_modelled]
    ngrams &= (1 << 8 * _NUM_PREDICTORS) - 1
    return ngrams, arrays.sizes_to_offsets(sizes + 1)


class Counters(NamedTuple):
    """Next-byte counts for each context of `order` bytes, stored as prefix sums in key order."""

    order: int
    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> "Counters":
        """Build counters from n-grams and their occurrence `counts`."""
        keys = _keys(ngrams, order)
        sort_idx = np.argsort(keys)
        unique_keys, starts = np.unique(keys[sort_idx], return_index=True)
        return cls(
            order,
            unique_keys,
            arrays.sizes_to_offsets(counts[sort_idx])[np.append(starts, len(keys))],
        )

    def seen(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the observed counts of 0 and 1 for each bit of each n-gram's last byte.

        Bytes that share a bit prefix form a contiguous key range, which each further bit splits.
        """
        keys = _keys(ngrams, self.order)
        low = self.totals[np.searchsorted(self.keys, keys >> 8 << 8)]
        high = self.totals[np.searchsorted(self.keys, keys | 0xFF, "right")]
        counts = np.empty((2, len(keys), 8), np.float32)
        for bit_pos, shift in enumerate(range(7, -1, -1)):
            middle = self.totals[
                np.searchsorted(self.keys, (keys >> shift | 1) << shift)
            ]
            counts[0, :, bit_pos], counts[1, :, bit_pos] = middle - low, high - middle
            is_one = (keys >> shift & 1).astype(bool)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.reshape(2, -1)


class Bits(NamedTuple):
    """The eight bits of each n-gram's last byte, with each predictor's counts for those bits."""

    values: np.ndarray
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counters: Sequence[Counters]) -> "Bits":
        """Look up bits and their counts. `counters` must cover every order, lowest first."""
        last_bytes = (ngrams >> 8 * CONTEXT_BYTES).astype(np.intp)
        zeros, ones = np.stack([counter.seen(ngrams) for counter in counters], axis=1)
        return cls(_BITS[last_bytes].ravel(), _NODES[last_bytes].ravel(), zeros, ones)


def _keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Build lookup keys: each n-gram's `order`-byte context, with its last byte as the low byte."""
    contexts = (ngrams & (1 << 8 * CONTEXT_BYTES) - 1) >> 8 * (CONTEXT_BYTES - order)
    return contexts << 8 | ngrams >> 8 * CONTEXT_BYTES


def _partition_id(
    ngrams: np.ndarray | Column, num_partitions: int
) -> np.ndarray | Column:
    """Hash the context suffix to a partition ID, with identical results in NumPy and Spark."""
    context = ngrams % 256**CONTEXT_BYTES - ngrams % 256 ** (
        CONTEXT_BYTES - _PARTITION_KEY_BYTES
    )
    prime = 2**31 - 1
    return context % prime * 1_583_458_089 % prime % num_partitions


def _build_high_order_counters(
    ngrams: np.ndarray, counts: np.ndarray
) -> list[Counters]:
    return [
        Counters.of(ngrams, counts, order)
        for order in range(_PARTITION_KEY_BYTES, _NUM_PREDICTORS)
    ]


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))


def _confidence_level(counts: np.ndarray) -> np.ndarray:
    return sum(
        (counts > threshold).view(np.uint8) for threshold in _CONFIDENCE_THRESHOLDS
    )


def _select_gates(confidence: np.ndarray) -> np.ndarray:
    """Select each bit's weight set from its position and the two longest contexts' confidence."""
    bit_positions = np.arange(confidence.shape[1]) & 7
    return (confidence[0] * _NUM_CONFIDENCE_LEVELS + confidence[1]).astype(
        np.intp
    ) * 8 + bit_positions


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Mixer:
    """Gated mixer weights and the APM, stored as views of a single `parameters` array."""

    def __init__(self, parameters: np.ndarray | None = None) -> None:
        if parameters is None:
            parameters = np.zeros(
                _NUM_PREDICTORS * _NUM_GATES + 256 * _NUM_KNOTS, np.float32
            )
            parameters[: _NUM_PREDICTORS * _NUM_GATES] = 1 / _NUM_PREDICTORS
        self.parameters = parameters

    def predict(
        self, inputs: np.ndarray, gates: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return refined and mixed log-odds of a 1, lower knots and interpolation fractions."""
        weights, corrections = np.split(self.parameters, [_NUM_PREDICTORS * _NUM_GATES])
        mixed = np.einsum(
            "ij,ij->j", weights.reshape(_NUM_PREDICTORS, -1).take(gates, axis=1), inputs
        )
        position = np.clip(mixed + _NUM_KNOTS // 2, 0, _NUM_KNOTS - 1.001)
        lower = np.floor(position)
        knots = nodes * _NUM_KNOTS + lower.astype(np.intp)
        fraction = position - lower
        refined = (
            mixed
            + corrections[knots] * (1 - fraction)
            + corrections[knots + 1] * fraction
        )
        return refined, mixed, knots, fraction

    def learn(
        self, ngrams: np.ndarray, counts: np.ndarray, counters: Sequence[Counters]
    ) -> None:
        """Run one online AdaGrad pass over the n-grams, weighted by their occurrence `counts`."""
        learning_rates = np.full(len(self.parameters), _MAP_RATE)
        learning_rates[: _NUM_PREDICTORS * _NUM_GATES] = _MIXER_RATE
        squared_grad_sum = np.ones(len(self.parameters))
        batch_size = len(ngrams) // _STEPS_PER_PASS + 1
        for start in range(0, len(ngrams), batch_size):
            batch = slice(start, start + batch_size)
            bits = Bits.of(ngrams[batch], counters)
            sample_weight = np.repeat(counts[batch], 8)
            # Leave each bit out of its own counts, or the longest context would leak the target.
            zeros = bits.zeros - (1 - bits.values)
            ones = bits.ones - bits.values
            inputs, gates = _log_odds(zeros, ones), _select_gates(
                _confidence_level(zeros[-2:] + ones[-2:])
            )
            refined, mixed, knots, fraction = self.predict(inputs, gates, bits.nodes)

            mixer_error = (bits.values - _logistic(mixed)) * sample_weight
            map_error = (bits.values - _logistic(refined)) * sample_weight
            weight_grads = [
                np.bincount(gates, row * mixer_error, _NUM_GATES) for row in inputs
            ]
            map_grad = np.bincount(knots, map_error * (1 - fraction), 256 * _NUM_KNOTS)
            map_grad += np.bincount(knots + 1, map_error * fraction, 256 * _NUM_KNOTS)
            gradient = np.concatenate([*weight_grads, map_grad])
            squared_grad_sum += gradient**2
            self.parameters += learning_rates * gradient / np.sqrt(squared_grad_sum)

    def gram_bits(self, ngrams: np.ndarray, counters: Sequence[Counters]) -> np.ndarray:
        """Return the coding cost in bits of each n-gram's last byte, given `counters`."""
        costs = np.empty(len(ngrams), np.float32)
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            bits = Bits.of(ngrams[batch], counters)
            gates = _select_gates(_confidence_level(bits.zeros[-2:] + bits.ones[-2:]))
            refined, *_ = self.predict(
                _log_odds(bits.zeros, bits.ones), gates, bits.nodes
            )
            error_log_odds = refined * (1 - 2 * bits.values)
            nats = np.maximum(error_log_odds, 0) + np.log1p(
                np.exp(-np.abs(error_log_odds))
            )
            costs[batch] = nats.reshape(-1, 8).sum(axis=1) / math.log(2)
        return costs


@dataclass(frozen=True)
class ContextMixingModel:
    """Training n-gram counts (columns `gram`, `times`, `part`) and the mixer fitted on them."""

    counts: DataFrame
    parts: int
    short_counters: list[Counters]
    mixer: Mixer

    def gram_bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return last-byte costs in bits for a few n-grams, collecting one partition at a time."""
        costs = np.empty(len(ngrams), np.float32)
        partition_ids = _partition_id(ngrams, self.parts)
        for partition_id in np.unique(partition_ids).tolist():
            partition = self.counts.where(col("part") == partition_id).toArrow()
            counters = self.short_counters + _build_high_order_counters(
                *_unpack_ngram_counts(partition)
            )
            costs[partition_ids == partition_id] = self.mixer.gram_bits(
                ngrams[partition_ids == partition_id], counters
            )
        return costs

    def scores(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return `score` (log10 probability of `text`) and `bits_per_byte` per distinct `row_key`.

        Text that is null, empty or has no words is scored as just the end byte. Identical texts
        get identical scores.
        """
        num_partitions = self.parts

        def build_requests(block: pa.Table) -> pa.Table:
            ngrams = _extract_block_ngrams(block)[0]
            ngrams.sort()
            unique_ngrams = ngrams[np.append(True, ngrams[1:] != ngrams[:-1])]
            partition_ids = _partition_id(unique_ngrams, num_partitions).astype(
                np.int64
            )
            target_partitions, sizes = np.unique(partition_ids, return_counts=True)
            partitioned_ngrams = unique_ngrams[np.argsort(partition_ids, kind="stable")]
            requests = {
                "block": np.full(len(target_partitions), block["block"][0].as_py()),
                "part": target_partitions,
                "grams": arrays.pack_binary(
                    partitioned_ngrams, arrays.sizes_to_offsets(sizes)
                ),
            }
            return pa.table(requests)

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            ngrams, offsets = _extract_block_ngrams(block)
            unique_ngrams, codes = _dictionary_encode(ngrams)
            request_order = np.lexsort(
                (unique_ngrams, _partition_id(unique_ngrams, num_partitions))
            )
            costs = np.empty(len(unique_ngrams), np.float32)
            costs[request_order] = arrays.unpacked(
                responses.sort_by("part")["costs"], np.float32
            )[0]
            total_bits = arrays.row_sums(costs[codes], offsets, float)
            results = {
                "score": -math.log10(2) * total_bits,
                "bits_per_byte": total_bits / np.diff(offsets),
            }
            return pa.table({"row_key": block["row_key"]} | results)

        texts_df = docs.select("doc_id", row_key(), sanitized_text())
        schema = StructType([texts_df.schema["row_key"]])
        schema.add("score", "double").add("bits_per_byte", "double")
        with stepwise(docs.sparkSession):
            blocks, num_blocks = assign_blocks(texts_df, block_bytes)
            blocks = blocks.groupBy("block")
            requests_df = blocks.applyInArrow(
                build_requests, "block long, part long, grams binary"
            )
            responses_by_block = self._answers(requests_df, num_blocks).groupBy("block")
            scored_df = blocks.cogroup(responses_by_block).applyInArrow(
                score_block, schema
            )
            return materialize(scored_df.dropDuplicates(["row_key"]))

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return `docs` with the `score` and `bits_per_byte` columns computed by `scores`."""
        joined_df = wrap_docs(docs, row_key()).join(
            self.scores(docs, block_bytes), "row_key"
        )
        return unwrap_docs(
            joined_df, {"score": "score", "bits_per_byte": "bits_per_byte"}
        )

    def _answers(self, requests_df: DataFrame, num_blocks: int) -> DataFrame:
        """Compute the `costs` of each request's n-grams.

        When there are many blocks, count partitions are replicated to spread the load.
        """
        low_order_counters = self.short_counters
        mixer = self.mixer
        num_replicas = -(-num_blocks // (self.parts * _BLOCKS_PER_TASK))

        def pack_partition(partition: pa.Table) -> pa.Table:
            ngrams, counts = (
                [values.tobytes()] for values in _unpack_ngram_counts(partition)
            )
            return pa.table(
                {"part": partition["part"][:1], "grams": ngrams, "times": counts}
            )

        def compute_costs(requests: pa.Table, partition: pa.Table) -> pa.Table:
            request_keys = requests.select(["block", "part"])
            if not len(requests):
                return request_keys.append_column("costs", pa.array([], pa.binary()))
            train_ngrams = np.frombuffer(
                b"".join(partition["grams"].to_pylist()), np.uint64
            )
            counts = np.frombuffer(b"".join(partition["times"].to_pylist()), np.int64)
            ngrams, offsets = arrays.unpacked(requests["grams"], np.uint64)
            unique_ngrams, codes = _dictionary_encode(ngrams)
            costs = mixer.gram_bits(
                unique_ngrams,
                low_order_counters + _build_high_order_counters(train_ngrams, counts),
            )
            return request_keys.append_column(
                "costs", arrays.pack_binary(costs[codes], offsets)
            )

        replicated_counts_df = (
            self.counts.groupBy("part")
            .applyInArrow(pack_partition, "part long, grams binary, times binary")
            .withColumn("copy", explode(sequence(lit(0), lit(num_replicas - 1))))
        )
        return (
            requests_df.withColumn("copy", (col("block") % num_replicas).cast("int"))
            .groupBy("part", "copy")
            .cogroup(replicated_counts_df.groupBy("part", "copy"))
            .applyInArrow(compute_costs, "block long, part long, costs binary")
        )


def fit_context_mixing(
    docs: DataFrame, *, grams_per_task: int = 1 << 18
) -> ContextMixingModel:
    """Fit a model on every byte of every row's `text`, including duplicate rows.

    Each context has its own exact counts, stored in a table that persists until the application
    ends. A model fitted on empty input assigns every byte a cost of eight bits.
    """
    with stepwise(docs.sparkSession):
        partial_counts_df = docs.select(sanitized_text()).mapInArrow(
            _count_ngrams, "gram long, times long"
        )
        ngram_col = col("gram")
        total_count = F.sum("times").alias("times")
        counts_df = materialize(partial_counts_df.groupBy(ngram_col).agg(total_count))
        num_distinct = counts_df.count()
        num_partitions = max(1, -(-num_distinct // grams_per_task))
        counts_df = counts_df.withColumn(
            "part", _partition_id(ngram_col, num_partitions)
        )
        suffix_col = (
            ngram_col - ngram_col % 256 ** (_NUM_PREDICTORS - _PARTITION_KEY_BYTES)
        ).alias("gram")
        suffix_counts = _unpack_ngram_counts(
            counts_df.groupBy(suffix_col).agg(total_count).toArrow()
        )
        low_order_counters = [
            Counters.of(*suffix_counts, order) for order in range(_PARTITION_KEY_BYTES)
        ]
        mixer = (
            _fit_averaged_mixer(counts_df, num_partitions, low_order_counters)
            if num_distinct
            else Mixer()
        )
    return ContextMixingModel(counts_df, num_partitions, low_order_counters, mixer)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(texts: pa.Array) -> pa.Table:
        ngrams, counts = np.unique(extract_byte_ngrams(texts)[0], return_counts=True)
        return pa.table({"gram": ngrams.view(np.int64), "times": counts})

    return arrays.partial_sums(
        count_batch(batch["text"]) for batch in arrays.split_batches(batches)
    )


def _extract_block_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    texts = block["text"]
    chunks = [
        extract_byte_ngrams(texts[chunk_slice])
        for chunk_slice in arrays.text_chunk_slices(texts)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    return np.concatenate([ngrams for ngrams, _ in chunks]), arrays.sizes_to_offsets(
        sizes
    )


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and each input n-gram's index into them."""
    encoded = pa.array(ngrams).dictionary_encode()
    arrays.release_memory()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _unpack_ngram_counts(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return counts["gram"].to_numpy().view(np.uint64), counts["times"].to_numpy()


def _fit_averaged_mixer(
    counts_df: DataFrame, num_partitions: int, low_order_counters: list[Counters]
) -> Mixer:
    """Fit one mixer per partition and average them, weighted by number of distinct n-grams."""

    def fit_partition(partition: pa.Table) -> pa.Table:
        (ngrams, counts), mixer = _unpack_ngram_counts(partition), Mixer()
        # Sort by hash for a deterministic pseudo-random training order.
        order = np.argsort(arrays.splitmix64_mix(ngrams))
        mixer.learn(
            ngrams[order],
            counts[order],
            low_order_counters + _build_high_order_counters(ngrams, counts),
        )
        param_indices = np.arange(len(mixer.parameters))
        weights = np.full(len(param_indices), float(len(ngrams)))
        return pa.table(
            {"place": param_indices, "value": mixer.parameters, "weight": weights}
        )

    mean_params_df = (
        counts_df.withColumn("part", col("part").cast("int"))
        .repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(fit_partition, "place long, value float, weight double")
        .groupBy("place")
        .agg(expr("sum(value * weight) / sum(weight) AS value"))
    )
    return Mixer(
        mean_params_df.toArrow().sort_by("place")["value"].to_numpy().astype(np.float32)
    )
