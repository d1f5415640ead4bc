"""Text scoring by online logistic mixing of hashed-context bit predictors.

This is the model used by context-mixing compressors (Mahoney, "Adaptive weighing of context models
for lossless data compression", 2005), without the arithmetic coder. Each predictor hashes the last
few bytes and the bits of the current byte to look up counts from the whole training corpus. A mixer
sums their log-odds with weights selected by a gate, and a final stage calibrates the sum based on
its confidence. Both are updated after every bit, so they adapt to the text while scoring it.

Texts are split into segments that are processed as parallel lanes, one byte per step. Contexts span
segment boundaries, while the mixer starts each segment from its tuned state. A score therefore
never depends on other texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from ledgergate.llm.arrays import (
    MIN_KEY,
    to_byte_buffers,
    generate_odd_constants,
    ranges,
    run_offsets,
    iter_batch_slices,
    from_byte_buffers,
)
from ledgergate.llm.tasks import release_memory, make_text_udf
from ledgergate.llm.words import LOW_BYTE_MASKS, sliding_uint64
from ledgergate.operators.partitioning import coalesce_by_input_size
from ledgergate.sources.workspace import freeing_shuffles, materialize

# Per predictor: the context length in bytes, and the width of its table's slot index in bits. A
# slot holds counts for the 16 possible next nibbles. The first context is a single byte.
CONTEXT_BYTES = (1, 3, 5)
SLOT_BITS = (14, 17, 18)
N_PREDICTORS = len(CONTEXT_BYTES)
TABLE_OFFSETS = np.cumsum([0, *[16 << bits for bits in SLOT_BITS]])
PAGE_CELLS = 4096
PAGE_SCHEMA = "page long, pairs binary"
SCRAMBLE, PER_HALF = generate_odd_constants(2, seed=10)
# Per byte value: its two nibbles, and the term the high nibble adds to the low one's context hash.
NIBBLES = np.column_stack(np.divmod(np.arange(256, dtype=np.uint64), 16))
HIGH_NIBBLE_CONTEXT = (NIBBLES[:, 0] + 1) * PER_HALF

# This byte never occurs in UTF-8, so it is safe to use as an end-of-text marker.
END_BYTE = 0xFF
SEGMENT_BYTES = 1024
MAX_LANES = 6144
# Even a small chunk runs every step of a segment, so this is sized to fit a typical batch.
CHUNK_BYTES = 12 * 2**20
COUNT_BATCH_BYTES = 4 * 2**20
NGRAM_BATCH_SIZE = 2**13

COUNT_PRIOR = 0.4
# Log-odds are base 2 and are quantized to a signed byte with this step size.
ODDS_STEP = 1 / 8
MAX_CONFIDENCE = 16
KNEE_CONFIDENCE = 3
N_GATES = 4
MIXER_LEARNING_RATE = 0.006
CURVE_LEARNING_RATE = 0.001
TUNING_PASSES = 8

# Final log-odds are quantized so that a bit's error and cost can be read from lookup tables.
LEVELS_PER_BIT = 128
LEVELS = np.linspace(
    -MAX_CONFIDENCE, MAX_CONFIDENCE, 2 * MAX_CONFIDENCE * LEVELS_PER_BIT + 1
)
ERROR_TABLE = np.float32(1 / (1 + np.exp2(LEVELS)))
COST_TABLE = np.float32(np.log2(1 + np.exp2(-LEVELS)))


@dataclass(frozen=True)
class MixingModel:
    """The predictors' ``odds``, plus the initial ``weights`` and ``curve`` for each segment.

    Each cell of ``odds`` packs four bytes: the log-odds in favour of each bit of its nibble.
    Weights are indexed by predictor, gate and bit. The calibration curve is piecewise linear
    with one knee; for each bit it stores a base slope and an extra slope applied below the knee.
    """

    odds: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    @cached_property
    def pair_odds(self) -> np.ndarray:
        """The first predictor's two cells for every byte pair, precomputed to avoid hashing."""
        cells = next(_iter_cell_indices(np.arange(2**16, dtype=np.uint64)))
        return self.odds.take(cells).view(np.uint64)

    def odds_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each predictor's log-odds for the eight bits of each n-gram's last byte."""
        odds = np.empty((N_PREDICTORS, len(ngrams)), np.uint64)
        self.pair_odds.take(
            (ngrams & LOW_BYTE_MASKS[2]).view(np.int64), out=odds[0], mode="clip"
        )
        for predictor_odds, table_offset, cells in zip(
            odds[1:], TABLE_OFFSETS[1:], _iter_cell_indices(ngrams, first=1)
        ):
            self.odds[table_offset:].take(
                cells, out=predictor_odds.view(np.uint32), mode="clip"
            )
        return odds.view(np.int8)


def fit_mixing_model(docs: DataFrame) -> MixingModel:
    """Count contexts over the full texts of ``docs`` and tune the mixer's initial state on them.

    Texts are hash-partitioned into folds, one per tuning pass. Each pass holds out its fold's
    counts, since the mixer would otherwise overfit to the longest context. Null texts are treated
    as empty. With no training texts, every bit starts with probability 0.5.
    """
    texts = docs.select(coalesce("text", lit("")).alias("text"))
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, texts.rdd.getNumPartitions() // TUNING_PASSES)
    texts_by_fold = coalesce_by_input_size(texts).withColumn(
        "fold", pmod(xxhash64("text"), TUNING_PASSES)
    )
    texts_by_fold = materialize(texts_by_fold, "folds", by=["fold"])
    folds = [
        coalesce_by_input_size(
            texts_by_fold.filter(col("fold") == fold_id).select("text")
        ).coalesce(n_tasks)
        for fold_id in range(TUNING_PASSES)
    ]
    pages = [_count_cells(fold) for fold in folds]
    counts = _collect_counts(_merge_pages(reduce(DataFrame.union, pages)))

    weights = np.full((N_PREDICTORS, N_GATES, 8), 1 / N_PREDICTORS, np.float32)
    state = weights, np.float32([[1] * 8, [0] * 8])
    for fold, fold_pages in zip(folds, pages):
        state = _tuned_state(
            fold,
            MixingModel(
                _counts_to_log_odds(counts - _collect_counts(fold_pages)), *state
            ),
        )
    return MixingModel(_counts_to_log_odds(counts), *state)


def mixing_score(text: Column | str, model: MixingModel) -> Column:
    """Return a struct column with the text's log10 probability ``score`` and ``bits_per_byte``.

    The end-of-text marker counts as one extra byte, so null and empty texts also get a score.
    """

    def score_texts(texts: pa.Array) -> dict:
        bits = np.zeros(len(texts))
        for lanes in iter_lane_batches(texts):
            np.add.at(bits, lanes.owners, mix_lanes(model, lanes)[0])
        n_bytes = np.diff(to_byte_buffers(texts)[1]) + 1
        return {"score": -bits * np.log10(2), "bits_per_byte": bits / n_bytes}

    return make_text_udf(
        score_texts, "score double, bits_per_byte double", CHUNK_BYTES
    )(text)


@dataclass(frozen=True)
class LaneBatch:
    """Segments of ``data``, longest first, each with its text index and preceding eight bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    histories: np.ndarray

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the n-gram (current byte plus context) of every active lane at each position."""
        ngrams = self.histories
        blocks = sliding_uint64(self.data)
        active_counts = np.searchsorted(-self.lengths, -np.arange(self.lengths[0]))
        for position, n_active in enumerate(active_counts.tolist()):
            # Lanes are far apart in memory, so read eight bytes from each at a time.
            if position % 8 == 0:
                lookahead = (
                    blocks[self.starts[:n_active] + position]
                    .view(np.uint8)
                    .reshape(n_active, 8)
                )
            ngrams = ngrams[:n_active] << 8 | lookahead[:n_active, position % 8]
            yield ngrams


def iter_lane_batches(texts: pa.Array) -> Iterator[LaneBatch]:
    """Terminate each text with ``END_BYTE`` and yield batches of up to ``MAX_LANES`` segments."""
    data, offsets = to_byte_buffers(texts)
    data = np.insert(data, offsets[1:], END_BYTE)
    sizes = np.diff(offsets) + 1
    n_segments = -(-sizes // SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_segments)
    segment_offsets = ranges(0, n_segments)
    segment_offsets *= SEGMENT_BYTES
    starts = offsets[text_indices] + text_indices + segment_offsets
    lengths = np.minimum(sizes[text_indices] - segment_offsets, SEGMENT_BYTES)
    histories = sliding_uint64(data)[np.maximum(starts - 8, 0)].byteswap() * (
        segment_offsets > 0
    )
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(starts), MAX_LANES):
        indices = longest_first[batch_start : batch_start + MAX_LANES]
        yield LaneBatch(
            data,
            starts[indices],
            lengths[indices],
            text_indices[indices],
            histories[indices],
        )


def _encode_byte_ngrams(texts: pa.Array) -> np.ndarray:
    """Pack each text byte and end marker, with its longest context, into an integer."""
    data, offsets = to_byte_buffers(texts)
    data = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(data, offsets[1:], END_BYTE)]
    )
    ngrams = (
        sliding_uint64(data)[:-7].view(">u8") & LOW_BYTE_MASKS[max(CONTEXT_BYTES) + 1]
    )
    starts = offsets[:-1] + np.arange(len(texts))
    sizes = np.diff(offsets) + 1
    for position in range(max(CONTEXT_BYTES)):
        ngrams[starts[sizes > position] + position] &= LOW_BYTE_MASKS[position + 1]
    return ngrams


def _iter_cell_indices(ngrams: np.ndarray, first: int = 0) -> Iterator[np.ndarray]:
    """Yield the two cell indices of each n-gram's last byte, per predictor from ``first`` on."""
    last_bytes = (ngrams & LOW_BYTE_MASKS[1]).view(np.int64)
    contexts = ngrams >> 8
    nibbles = NIBBLES.take(last_bytes, axis=0).ravel()
    high_nibble_context = HIGH_NIBBLE_CONTEXT.take(last_bytes)
    for n_bytes, slot_bits in zip(CONTEXT_BYTES[first:], SLOT_BITS[first:]):
        hashes = (contexts & LOW_BYTE_MASKS[n_bytes]) * SCRAMBLE
        cells = np.empty_like(nibbles)
        cells[::2], cells[1::2] = hashes, hashes + high_nibble_context
        cells >>= 64 - slot_bits
        cells <<= 4
        cells += nibbles
        yield cells.view(np.int64)


def _count_cells(texts: DataFrame) -> DataFrame:
    """Materialize all cell counts, packed into pages to avoid the overhead of one row per cell."""

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TABLE_OFFSETS[-1], np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(
                to_byte_buffers(batch["text"])[1], COUNT_BATCH_BYTES
            ):
                _add_counts(counts, batch["text"][batch_slice])
        yield _counts_to_pages(counts)

    with freeing_shuffles(texts.sparkSession):
        return materialize(
            _merge_pages(texts.mapInArrow(count_cells, PAGE_SCHEMA)), "cell-counts"
        )


def _merge_pages(pages: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _counts_to_pages(_sum_pages(batches))

    # Every task scans a full count table, so use at most one partition per core.
    partitioned = pages.repartition("page").coalesce(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    return coalesce_by_input_size(partitioned).mapInArrow(merge_partition, PAGE_SCHEMA)


def _collect_counts(pages: DataFrame) -> np.ndarray:
    return _sum_pages(pages.toArrow().to_batches())


def _counts_to_pages(counts: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(counts > 0)
    pairs = np.column_stack([cells, counts[cells]])
    offsets = run_offsets(cells // PAGE_CELLS)
    packed = from_byte_buffers(pairs.ravel().view(np.uint8), 16 * offsets).cast(
        pa.binary()
    )
    return pa.record_batch({"page": cells[offsets[:-1]] // PAGE_CELLS, "pairs": packed})


def _sum_pages(pages: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(TABLE_OFFSETS[-1], np.int64)
    for batch in pages:
        np.add.at(
            counts, *to_byte_buffers(batch["pairs"])[0].view(np.int64).reshape(-1, 2).T
        )
    return counts


def _tuned_state(texts: DataFrame, model: MixingModel) -> tuple[np.ndarray, np.ndarray]:
    """Run ``model`` on each segment of ``texts`` and return the mean final weights and curve."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def tune_mixer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                to_byte_buffers(batch["text"])[1], CHUNK_BYTES
            ):
                for lanes in iter_lane_batches(batch["text"][batch_slice]):
                    tuned_model = mix_lanes(
                        broadcast_model.value, lanes, with_costs=False
                    )[1]
                    means = np.append(tuned_model.weights, tuned_model.curve)
                    param_indices = np.arange(len(means))
                    n_lanes = np.full(len(means), len(lanes.starts))
                    yield pa.record_batch(
                        {"place": param_indices, "mean": means, "n": n_lanes}
                    )
        release_memory()

    states = texts.mapInArrow(tune_mixer, "place long, mean double, n long")
    means = sorted(
        states.groupBy("place").agg(expr("sum(mean * n) / sum(n)")).collect()
    )
    broadcast_model.destroy()
    if not means:
        return model.weights, model.curve
    weights, curve = np.split(
        np.float32([mean for _, mean in means]), [model.weights.size]
    )
    return weights.reshape(model.weights.shape), curve.reshape(model.curve.shape)


def _add_counts(counts: np.ndarray, texts: pa.Array) -> None:
    ngrams = _encode_byte_ngrams(texts)
    ngrams += MIN_KEY
    ngrams.view(float).sort()
    offsets = run_offsets(ngrams)
    for batch_start in range(0, len(offsets) - 1, NGRAM_BATCH_SIZE):
        batch_offsets = offsets[batch_start : batch_start + NGRAM_BATCH_SIZE + 1]
        increments = np.repeat(np.diff(batch_offsets), 2)
        for table_offset, cells in zip(
            TABLE_OFFSETS, _iter_cell_indices(ngrams.take(batch_offsets[:-1]))
        ):
            np.add.at(counts[table_offset:], cells, increments)


def _counts_to_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert nibble counts to quantized log-odds in favour of each of the nibble's bits."""
    odds = np.zeros((len(counts) // 16, 16, 4), np.int8)
    used_slots = np.flatnonzero(counts.reshape(-1, 16).any(axis=1))
    counts = counts.reshape(-1, 16)[used_slots].astype(np.float32)
    for bit in range(4):
        log_counts = np.log2(
            counts.reshape(-1, 2**bit, 2, 8 >> bit).sum(axis=3) + COUNT_PRIOR
        )
        quantized = np.clip(
            np.rint((log_counts - log_counts[..., ::-1]) / ODDS_STEP), -127, 127
        )
        odds[used_slots, :, bit] = np.repeat(
            quantized.reshape(-1, 2 << bit), 8 >> bit, axis=1
        )
    return odds.view(np.uint32).ravel()


def mix_lanes(
    model: MixingModel, lanes: LaneBatch, with_costs: bool = True
) -> tuple[np.ndarray, MixingModel]:
    """Return each lane's cost in bits, and a model holding the mean final state of the lanes.

    All log-odds are in favour of the observed bit, so every error has the same sign. Each of a
    byte's eight bits has its own weights, so they can be processed in one vectorized step.
    If ``with_costs`` is false, only the state is computed and all costs are 0.
    """
    n_lanes = len(lanes.starts)
    weights = np.repeat(np.float32(model.weights[:, None] * ODDS_STEP), n_lanes, axis=1)
    weight_sets = weights.view("V32").reshape(N_PREDICTORS, -1)
    set_offsets = N_GATES * np.arange(n_lanes)
    curves = np.tile(np.float32(model.curve * LEVELS_PER_BIT), n_lanes)
    costs = np.zeros(8 * n_lanes, np.float32)
    for ngrams in lanes.steps():
        n_active = len(ngrams)
        odds = model.odds_of(ngrams)
        # Gate on whether the previous byte looks like part of a word, and on whether the longest
        # context has nonzero log-odds for the first bit.
        in_word = ngrams.astype(np.uint16) >= ord("A") << 8
        set_indices = set_offsets[:n_active] + (
            np.uint8(2) * in_word + odds[-1, ::8].astype(bool)
        )
        inputs = odds.astype(np.float32)
        gated_weights = weight_sets.take(set_indices, axis=1).view(np.float32)
        mixed = np.einsum("pb,pb->b", gated_weights, inputs)

        slope, extra_slope = curves[:, : 8 * n_active]
        clipped = mixed.clip(-KNEE_CONFIDENCE, KNEE_CONFIDENCE)
        levels = slope * mixed
        levels += extra_slope * clipped
        levels += len(LEVELS) / 2
        levels = levels.astype(np.intp)
        if with_costs:
            costs[: 8 * n_active] += COST_TABLE.take(levels, mode="clip")

        errors = ERROR_TABLE.take(levels, mode="clip")
        inputs *= MIXER_LEARNING_RATE * ODDS_STEP**2 * errors
        gated_weights += inputs
        for predictor_sets, updated_sets in zip(weight_sets, gated_weights.view("V32")):
            predictor_sets.put(set_indices, updated_sets)
        errors *= CURVE_LEARNING_RATE * LEVELS_PER_BIT
        slope += np.multiply(errors, mixed, out=mixed)
        extra_slope += np.multiply(errors, clipped, out=clipped)
    # Use double precision so that the overall mean does not depend on how lanes were batched.
    mean_weights = weights.mean(axis=1, dtype=np.float64) / ODDS_STEP
    mean_curve = (
        curves.reshape(2, -1, 8).mean(axis=1, dtype=np.float64) / LEVELS_PER_BIT
    )
    tuned_model = MixingModel(model.odds, mean_weights, mean_curve)
    return costs.reshape(-1, 8).sum(axis=1, dtype=np.float64), tuned_model
