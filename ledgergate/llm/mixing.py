"""Mix sources according to target weights by scheduling fixed-size blocks of words.

Each source's documents are reshuffled every epoch and split into blocks. Schedule slots are
assigned to sources by a golden-ratio sequence, so both the overall mix and every contiguous part of
it stay close to the weights. A source's nth slot holds its nth block. Only ids and sizes are
shuffled, and all ranks use range partitioning, so a large source never ends up in a single group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgergate.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from ledgergate.llm.tasks import materialize_and_free_shuffle, make_text_udf
from ledgergate.llm.words import NON_WHITESPACE, Words
from ledgergate.operators.lookup import skew_safe_join
from ledgergate.operators.ordering import add_row_numbers, running_totals
from ledgergate.operators.repeat import repeat_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingFunction = Callable[[DataFrame], DataFrame]

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


@dataclass(frozen=True)
class Mix:
    """A mixing plan: ``documents`` with ``size``, ``sources`` with ``target``, and ``spans``.

    A span is the word range ``[start, end)`` of one document in one ``epoch``. It begins
    ``offset`` words into the block assigned to ``slot``.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per row."""
        sampled_counts = self.spans.groupBy("row").agg(
            expr("sum(end - start) AS taken")
        )
        return (
            skew_safe_join(self.documents, self.sources.drop("source"), ["source_key"])
            .join(sampled_counts, "row", "left")
            .selectExpr(
                "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
            )
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return spans with their ``text`` from ``docs``; ``slot`` and ``offset`` define the order."""
        fields = ["slot", "offset", "source", "epoch", "start", "end"]
        # Hashes collide across billions of documents, so also join on the id. Wrapping it in a
        # struct makes the comparison null-safe.
        join_keys = ["content", "owner"]
        id_struct = struct("doc_id").alias("owner")
        spans = self.spans.groupBy("content", id_struct)
        spans = spans.agg(collect_list(struct(*fields)).alias("span"))
        unique_docs = docs.select(
            "doc_id", "text", _content_hash(), id_struct
        ).dropDuplicates(join_keys)
        extracted = make_text_udf(_cut_spans, "texts array<string>")(
            "text", "span.start", "span.end"
        )
        return (
            unique_docs.join(spans, join_keys)
            .select("doc_id", "span", extracted["texts"].alias("text"))
            .selectExpr("doc_id", "inline(arrays_zip(span, text))")
            .select("doc_id", "span.*", "text")
        )


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightingFunction:
    """Assign weights by source name. Unlisted and null sources get ``default``."""
    names = lit(list(weights))
    values = lit(list(map(float, weights.values())))
    weight = coalesce(map_from_arrays(names, values)[col("source")], lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightingFunction:
    """Assign ``weights`` round-robin to sources in code point order, with nulls last."""
    weight = get(
        lit(list(map(float, weights))), expr(f"int((place - 1) % {len(weights)})")
    )

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources.orderBy(asc_nulls_last("source")), "place")
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightingFunction,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_share`` times the word count of ``docs``, split by ``source`` weight.

    Words are whitespace-delimited, and a null text has none. Each source is used at most
    ``max_epochs`` times; any shortfall is redistributed to the others. Each source contributes its
    target rounded to a whole word, so only its last block may be partial. A null source counts as
    a separate source, and every row is a document, even if its id is null or duplicated.
    """
    documents = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        _content_hash(),
        expr("coalesce(concat('+', source), '-') AS source_key"),
        "source",
        make_text_udf(_count_words, "size long")("text")["size"].alias("size"),
    )
    documents = materialize_and_free_shuffle(documents, "sizes")
    sources = documents.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_targets(
        weight_fn(materialize_and_free_shuffle(sources, "sources")),
        total_share,
        max_epochs,
    )
    sources = materialize_and_free_shuffle(
        _with_offsets(sources, block_words), "sources"
    )
    spans = _split_into_blocks(documents, sources, block_words, seed).join(
        _assign_slots(sources), "block"
    )
    return Mix(documents, sources, spans.drop("block"))


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / GOLDEN_RATIO`` that visits every slot exactly once.

    The sum of the continued fraction's terms bounds the discrepancy, so the smallest sum is chosen.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(n_slots / GOLDEN_RATIO)
    return min(range(max(1, ideal - 64), ideal + 65), key=discrepancy_bound)


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` word counts, scaling up weights until uncapped sources cover the remainder."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = capacity <= scale * weight
        remaining_words = total_share * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(capacity, scale * weight))
        scale = next_scale


def _with_offsets(sources: DataFrame, block_words: int) -> DataFrame:
    """Add the global start offsets of each source's blocks and shuffled words."""
    sources = sources.selectExpr(
        "*",
        "bigint(round(target)) AS n_words",
        "ceil(n_words / greatest(source_size, 1)) AS n_epochs",
        f"(n_words + {block_words - 1}) DIV {block_words} AS n_blocks",
        "n_blocks AS first_block",
        "n_epochs * source_size AS first_word",
    )
    return running_totals(
        sources, ["source_key"], ["first_block", "first_word"]
    ).withColumns(
        {
            "first_block": expr("first_block - n_blocks"),
            "first_word": expr("first_word - n_epochs * source_size"),
        }
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign a ``block`` to each ``slot``.

    Slot ``i`` maps to position ``i * stride`` modulo the slot count, and goes to the source whose
    cumulative block range contains that position. The mapping is invertible, so each source can
    generate its own slots, which avoids a range join.
    """
    n_slots = sources.agg(F.sum("n_blocks")).first()[0] or 1
    inverse_stride = pow(golden_ratio_stride(n_slots), -1, n_slots)
    block_ranges = sources.select("source_key", "first_block", "n_blocks")
    position = "cast(first_block + copy_no AS decimal(18))"
    slots = repeat_rows(block_ranges, "n_blocks", ["source_key"]).selectExpr(
        "source_key", f"bigint({position} * {inverse_stride}BD % {n_slots}BD) AS slot"
    )
    ranked = add_row_numbers(slots.orderBy("source_key", "slot"), "rank")
    return ranked.selectExpr("slot", "rank - 1 AS block")


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them into spans at ``block`` boundaries."""
    layout = sources.select(
        "source_key", "n_words", "n_epochs", "first_block", "first_word"
    )
    shuffled = (
        skew_safe_join(
            documents.filter("size > 0"),
            layout.filter("n_epochs > 0"),
            ["source_key"],
            "inner",
        )
        .selectExpr(
            "*", "explode(sequence(0, int(n_epochs) - 1)) AS epoch", "size AS upto"
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "content"))
    )
    return (
        running_totals(shuffled, ["source_key", "epoch", "draw", "row"], ["upto"])
        .selectExpr(
            "*", "upto - size - first_word AS low", "least(low + size, n_words) AS high"
        )
        .filter("low < high")
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words})) AS nth",
        )
        .selectExpr(
            "first_block + nth AS block",
            f"greatest(low - nth * {block_words}, 0) AS offset",
            *("row", "doc_id", "content", "source", "epoch"),
            f"greatest(nth * {block_words} - low, 0) AS start",
            f"least((nth + 1) * {block_words}, high) - low AS end",
        )
    )


def _content_hash() -> Column:
    return xxhash64("doc_id", "text").alias("content")


def _count_words(texts: pa.Array) -> dict:
    return {"size": Words(texts, NON_WHITESPACE).counts}


def _cut_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> dict:
    words = Words(texts, NON_WHITESPACE)
    offsets = lengths_to_offsets(starts.value_lengths().to_numpy())
    text_starts = words.offsets[offsets_to_segment_ids(offsets)]
    data = words.original.tobytes()
    byte_starts = words.starts[text_starts + starts.flatten().to_numpy()].tolist()
    byte_ends = words.ends[text_starts + ends.flatten().to_numpy() - 1].tolist()
    spans = pa.array(
        [data[start:end] for start, end in zip(byte_starts, byte_ends)], pa.binary()
    )
    return {"texts": pa.LargeListArray.from_arrays(offsets, spans.view(pa.string()))}
