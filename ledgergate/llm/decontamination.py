"""Benchmark contamination detection using a prefix-filtered set similarity join.

Benchmark items are split into sliding word windows, each represented by its set of shingles. A
document span that contains enough of that set must contain one of the window's few rarest shingles,
known as its prefix (Chaudhuri, Ganti and Kaushik, 2006). Only prefixes are therefore joined. Length
and positional filters prune the candidates, which are then verified against the actual words.

The corpus is scanned once. A bounded-size Bloom filter drops shingles that occur in no item before
they are shuffled; a larger benchmark only raises its false positive rate.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    asc_nulls_first,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    translate,
)

from ledgergate.llm.arrays import to_struct_lists
from ledgergate.llm.tasks import (
    join_annotations,
    materialize_and_free_shuffle,
    make_text_udf,
)
from ledgergate.llm.words import LETTERS_AND_DIGITS, Words
from ledgergate.operators.lookup import skew_safe_join

# The Bloom filter has at most 2**21 64-bit blocks. Each shingle sets bits in a single block.
MAX_FILTER_BITS = 21
PROBE_SHIFTS = (0, 6, 12)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 0.8,
    shingle_words: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the benchmark ``matches`` for each row of ``docs``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of letters and digits,
    with A to Z lowercased. A window is ``window_words`` consecutive words of an item, or the whole
    item if it is shorter. A match is a document span of the same length, from ``start`` to ``end``
    (exclusive), that contains at least the fraction ``containment`` of the window's shingles. Each
    match reports the ``item_id``, its actual ``containment`` and whether it is ``verbatim``.

    Null texts have no words or windows. Rows are evaluated independently, even if they share an id.
    Duplicate items count once, and an item without an id matches with a null ``item_id``.
    """
    windows = materialize_and_free_shuffle(
        _windows(benchmark, window_words), "item-windows"
    )
    phrases = materialize_and_free_shuffle(
        _build_phrases(windows, shingle_words, containment), "phrases"
    )
    scanned = materialize_and_free_shuffle(
        _scan_shingle_hits(docs, phrases), "shingle-hits"
    )
    hits = scanned.select("row", "n_words", inline("hits"))
    candidates = (
        skew_safe_join(
            hits.filter("context IS NOT NULL"),
            _build_prefix_index(phrases, hits),
            ["shingle"],
            "inner",
        )
        .filter("n_words >= length")
        .filter("n_nearby >= needed")
    )
    verified = materialize_and_free_shuffle(_verify_candidates(candidates), "matches")
    match = struct("start", "end", "item_id", "containment", "verbatim")
    matches = skew_safe_join(verified, windows, ["phrase"], "inner").groupBy("row")
    matches = matches.agg(sort_array(collect_set(match)).alias("matches"))
    return scanned.join(matches, "row", "left").selectExpr(
        "doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop rows whose id has a benchmark match, keeping all columns. Null ids compare equal."""
    contaminated = find_contamination(docs, benchmark, **kwargs).filter(
        "size(matches) > 0"
    )
    return join_annotations(
        docs,
        materialize_and_free_shuffle(
            contaminated.selectExpr("doc_id AS noted_id"), "leaks"
        ),
        "left_anti",
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct window, as a space-separated ``phrase``."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowered, lit(LETTERS_AND_DIGITS), 0)
    starts = f"sequence(1, greatest(size(words) - {window_words - 1}, 1))"
    phrases = (
        f"transform({starts}, at -> array_join(slice(words, at, {window_words}), ' '))"
    )
    return (
        benchmark.select("item_id", words.alias("words"))
        .selectExpr("item_id", f"explode({phrases}) AS phrase")
        .filter("phrase <> ''")
        .distinct()
    )


def _build_phrases(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return distinct phrases with their ``width``-word shingles, as ``grams`` and ``hashes``."""

    def hash_shingles(phrases: pa.Array) -> dict:
        words = Words(phrases, LETTERS_AND_DIGITS)
        hashes, is_complete = words.shingles(shingle_words)
        is_complete[words.offsets[:-1]] = True
        offsets = np.searchsorted(np.flatnonzero(is_complete), words.offsets)
        return {
            "hashes": pa.LargeListArray.from_arrays(
                offsets, hashes[is_complete].view(np.int64)
            )
        }

    hashes = make_text_udf(hash_shingles, "hashes array<long>")("phrase")["hashes"]
    return (
        windows.select("phrase")
        .distinct()
        .select("phrase", split("phrase", " ").alias("words"), hashes.alias("hashes"))
        .selectExpr(
            "*", "size(words) AS length", f"least(length, {shingle_words}) AS width"
        )
        .withColumn("grams", array_distinct(_word_ngrams("words")))
        .withColumn(
            "needed", expr(f"int(greatest(ceil(size(grams) * {containment}BD), 1))")
        )
        .drop("words")
    )


def _word_ngrams(words_col: str) -> Column:
    starts = f"sequence(1, size({words_col}) - width + 1)"
    return expr(
        f"transform({starts}, at -> array_join(slice({words_col}, at, width), ' '))"
    )


def _build_bloom_filter(phrases: DataFrame, index_bits: int) -> np.ndarray:
    probes = " | ".join(
        f"shiftleft(1L, int(shiftright(h, {shift}) & 63))" for shift in PROBE_SHIFTS
    )
    nonzero_blocks = (
        phrases.selectExpr("explode(hashes) AS h")
        .groupBy(shiftrightunsigned("h", 64 - index_bits).alias("at"))
        .agg(expr(f"bit_or({probes}) AS word"))
        .toArrow()
    )
    blocks = np.zeros(2**index_bits, np.int64)
    blocks[nonzero_blocks["at"].to_numpy()] = nonzero_blocks["word"].to_numpy()
    return blocks.view(np.uint64)


def _scan_shingle_hits(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each row's ``n_words`` and its ``hits``, the shingles that pass the Bloom filter.

    Each hit counts the hits within window range of it. If that count meets the lowest match
    threshold, the hit includes the words in that range as ``context``, starting at word ``origin``.
    """
    width_stats = phrases.groupBy("width").agg(
        F.max("length").alias("longest"),
        F.min("needed").alias("needed"),
        count("*").alias("n"),
    )
    width_stats = [tuple(stats) for stats in width_stats.collect()] or [(1, 1, 1, 1)]
    index_bits = min(
        math.ceil(math.log2(sum(n for *_, n in width_stats))) + 4, MAX_FILTER_BITS
    )
    bloom_filter = _build_bloom_filter(phrases, index_bits)

    def find_hits_for_width(
        words: Words, width: int, max_length: int, min_hits: int
    ) -> tuple:
        hashes, is_hit = words.shingles(width)
        blocks = bloom_filter[(hashes >> (64 - index_bits)).view(np.int64)]
        for shift in PROBE_SHIFTS:
            is_hit &= (blocks >> (hashes >> shift & 63) & 1) == 1
        hit_indices = np.flatnonzero(is_hit)
        text_indices = np.searchsorted(words.offsets, hit_indices, "right") - 1
        text_starts = words.offsets[text_indices]
        low = np.maximum(hit_indices + width - max_length, text_starts)
        high = np.minimum(hit_indices + max_length, words.offsets[text_indices + 1])
        n_nearby = np.searchsorted(
            hit_indices, high - width, "right"
        ) - np.searchsorted(hit_indices, low)
        contexts = np.full(len(hit_indices), None)
        for hit in np.flatnonzero(n_nearby >= min_hits):
            contexts[hit] = b" ".join(words.between(low[hit], high[hit]))
        return (
            text_indices,
            hashes[hit_indices].view(np.int64),
            hit_indices - text_starts,
            n_nearby,
            low - text_starts,
            contexts,
        )

    def find_hits(texts: pa.Array) -> dict:
        words = Words(texts, LETTERS_AND_DIGITS)
        hits_by_width = [
            find_hits_for_width(words, *stats[:3]) for stats in width_stats
        ]
        text_indices, *columns = map(np.concatenate, zip(*hits_by_width))
        order = np.argsort(text_indices, kind="stable")
        shingle, position, n_nearby, origin, context = (
            column[order] for column in columns
        )
        hits = to_struct_lists(
            np.searchsorted(text_indices[order], np.arange(len(texts) + 1)),
            shingle=shingle,
            position=position,
            n_nearby=n_nearby,
            origin=origin,
            context=pa.array(context, pa.binary()),
        )
        return {"n_words": words.counts, "hits": hits}

    hit_schema = (
        "struct<shingle long, position int, n_nearby int, origin int, context binary>"
    )
    scan_result = make_text_udf(find_hits, f"n_words long, hits array<{hit_schema}>")(
        "text"
    )
    return docs.select("doc_id", scan_result.alias("found")).select(
        monotonically_increasing_id().alias("row"), "doc_id", "found.*"
    )


def _build_prefix_index(phrases: DataFrame, hits: DataFrame) -> DataFrame:
    """Index each phrase by its shingles with the lowest corpus frequency.

    A match can omit at most ``size(grams) - needed`` shingles, so it must overlap a prefix that is
    one shingle longer.
    """
    counts = hits.groupBy("shingle").agg(count("*").alias("n"))
    shingles = phrases.withColumn("shingle", explode(array_distinct("hashes"))).drop(
        "hashes"
    )
    frequency_window = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("n"), "shingle"
    )
    prefixes = (
        skew_safe_join(shingles, counts, ["shingle"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter("rank <= size(grams) - needed + 1 AND n > 0")
    )
    return materialize_and_free_shuffle(prefixes.drop("n", "rank"), "prefixes")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Check every phrase-length span that contains the hit, comparing words rather than hashes."""
    starts = "sequence(greatest(position + width - length, 0), least(position, n_words - length))"
    return (
        candidates.withColumn("words", split(col("context").cast("string"), " "))
        .withColumn("seen", _word_ngrams("words"))
        .selectExpr("*", f"explode({starts}) AS start")
        .withColumn("at", expr("int(start - origin + 1)"))
        .withColumn("stretch", expr("slice(seen, at, length - width + 1)"))
        .withColumn("shared", size(array_intersect("grams", "stretch")))
        .filter("shared >= needed")
        .selectExpr(
            "row",
            "phrase",
            "start",
            "start + length AS end",
            "shared / size(grams) AS containment",
            "array_join(slice(words, at, length), ' ') = phrase AS verbatim",
        )
    )
