"""Remove lines that are near-duplicates of an earlier line anywhere in the corpus.

Identical normalised lines are deduplicated by digest. Similar lines have similar lengths, so lines
are bucketed into length ranges and compared only within a range and with the next one, in tiles of
bounded size. In each tile, ``edit_join`` finds every pair within the allowed edit distance. Lines
in a heavily populated range are replicated to many tiles, so tiles are shuffled in waves, each of
which frees its shuffle files before the next starts. Texts are normalised only once; all waves read
the materialised lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, struct, xxhash64

from ledgergate.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    iter_batch_slices,
    from_byte_buffers,
)
from ledgergate.llm.edit_join import find_component_roots
from ledgergate.llm.packed_texts import PackedTexts
from ledgergate.llm.tasks import (
    CHUNK_BYTES,
    join_annotations,
    release_memory,
    materialize_and_free_shuffle,
    make_text_udf,
)
from ledgergate.llm.words import LETTERS_AND_DIGITS, normalize_texts
from ledgergate.operators.components import connected_components
from ledgergate.operators.lookup import skew_safe_join

LINE_POSITION_COLUMNS = ("doc_id", "text_hash", "line_no")
# A tile holds two blocks of about this weight. Line weight is character count plus row overhead.
BLOCK_WEIGHT = 40 * 2**20
ROW_WEIGHT = 32
# Page skipping needs pages much smaller than a batch. Stored line text rarely repeats, so
# dictionary encoding would not help.
LINE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.enable.dictionary": False,
}


class _Tiling(NamedTuple):
    """A length range split into blocks, with one tile per pair of blocks."""

    range: int
    n_blocks: int
    first_tile: int
    n_tiles: int
    tile_weight: int


def dedup_lines(docs: DataFrame, **kwargs) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from ``docs``, preserving all columns.

    Documents that lose all their words are dropped. All others are kept, including those with null
    or empty text. The caller must recompute any columns derived from the text.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    cleaned = _remove_duplicate_lines(nested_df, repeated_lines(docs, **kwargs))
    cols = {name: col("others")[name] for name in docs.columns} | {
        "text": col("left.text")
    }
    return cleaned.filter("NOT left.emptied").select(
        *[cols[name].alias(name) for name in cols]
    )


def line_dedup_report(docs: DataFrame, **kwargs) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` without its ``repeated_lines``, and ``n_removed``."""
    cleaned = _remove_duplicate_lines(
        docs.select("doc_id", "text"), repeated_lines(docs, **kwargs)
    )
    return cleaned.select("doc_id", "left.text", "left.n_removed")


def repeated_lines(docs: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``line_no`` for all but the first line of each cluster.

    Lines are split on line feeds and numbered from 0. Normalisation lowercases ASCII letters and
    collapses ASCII punctuation and whitespace to single spaces; lines that become empty are never
    duplicates. Two lines are linked if and only if their edit distance after normalisation is at
    most ``1 - min_similarity`` times the length of the longer line.

    A cluster is a connected component of linked lines, and its first line has the smallest id and
    line number. Rows with a null id are ignored, and rows with the same id and text count as one
    document.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    edit_share = 1 - Fraction(str(min_similarity))
    borders = _compute_length_boundaries(edit_share)

    lines = materialize_and_free_shuffle(
        _extract_lines(docs.filter("doc_id IS NOT NULL"), borders),
        "lines",
        **LINE_PARQUET_OPTIONS,
    )
    tilings, waves = _plan_tiles(lines)
    edge_dfs = [
        materialize_and_free_shuffle(
            _links(_assign_tiles(lines, tilings, wave), borders, edit_share),
            "line-links",
        )
        for wave in waves
    ]
    labels = connected_components(reduce(DataFrame.union, edge_dfs)).toDF(
        "digest", "label"
    )

    near_duplicates = labels.union(labels.select("label", "label").distinct())
    exact_duplicates = lines.groupBy("digest").count().filter("count > 1")
    clusters = exact_duplicates.join(near_duplicates, "digest", "full")
    clusters = clusters.selectExpr("digest", "coalesce(label, digest) AS label")
    clusters = materialize_and_free_shuffle(clusters, "line-groups")
    members = skew_safe_join(
        lines.select("digest", *LINE_POSITION_COLUMNS), clusters, ["digest"], "inner"
    )
    members = materialize_and_free_shuffle(
        members.select("label", struct(*LINE_POSITION_COLUMNS).alias("place")),
        "repeated-lines",
    )
    first_occurrences = members.groupBy("label").agg(F.min("place").alias("kept"))
    return (
        skew_safe_join(members, first_occurrences, ["label"], "inner")
        .filter("place <> kept")
        .select("place.*")
    )


def _compute_length_boundaries(edit_share: Fraction) -> np.ndarray:
    """Return length range upper bounds such that lines only link in the same or adjacent ranges.

    Lines in range 0 are too short to allow any edits.
    """
    borders = [max(-(-1 // edit_share) - 1, 1) if edit_share else 2**31]
    while borders[-1] < 2**31:
        borders.append(borders[-1] // (1 - max(edit_share, Fraction(1, 100))) + 1)
    return np.array([min(border, 2**31) for border in borders])


def _extract_lines(docs: DataFrame, borders: np.ndarray) -> DataFrame:
    """Return the position, ``size``, ``range`` and ``digest`` of each normalised ``line``.

    Within a batch, only the first occurrence of a line stores its text; duplicates store null. Each
    batch is sorted by range so that a wave can skip the Parquet pages of other ranges.
    """

    def build_line_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
        lines, line_nos, offsets = _normalize_lines(chunk["text"])
        sizes = _char_lengths(lines)
        doc_indices = offsets_to_segment_ids(offsets)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "text_hash": chunk["text_hash"].take(doc_indices),
                "line_no": np.int32(line_nos),
                "size": np.int32(sizes),
                "range": np.int32(np.digitize(sizes, borders)),
                "digest": _hash_lines(lines),
                "line": lines.cast(pa.binary()),
            }
        )

    def explode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slices = iter_batch_slices(to_byte_buffers(batch["text"])[1], CHUNK_BYTES)
            rows = pa.concat_batches(
                [build_line_batch(batch[row_slice]) for row_slice in slices]
            )
            is_duplicate = np.ones(len(rows), bool)
            is_duplicate[_first_occurrence_indices(rows["digest"])] = False
            order = np.argsort(rows["range"].to_numpy(), kind="stable")
            line_texts = rows["line"].take(pa.array(order, mask=is_duplicate[order]))
            yield rows.drop_columns("line").take(order).append_column(
                "line", line_texts
            )
        release_memory()

    id_field = docs.select("doc_id").schema.toDDL()
    fields = (
        "text_hash long, line_no int, size int, range int, digest binary, line binary"
    )
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(explode_lines, f"{id_field}, {fields}")


def _plan_tiles(lines: DataFrame) -> tuple[list[_Tiling], list[range]]:
    """Return each length range's tiling, with global tile ids, and the tile ids in each wave.

    A wave's weight is capped at the total weight of the lines, unless that would leave cores idle.
    One row per range is collected to the driver; ranges grow geometrically, so there are few.
    """
    weight = expr(f"sum(bigint(size) + {ROW_WEIGHT})")
    weights = dict(lines.filter("range > 0").groupBy("range").agg(weight).collect())
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    capacity = budget = max(sum(weights.values()), n_cores * 2 * BLOCK_WEIGHT)
    tilings, starts, end = [], [0], 0
    for size_range, range_weight in sorted(weights.items()):
        combined_weight = range_weight + weights.get(size_range + 1, 0)
        n_blocks = max(-(-combined_weight // BLOCK_WEIGHT), 2)
        n_pending = n_blocks * (n_blocks - 1) // 2
        tile_weight = 2 * combined_weight // n_blocks
        tilings.append(_Tiling(size_range, n_blocks, end, n_pending, tile_weight))
        while n_pending:
            if capacity < tile_weight:
                starts.append(end)
                capacity = budget
            n_assigned = min(n_pending, capacity // tile_weight)
            n_pending = n_pending - n_assigned
            end = end + n_assigned
            capacity = capacity - n_assigned * tile_weight
    return tilings, list(map(range, starts, [*starts[1:], end]))


def _assign_tiles(lines: DataFrame, tilings: list[_Tiling], wave: range) -> DataFrame:
    """Replicate each normalised ``line`` to its tiles in its own ``range`` and the one below.

    Only tiles in ``wave`` are produced, with one partition per ``tile``. A block is self-joined
    only in the tile that pairs it with the next block, where its lines have ``side`` 0.
    """
    tilings = [t for t in tilings if wave.start - t.n_tiles < t.first_tile < wave.stop]
    wave_ranges = [t.range + offset for t in tilings for offset in (0, 1)]
    range_filter = col("range").between(
        min(wave_ranges, default=0), max(wave_ranges, default=0)
    )
    columns = np.array(tilings, np.int64).reshape(-1, len(_Tiling._fields)).T
    tilings_df = lines.sparkSession.createDataFrame(
        pa.table(list(columns), _Tiling._fields)
    )
    high = "greatest(block, facing)"
    low = "least(block, facing)"
    side = (
        "tinyint(if(facing = (block + 1) % n_blocks, 0, sign(block - facing))) AS side"
    )
    return (
        lines.filter(range_filter & col("line").isNotNull())
        .selectExpr("explode(array(range, range - 1)) AS range", "digest", "line")
        .join(tilings_df.hint("broadcast"), "range")
        .selectExpr("*", "pmod(xxhash64(digest), n_blocks) AS block")
        .selectExpr(
            "*", "explode(array_remove(sequence(0L, n_blocks - 1), block)) AS facing"
        )
        .selectExpr("*", f"first_tile + {high} * ({high} - 1) DIV 2 + {low} AS tile")
        .filter(f"tile >= {wave.start} AND tile < {wave.stop}")
        .selectExpr(
            "range", f"int(tile - {wave.start}) AS tile", side, "digest", "line"
        )
        .repartitionById(max(len(wave), 1), "tile")
    )


def _links(tiles: DataFrame, borders: np.ndarray, edit_share: Fraction) -> DataFrame:
    """Return digest pairs that form a spanning forest of each tile's clusters.

    Each tile is its own partition, so it streams to Python without being buffered for a sort on
    the executor.
    """

    def link_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from _find_tile_links(batches, borders, edit_share)
        release_memory()

    return tiles.mapInArrow(link_lines, "digest binary, label binary")


def _find_tile_links(
    batches: Iterator[pa.RecordBatch], borders: np.ndarray, edit_share: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the links in one tile, packing lines as they stream in to keep one copy in memory."""
    metadata_batches = []

    def iter_line_arrays() -> Iterator[pa.Array]:
        for batch in batches:
            # Copy these columns so they do not keep the whole batch's buffer alive.
            metadata_batches.append(
                batch.select(["range", "side", "digest"]).take(np.arange(len(batch)))
            )
            yield batch["line"]

    lines = PackedTexts.of(iter_line_arrays())
    if not len(lines):
        return
    tile = pa.concat_batches(metadata_batches)
    metadata_batches.clear()
    row_indices = _first_occurrence_indices(tile["digest"])
    row_indices = row_indices[np.argsort(lines.sizes[row_indices], kind="stable")]
    lines = lines.take(row_indices)
    release_memory()
    n_shorter = (lines.sizes < borders[tile["range"][0].as_py()]).sum()
    roots = find_component_roots(
        lines, edit_share, n_shorter, tile["side"].to_numpy()[row_indices]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    endpoints = [
        tile["digest"].take(row_indices[nodes])
        for nodes in (non_roots, roots[non_roots])
    ]
    yield pa.record_batch(endpoints, ["digest", "label"])


def _first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """Return each distinct value's first index. Relies on dictionary codes in first-seen order."""
    return run_offsets(
        np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    )[:-1]


def _remove_duplicate_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add a ``left`` struct with the remaining ``text``, ``n_removed`` and an ``emptied`` flag."""
    removals = (
        duplicates.groupBy(col("doc_id").alias("noted_id"), "text_hash")
        .agg(collect_set("line_no").alias("line_nos"))
        .groupBy("noted_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(text_hash, line_nos))) AS by_text"
            )
        )
    )
    drop_lines_udf = make_text_udf(
        _cut_lines, "text string, n_removed long, emptied boolean"
    )
    # Pass null for documents with nothing to remove, to avoid sending their text to Python and back.
    affected_text = expr("if(by_text IS NULL, NULL, text)")
    # Mark the UDF nondeterministic so that predicate pushdown does not evaluate it twice.
    cleaned = drop_lines_udf.asNondeterministic()(
        affected_text, expr("by_text[xxhash64(text)]")
    )
    docs = join_annotations(
        docs, materialize_and_free_shuffle(removals, "removed-lines"), "left"
    ).withColumn("left", cleaned)
    return docs.withColumn(
        "left", col("left").withField("text", coalesce("left.text", "text"))
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all lines and each text's offsets into it."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), lines.offsets.to_numpy()


def _locate_lines(
    line_nos: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices of the lines in ``line_nos`` and their count per text."""
    counts = line_nos.value_lengths().fill_null(0).to_numpy()
    return np.repeat(offsets[:-1], counts) + line_nos.flatten().to_numpy(), counts


def _normalize_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the non-empty normalised lines, their line numbers, and per-text offsets."""
    lines, offsets = _split_lines(texts)
    data, byte_offsets = to_byte_buffers(normalize_texts(lines, LETTERS_AND_DIGITS))
    non_empty = np.flatnonzero(np.diff(byte_offsets))
    line_nos = non_empty - offsets[np.searchsorted(offsets, non_empty, "right") - 1]
    lines = from_byte_buffers(data, np.append(byte_offsets[non_empty], len(data)))
    try:
        lines.cast(pa.large_string())
    except pa.ArrowInvalid:
        lines = pa.array(
            [line.decode(errors="replace") for line in lines.to_pylist()], lines.type
        )
    return lines, line_nos, np.searchsorted(non_empty, offsets)


def _char_lengths(lines: pa.Array) -> np.ndarray:
    return pc.utf8_length(lines.view(pa.large_string())).to_numpy()


def _hash_lines(lines: pa.Array) -> pa.Array:
    return pa.array(
        map(xxhash.xxh3_128_digest, lines.to_numpy(zero_copy_only=False)), pa.binary()
    )


def _cut_lines(texts: pa.Array, line_nos: pa.Array) -> dict:
    lines, offsets = _split_lines(texts)
    drop_indices, counts = _locate_lines(line_nos, offsets)
    keep_mask = np.ones(len(lines), bool)
    keep_mask[drop_indices] = False
    cleaned = pa.LargeListArray.from_arrays(
        offsets - lengths_to_offsets(counts),
        lines.filter(keep_mask),
        mask=texts.is_null(),
    )
    cleaned = pc.binary_join(cleaned, pa.scalar("\n", texts.type))
    has_words = pc.match_substring_regex(
        cleaned, r"[[:alnum:]]|[^[:ascii:]]"
    ).fill_null(False)
    return {
        "text": cleaned,
        "n_removed": counts,
        "emptied": pc.and_not(counts > 0, has_words),
    }
