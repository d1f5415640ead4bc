"""Cluster near-duplicate texts by verifying the candidates in each hash bucket.

Two texts are linked if they share a bucket, have similar sketches, and pass an exact comparison.
A cluster is a connected component of those links. Candidate pairs are never materialized: texts
are compared in groups of bounded size, and each group emits only a spanning forest.

1. Compare sketches within each bucket. A text's partner is its candidate match with the smallest id.
2. Compare texts that share a partner in blocks, replicating the partner to each block. This
   resolves a cluster of near duplicates in linear time, regardless of its size.
3. Exhaustively search buckets that still contain multiple clusters, comparing only across clusters.
   To avoid reading a text once for every bucket it is a candidate in, first pool the unresolved
   texts of buckets that have the same smallest member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    pmod,
    xxhash64,
)

from ledgergate.llm.arrays import from_binary, offsets_to_segment_ids
from ledgergate.llm.tasks import map_groups, materialize_and_free_shuffle
from ledgergate.operators.components import connected_components
from ledgergate.operators.lookup import skew_safe_join
from ledgergate.operators.partitioning import coalesce_by_input_size

# Target total weight of a block of texts. Longer texts weigh more so that blocks fit in memory.
BLOCK_WEIGHT = 256
WEIGHT_SQL = "least(1 + size DIV 4096, 128)"
# Sample one in SAMPLE_STEP texts to detect skewed buckets, which are salted into sub-buckets (lanes)
# of about LANE_ROWS rows. Sketch-only blocks use the same size.
SAMPLE_STEP = 64
LANE_ROWS = 1024
LINK_BATCHES = 100

Comparator = Callable[[int, np.ndarray], Sequence[bool]]


@dataclass(frozen=True)
class SimilarityCriteria:
    """Criteria for linking two texts.

    Two texts are a candidate pair if the smaller size is at least ``min_size_ratio`` of the larger
    and the Hamming distance between their sketches is at most ``max_bits``. ``comparison`` takes a
    batch with ``text`` and ``sketch`` columns and returns a function that runs the exact comparison
    of one text against others, by row index.
    """

    min_size_ratio: float
    max_bits: int
    comparison: Callable[[pa.RecordBatch], Comparator]

    def sizes_fit(self, smaller: np.ndarray, larger: np.ndarray) -> np.ndarray:
        """Return whether sizes meet ``min_size_ratio``, with a tolerance for rounding error."""
        return smaller + 1e-6 >= self.min_size_ratio * larger

    def sketches_fit(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return whether sketches (rows of 64-bit integers) differ in at most ``max_bits`` bits."""
        return (
            np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int16) <= self.max_bits
        )


def cluster_similar_texts(
    members: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    criteria: SimilarityCriteria,
    refinements: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Return ``id`` and ``label`` (the cluster's minimum id) for texts clustered with a smaller id.

    ``members`` has one row (``bucket``, ``id``, ``size``, ``sketch``) per text and bucket.
    ``fetch_texts`` adds ``text`` to rows with an ``id``. ``refinements`` are applied in order to
    split buckets that are still oversized into smaller buckets.
    """
    candidates = materialize_and_free_shuffle(_with_partners(members, criteria), "near")
    texts = candidates.groupBy("id", "size", "sketch").agg(
        array_distinct(array(F.min("partner"), F.max("partner"))).alias("partners")
    )
    texts = materialize_and_free_shuffle(fetch_texts(texts), "near-texts")
    labels = _label_components(_links(_build_partner_groups(texts), texts, criteria))

    tiles = []
    for refine in [*refinements, None]:
        candidates = skew_safe_join(candidates.select(*members.columns), labels, ["id"])
        candidates = candidates.withColumn("label", coalesce("label", "id"))
        multi_label_buckets = materialize_and_free_shuffle(
            _find_multi_label_buckets(candidates, LANE_ROWS), "mixed-buckets"
        )
        candidates = skew_safe_join(
            candidates, multi_label_buckets, ["bucket"], "inner"
        )
        if refine is None or multi_label_buckets.filter("n_other > 1").isEmpty():
            tiles.append(_build_tiles(candidates))
            break
        tiles.append(_build_tiles(candidates.filter("n_other = 1")))
        candidates = materialize_and_free_shuffle(
            refine(candidates.filter("n_other > 1").select(*members.columns)), "near"
        )

    unresolved = materialize_and_free_shuffle(
        _find_unresolved_members(reduce(DataFrame.union, tiles), criteria), "unsettled"
    )
    if unresolved.isEmpty():
        return labels
    unresolved = skew_safe_join(
        unresolved,
        _find_multi_label_buckets(unresolved, BLOCK_WEIGHT),
        ["bucket"],
        "inner",
    )
    groups = _build_tiles(unresolved).selectExpr("tile AS group", "id", "label")
    return _label_components(labels.union(_links(groups, texts, criteria)))


def _label_components(links: DataFrame) -> DataFrame:
    """Label the connected components of the link graph.

    Each task first reduces its own links to star graphs, so fewer global iterations are needed.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, LINK_BATCHES):
            ids, endpoints = np.unique(
                np.array(pa.concat_batches(chunk).columns), return_inverse=True
            )
            roots = np.arange(len(ids))
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            yield pa.record_batch({"id": ids, "label": ids[roots]})

    star_links = coalesce_by_input_size(
        materialize_and_free_shuffle(links, "links")
    ).mapInArrow(reduce_to_stars, "id long, label long")
    return connected_components(star_links).toDF("id", "label")


def _iter_candidate_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, criteria: SimilarityCriteria
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate index pairs ``(i, i + step)`` in size-sorted groups, one step at a time."""
    sizes = batch["size"].to_numpy()
    sketches = from_binary(batch["sketch"], np.uint64)
    group_ends = offsets[1:][offsets_to_segment_ids(offsets)]
    left = np.arange(len(batch))
    for step in count(1):
        left = left[left + step < group_ends[left]]
        left = left[criteria.sizes_fit(sizes[left], sizes[left + step])]
        if not len(left):
            return
        is_candidate = criteria.sketches_fit(
            sketches.take(left, 0), sketches.take(left + step, 0)
        )
        yield left[is_candidate], left[is_candidate] + step


def _with_partners(members: DataFrame, criteria: SimilarityCriteria) -> DataFrame:
    """Return the members that may have a link in their bucket, with a ``partner`` column.

    ``partner`` is the smallest candidate id below the member's own, or null. Members of a skewed
    bucket are only compared within their salted sub-bucket, so they are always kept.
    """

    def find_partners(batch: pa.RecordBatch, offsets: np.ndarray) -> dict:
        ids = batch["id"].to_numpy()
        partners = ids.copy()
        keep_mask = batch["n_lanes"].to_numpy() > 1
        for left, right in _iter_candidate_pairs(batch, offsets, criteria):
            for src, dst in (left, right), (right, left):
                partners[src] = np.minimum(partners[src], ids[dst])
                keep_mask[src] = True
        batch = batch.append_column("partner", pa.array(partners, mask=partners == ids))
        return dict(zip(batch.column_names, batch.filter(keep_mask).columns))

    skewed_buckets = (
        members.filter(f"pmod(xxhash64(id), {SAMPLE_STEP}) = 0")
        .groupBy("bucket")
        .agg(expr(f"int(ceil(count(*) * {SAMPLE_STEP} / {LANE_ROWS})) AS n_lanes"))
        .filter("n_lanes > 1")
    )
    members_with_salt_count = skew_safe_join(
        members, materialize_and_free_shuffle(skewed_buckets, "crowded"), ["bucket"]
    ).fillna(1, "n_lanes")
    salted_key = xxhash64("bucket", pmod(xxhash64("bucket", "id"), "n_lanes"))
    schema = "bucket long, id long, size long, sketch binary, partner long"
    return map_groups(
        members_with_salt_count, salted_key, find_partners, schema, order="size"
    )


def _build_partner_groups(texts: DataFrame) -> DataFrame:
    """Split texts that share a partner into blocks, replicating the partner to each block.

    A text with two partners is grouped with both, which connects the sub-buckets of a skewed bucket.
    """
    partner_pairs = texts.selectExpr(
        "explode(partners) AS partner", "id", "size"
    ).dropna()
    block_counts = partner_pairs.groupBy("partner").agg(
        expr(f"ceil(sum({WEIGHT_SQL}) / {BLOCK_WEIGHT}) AS n_blocks")
    )
    block_counts = materialize_and_free_shuffle(block_counts, "partners")
    block_members = skew_safe_join(
        partner_pairs, block_counts, ["partner"], "inner"
    ).selectExpr("partner", "pmod(xxhash64(partner, id), n_blocks) AS block", "id")
    replicated_partners = block_counts.selectExpr(
        "partner", "explode(sequence(0, n_blocks - 1))", "partner AS id"
    )
    return block_members.union(replicated_partners).selectExpr(
        "xxhash64(partner, block) AS group", "id", "id AS label"
    )


def _links(
    groups: DataFrame, texts: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return label pairs that form a spanning forest of the verified matches in each ``group``."""

    def link_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> dict:
        labels = batch["label"].to_numpy()
        sizes = batch["size"].to_numpy()
        sketches = from_binary(batch["sketch"], np.uint64)
        roots = labels.copy()
        for start, end in pairwise(offsets.tolist()):
            is_similar = criteria.comparison(batch[start:end])
            unvisited, stack = np.arange(start, end), []
            while len(unvisited) > (0 if stack else 1):
                if not stack:
                    stack, unvisited = [unvisited[0]], unvisited[1:]
                current = stack.pop()
                is_linked = labels[unvisited] == labels[current]
                is_candidate = ~is_linked & criteria.sketches_fit(
                    sketches[unvisited], sketches[current]
                )
                is_candidate &= criteria.sizes_fit(sizes[unvisited], sizes[current])
                is_candidate &= criteria.sizes_fit(sizes[current], sizes[unvisited])
                if is_candidate.any():
                    is_linked[is_candidate] = is_similar(
                        current - start, unvisited[is_candidate] - start
                    )
                roots[unvisited[is_linked]] = roots[current]
                stack.extend(unvisited[is_linked])
                unvisited = unvisited[~is_linked]
        return {"id": labels[roots != labels], "label": roots[roots != labels]}

    group_texts = skew_safe_join(groups, texts.drop("partners"), ["id"], "inner")
    return map_groups(
        group_texts, col("group"), link_groups, "id long, label long", order="label"
    )


def _find_multi_label_buckets(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Find buckets with multiple labels.

    ``main`` is the label with the largest weight. ``n_main`` and ``n_other`` are the numbers of
    blocks needed for that label and for the remaining labels.
    """
    return (
        labelled.groupBy("bucket", "label")
        .agg(expr(f"sum({WEIGHT_SQL}) AS weight"), F.min("id").alias("smallest"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(weight, label)) AS main"),
            F.sum("weight").alias("total"),
            F.min("smallest").alias("smallest"),
        )
        .filter("total > main.weight")
        .selectExpr(
            "bucket",
            "smallest",
            "main.label AS main",
            f"ceil(main.weight / {block_weight}) AS n_main",
            f"ceil((total - main.weight) / {block_weight}) AS n_other",
        )
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, unless both belong to the main label.

    Main-label blocks have negative ids. A small bucket produces a single tile.
    """
    hash_sql = "xxhash64(id)"
    block_sql = (
        f"if(label = main, -1 - pmod({hash_sql}, n_main), pmod({hash_sql}, n_other))"
    )
    paired_blocks_sql = "sequence(if(block < 0, 0, -n_main), n_other - 1)"
    return (
        members.selectExpr("*", f"{block_sql} AS block")
        .selectExpr("*", f"explode(array_remove({paired_blocks_sql}, block)) AS facing")
        .withColumn(
            "tile", expr("xxhash64(bucket, least(block, facing), block + facing)")
        )
        .drop("bucket", "main", "n_main", "n_other", "block", "facing")
    )


def _find_unresolved_members(
    tiles: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Find members with a candidate in another cluster, rebucketed by their bucket's minimum id."""

    def find_unresolved(batch: pa.RecordBatch, offsets: np.ndarray) -> dict:
        labels = batch["label"].to_numpy()
        keep_mask = np.zeros(len(batch), bool)
        for left, right in _iter_candidate_pairs(batch, offsets, criteria):
            labels_differ = labels[left] != labels[right]
            keep_mask[left[labels_differ]] = keep_mask[right[labels_differ]] = True
        return dict(zip(batch.column_names, batch.filter(keep_mask).columns))

    schema = "smallest long, id long, label long, size long"
    unresolved = map_groups(tiles, col("tile"), find_unresolved, schema, order="size")
    return unresolved.distinct().withColumnRenamed("smallest", "bucket")
