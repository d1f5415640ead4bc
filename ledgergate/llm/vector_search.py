"""Exact top-k inner-product search using a vector-approximation file (VA-file).

Follows Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search
methods in high-dimensional spaces" (1998). Each component is quantized to a one-byte cell code, and
the cell boundaries bound any score. Query blocks scan only those codes. The few candidates that
survive pruning are then scored exactly, highest upper bound first, until the top k are final. The
paper's distance is the negated score, so its lower bound is the score's upper bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegralType

from ledgergate.llm.arrays import (
    from_binary,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    to_binary,
)
from ledgergate.llm.tasks import materialize_and_free_shuffle
from ledgergate.operators.lookup import skew_safe_join

SHARD_COMPONENTS = 2**20
TILE_SHARDS = 32
BLOCK_QUERIES = 512
BOUNDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class ApproximationFile:
    """VA-file index: the exact ``vectors``, plus one row of codes and cell boundaries per shard."""

    vectors: DataFrame
    shards: DataFrame
    n_shards: int


def build_approximations(vectors: DataFrame, n_cells: int = 256) -> ApproximationFile:
    """Index (``vec_id``, ``vector``) rows, using up to ``n_cells`` cells per dimension.

    Each shard is quantized separately, with equal-frequency cells over its distinct values. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep
    the smallest vector. Vectors of different lengths are treated as zero-padded.
    """
    if not 1 <= n_cells <= 256:
        raise ValueError("a cell number must fit in a byte")

    def quantize_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        matrix = _to_padded_matrix(shard["vector"].combine_chunks())
        codes = np.empty(matrix.shape, np.uint8)
        lows, highs = np.zeros((2, matrix.shape[1], n_cells))
        for dimension, column in enumerate(matrix.T):
            distinct_values, ranks = np.unique(column, return_inverse=True)
            cells = np.arange(len(distinct_values)) * n_cells // len(distinct_values)
            offsets = run_offsets(cells)
            lows[dimension, cells[offsets[:-1]]] = distinct_values[offsets[:-1]]
            highs[dimension, cells[offsets[:-1]]] = distinct_values[offsets[1:] - 1]
            codes[:, dimension] = cells[ranks]
        arrays = [
            shard["vec_id"].to_numpy(),
            _count_prior_duplicates(matrix),
            codes,
            lows,
            highs,
        ]
        columns = [
            shard["shard"][:1],
            *[to_binary(array.reshape(1, -1)) for array in arrays],
        ]
        return pa.table(
            columns, names=["shard", "ids", "copy_nos", "codes", "lows", "highs"]
        )

    vectors = materialize_and_free_shuffle(
        _filter_valid_vectors(vectors, "vec_id"), "vectors"
    )
    n_components = vectors.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    n_shards = max(1, math.ceil(n_components / SHARD_COMPONENTS))
    schema = "shard long, ids binary, copy_nos binary, codes binary, lows binary, highs binary"
    shards = vectors.withColumn("shard", pmod(xxhash64("vec_id"), n_shards))
    shards = shards.groupBy("shard").applyInArrow(quantize_shard, schema)
    return ApproximationFile(
        vectors, materialize_and_free_shuffle(shards, "approximations"), n_shards
    )


def search(index: ApproximationFile, queries: DataFrame, k: int) -> DataFrame:
    """Find up to ``k`` vectors with the highest inner product per query (``query_id``, ``vector``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id,
    and the vector with the query's own id is excluded. Queries are validated and deduplicated like
    indexed vectors. Scores are integral if both sides have integral element types.
    """
    queries = materialize_and_free_shuffle(
        _filter_valid_vectors(queries, "query_id"), "queries"
    )
    candidates = _find_candidates(index, queries, k)
    bound_window = Window.partitionBy("query_id").orderBy(desc("upper"), "vec_id")
    pending = materialize_and_free_shuffle(
        candidates.withColumn("turn", row_number().over(bound_window)), "candidates"
    )

    zero = lit(0).cast(
        "long"
        if _has_integral_elements(index.vectors) and _has_integral_elements(queries)
        else "double"
    )
    products = zip_with("query", "vector", lambda x, y: coalesce(x * y, zero))
    score = aggregate(products, zero, lambda acc, x: acc + x)
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k, scan_limit = None, k
    while top_k is None or not pending.isEmpty():
        batch = skew_safe_join(
            pending.filter(col("turn") <= scan_limit),
            index.vectors,
            ["vec_id"],
            "inner",
        )
        batch = batch.join(queries.withColumnRenamed("vector", "query"), "query_id")
        batch = batch.select("query_id", "vec_id", score.alias("score"))
        top_k = batch if top_k is None else batch.union(top_k.drop("rank"))
        top_k = top_k.withColumn("rank", row_number().over(score_window)).filter(
            col("rank") <= k
        )
        top_k = materialize_and_free_shuffle(top_k, "best")
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id", "score", "vec_id AS kth_id"
        )
        pending = (
            pending.filter(col("turn") > scan_limit)
            .join(thresholds, "query_id")
            .filter("upper > score OR (upper = score AND vec_id < kth_id)")
            .drop("score", "kth_id")
        )
        pending = materialize_and_free_shuffle(pending, "candidates")
        scan_limit = 4 * scan_limit
    return top_k.select("query_id", "rank", "vec_id", "score")


def _find_candidates(index: ApproximationFile, queries: DataFrame, k: int) -> DataFrame:
    """Return the query-vector pairs that may be in the top ``k``, with their ``upper`` bound.

    Each task processes one tile at a time: a block of queries against a few dozen shards.
    """
    is_integral = _has_integral_elements(index.vectors) and _has_integral_elements(
        queries
    )

    def scan_tile(block: pa.Table, shards: pa.Table) -> pa.Table:
        batches = [
            candidates
            for row in range(len(shards))
            for candidates in _candidates(block, shards[row : row + 1], k, is_integral)
        ]
        query_ids, vec_ids, lower, upper = map(
            np.concatenate, zip([np.zeros(0, int)] * 4, *batches)
        )
        order = np.lexsort([vec_ids, -lower, query_ids])
        offsets = run_offsets(query_ids[order])
        kth = order[np.minimum(offsets[:-1] + k, offsets[1:]) - 1][
            offsets_to_segment_ids(offsets)
        ]
        ties = (upper[order] == lower[kth]) & (vec_ids[order] <= vec_ids[kth])
        selected = order[(upper[order] > lower[kth]) | ties]
        columns = [
            query_ids[selected],
            vec_ids[selected],
            upper[selected].astype(float),
        ]
        return pa.table(columns, ["query_id", "vec_id", "upper"])

    n_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    tiled_queries = queries.selectExpr(
        "*",
        f"pmod(xxhash64(query_id), {n_blocks}) AS block",
        f"explode(sequence(0L, {(index.n_shards - 1) // TILE_SHARDS})) AS strip",
    )
    tiled_shards = index.shards.selectExpr(
        "*",
        f"explode(sequence(0L, {n_blocks - 1})) AS block",
        f"shard DIV {TILE_SHARDS} AS strip",
    )
    tiles = tiled_queries.groupBy("block", "strip").cogroup(
        tiled_shards.groupBy("block", "strip")
    )
    return tiles.applyInArrow(scan_tile, "query_id long, vec_id long, upper double")


def _candidates(
    block: pa.Table, shard: pa.Table, k: int, is_integral: bool
) -> Iterator[tuple]:
    """Yield one shard's candidates as batches of query ids, vector ids, lower and upper bounds."""

    def decode_column(name: str, dtype: type) -> np.ndarray:
        return from_binary(shard[name].combine_chunks(), dtype)[0]

    # Only the first k duplicates of a vector can be results. Keep one extra for the self-match.
    is_eligible = decode_column("copy_nos", np.int64) <= k
    vec_ids = decode_column("ids", np.int64)[is_eligible]
    codes = decode_column("codes", np.uint8).reshape(len(is_eligible), -1)[is_eligible]
    dimensions = np.arange(codes.shape[1])
    lows, highs = (
        decode_column(name, np.float64).reshape(len(dimensions), -1)[dimensions, codes]
        for name in ("lows", "highs")
    )
    centres = (highs + lows).T / 2
    radii = (highs - lows).T / 2
    # Widen the cells enough to cover floating-point rounding error in the sums.
    radii += (np.abs(centres) + radii) * (len(dimensions) + 4) * 4 * np.finfo(float).eps
    query_ids = block["query_id"].to_numpy()
    queries = _to_padded_matrix(block["vector"].combine_chunks(), len(dimensions))
    batch_size = max(1, BOUNDS_PER_BATCH // len(vec_ids))
    for i in range(0, len(queries), batch_size):
        batch = queries[i : i + batch_size]
        batch_ids = query_ids[i : i + batch_size]
        approx_scores = batch @ centres
        max_error = np.abs(batch) @ radii
        approx_scores[batch_ids[:, None] == vec_ids] = -np.inf
        lower = approx_scores - max_error
        upper = approx_scores + max_error
        if is_integral:
            lower = np.ceil(lower, out=lower)
            upper = np.floor(upper, out=upper)
        rows, columns = _prune_by_bounds(lower, upper, k)
        yield batch_ids[rows], vec_ids[columns], lower[rows, columns], upper[
            rows, columns
        ]


def _prune_by_bounds(
    lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of entries that may be in their row's top ``k``; earlier columns win ties."""
    kth_index = max(lower.shape[1] - k, 0)
    thresholds = np.maximum(
        np.partition(lower, kth_index, axis=1)[:, kth_index], np.finfo(float).min
    )
    rows, columns = np.nonzero(upper >= thresholds[:, None])
    is_guaranteed = lower[rows, columns] >= thresholds[rows]
    n_prior_guaranteed = np.cumsum(is_guaranteed) - is_guaranteed
    n_prior_guaranteed -= n_prior_guaranteed[np.searchsorted(rows, rows)]
    is_candidate = (upper[rows, columns] > thresholds[rows]) | (n_prior_guaranteed < k)
    return rows[is_candidate], columns[is_candidate]


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    element_type = "long" if _has_integral_elements(df) else "double"
    return (
        df.selectExpr(
            f"bigint({id_column}) AS id",
            f"cast(vector AS array<{element_type}>) AS vector",
        )
        .filter(
            "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
        )
        .groupBy(col("id").alias(id_column))
        .agg(F.min("vector").alias("vector"))
    )


def _has_integral_elements(df: DataFrame) -> bool:
    return isinstance(df.schema["vector"].dataType.elementType, IntegralType)


def _to_padded_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), width)))
    matrix[np.repeat(np.arange(len(lengths)), lengths), ranges(0, lengths)] = (
        vectors.flatten()
    )
    return matrix[:, : width or None]


def _count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """For each row, count the identical rows that precede it."""
    group_ids = to_binary(matrix).dictionary_encode().indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    offsets = run_offsets(group_ids[order])
    counts = np.empty(len(matrix), np.int64)
    counts[order] = np.arange(len(matrix)) - offsets[offsets_to_segment_ids(offsets)]
    return counts
