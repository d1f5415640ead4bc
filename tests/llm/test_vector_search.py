"""Test vector approximation file (VA-file) search against brute-force scoring."""

import math
import random
from functools import reduce
from operator import add, mul

import pytest

from ledgergate.llm import vector_search
from ledgergate.llm.queries import read_corpus_table, nearest_embeddings
from ledgergate.llm.vector_search import build_approximations, search
from tests.llm.support import documents
from tests.support import to_multiset, make_df


def brute_force(vectors, queries, k):
    for query_id, query in queries.items():
        scores = {
            vec_id: reduce(add, map(mul, query, vector), 0)
            for vec_id, vector in vectors.items()
        }
        top_k_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        )


@pytest.mark.parametrize("kind, n_cells", [("long", 256), ("long", 4), ("double", 16)])
def test_results_are_exact_at_any_quantization_level(spark, monkeypatch, kind, n_cells):
    monkeypatch.setattr(vector_search, "SHARD_COMPONENTS", 700)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 16)
    monkeypatch.setattr(vector_search, "TILE_SHARDS", 2)
    rng = random.Random(10)
    sample_value = rng.randint if kind == "long" else rng.uniform
    vectors = {
        vec_id: [sample_value(-9, 9) for _ in range(6)] for vec_id in range(-10, 300)
    }
    vectors |= dict.fromkeys(range(0, 300, 3), vectors[0])
    vectors |= {10: [0] * 6, 20: [], 40: [5, 5], 50: [1] * 7}
    edge_cases = [
        (None, [1]),
        (400, None),
        (401, [1, None]),
        (1, vectors[1]),
        (2, [99]),
    ]
    edge_cases += [(402, [math.nan]), (403, [-math.inf])] * (kind == "double")
    vectors_df = documents(
        spark, [*vectors.items(), *edge_cases], f"vec_id long, vector array<{kind}>"
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    result_df = search(build_approximations(vectors_df, n_cells), queries_df, k=5)
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(-10, 300, 10)}
    assert to_multiset(result_df) == to_multiset(brute_force(vectors, query_vectors, 5))


@pytest.mark.parametrize("vectors", [{}, {7: [1]}, {7: [1], 8: [2], 9: [2]}])
def test_handles_fewer_than_k_vectors(spark, vectors):
    vectors_df = make_df(spark, "vec_id long, vector array<long>", vectors.items())
    result_df = search(
        build_approximations(vectors_df), vectors_df.toDF("query_id", "vector"), k=5
    )
    assert to_multiset(result_df) == to_multiset(brute_force(vectors, vectors, 5))


def test_matches_brute_force_on_sample_embeddings(spark, small_dir):
    rows = read_corpus_table(spark, small_dir, "embeddings").collect()
    vectors = {row.vec_id: [math.floor(64 * x) for x in row.embedding] for row in rows}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert to_multiset(nearest_embeddings(spark, small_dir)) == to_multiset(
        brute_force(vectors, queries, 20)
    )
