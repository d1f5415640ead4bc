"""Test near-duplicate components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from ledgergate.llm import clustering
from ledgergate.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    required_tree_count,
)
from ledgergate.llm.queries import read_corpus_table, near_duplicate_components
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    documents,
    edge_case_rows,
    random_words,
    mutate_words,
    shingles,
    brute_force_components,
    spaced_words,
)
from tests.support import to_multiset, settings


def brute_force(rows, shingle_words):
    shingle_sets = [shingles(spaced_words(text), shingle_words) for _, text in rows]
    nodes = [
        (doc_id, i)
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if 100 * len(shingle_sets[a[1]] & shingle_sets[b[1]])
        >= 80 * len(shingle_sets[a[1]] | shingle_sets[b[1]])
    ]
    roots = brute_force_components(nodes, edges)
    root_ids = [
        roots.get((doc_id, i), (doc_id,))[0] for i, (doc_id, _) in enumerate(rows)
    ]
    return to_multiset(
        (row[0], len(shingle_set), root_id, row[0] == root_id)
        for row, shingle_set, root_id in zip(rows, shingle_sets, root_ids)
    )


def test_matches_brute_force_on_edge_cases_chains_and_borderline_pairs(spark):
    rng, texts = random.Random(1), []
    for _ in range(40):
        words = random_words(rng, 101)
        texts += [words, words[:81], words[21:]]
    chain = random_words(rng, 400)
    long_doc = random_words(rng, 30_000)
    texts += [chain[start : start + 100] for start in range(0, 300, 8)] + [
        long_doc,
        mutate_words(rng, long_doc, 300),
    ]
    texts += [["one"], ["ONE"], ["one", "one"], ["one"] * 9, ["é"], ["one", "two"]]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), map(" ".join, texts)))
    rows += (
        edge_case_rows(1000)
        + edge_case_rows(2000)
        + [rows[0], (None, rows[0][1]), (rows[3][0], "other")]
    )
    result_df = find_near_duplicates(documents(spark, rows), shingle_words=2)
    assert to_multiset(result_df) == brute_force(rows, 2)


def test_splitting_large_clusters_preserves_links(spark, monkeypatch):
    for name, value in {"BLOCK_WEIGHT": 24, "LANE_ROWS": 32, "SAMPLE_STEP": 2}.items():
        monkeypatch.setattr(clustering, name, value)
    rng = random.Random(2)
    dense_base = random_words(rng, 150)
    sparse_base = random_words(rng, 120)
    texts = [dense_base] * 100 + [
        mutate_words(rng, dense_base, rng.choice([1] * 9 + [4])) for _ in range(150)
    ]
    texts += [mutate_words(rng, sparse_base, 2) for _ in range(80)]
    rows = list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert to_multiset(find_near_duplicates(documents(spark, rows))) == brute_force(
            rows, 5
        )


def test_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    assert to_multiset(near_duplicate_components(spark, small_dir)) == brute_force(
        rows, 2
    )


def test_keeps_one_document_per_component_with_all_columns(spark):
    docs_df = documents(
        spark, [(3, "a b c"), (2, "A  b c"), (5, None), (6, None), (None, "a b c")]
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("NOT doc_id <=> 3")
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_higher_recall_requires_more_trees(threshold):
    assert (
        required_tree_count(1.0, 0.999)
        == 1
        < required_tree_count(threshold, 0.9)
        < required_tree_count(threshold, 0.999)
    )
