"""Test the prefix-filtered join against a brute-force sliding-window search."""

import hashlib
import random
from collections import defaultdict

from ledgergate.llm.decontamination import drop_contaminated, find_contamination
from ledgergate.llm.queries import benchmark_overlap, read_corpus_table
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    documents,
    edge_case_rows,
    plain_words,
    random_words,
    shingles,
)
from tests.support import to_multiset, make_df, settings

ITEMS_SCHEMA = "item_id long, text string"


def item_windows(items):
    window_index = defaultdict(set)
    for item_id, text in items:
        for window in shingles(plain_words(text), 10):
            window_index[window].add(item_id)
    return window_index


def test_finds_all_spans_meeting_overlap_threshold(spark):
    rng = random.Random(12)
    items = [
        (item_id, " ".join(rng.choices("abc", k=n)))
        for item_id, n in enumerate([2, 4, 7, 10, 14])
    ]
    items += [(7, "É"), (8, "a a a a a a a a a a a"), (None, "c, c; B")]
    items += [(9, None), (10, "?"), items[1]]
    rows = [
        (doc_id, " ".join(rng.choices("aAbc,é", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    rows += edge_case_rows(100) + [
        (200, items[4][1]),
        (200, items[4][1]),
        (None, items[3][1]),
    ]

    def expected_matches(words):
        for window, item_ids in item_windows(items).items():
            trigrams, n = shingles(list(window), 3), len(window)
            for start in range(len(words) - n + 1):
                containment = len(
                    trigrams & shingles(words[start : start + n], 3)
                ) / len(trigrams)
                if containment >= 0.8:
                    is_exact = tuple(words[start : start + n]) == window
                    yield from (
                        (start, start + n, item_id, containment, is_exact)
                        for item_id in item_ids
                    )

    with settings(spark, NO_BROADCAST_SETTINGS):
        actual = find_contamination(
            documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
        ).collect()
    assert to_multiset(
        (doc_id, n, frozenset(map(tuple, matches))) for doc_id, n, matches in actual
    ) == to_multiset(
        (doc_id, len(plain_words(text)), frozenset(expected_matches(plain_words(text))))
        for doc_id, text in rows
    )


def test_benchmark_overlap_matches_reference_on_sample_data(spark, medium_dir):
    window_index = item_windows(
        read_corpus_table(spark, medium_dir, "benchmark").collect()
    )
    assert {len(window) for window in window_index} == {10}

    def expected_overlap(words):
        starts = [
            i for i in range(len(words)) if tuple(words[i : i + 10]) in window_index
        ]
        item_ids = sorted(
            {
                str(item_id)
                for i in starts
                for item_id in window_index[tuple(words[i : i + 10])]
            }
        )
        matched_positions = {i + offset for i in starts for offset in range(10)}
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        return (
            len(words),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        )

    rows = read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    expected = to_multiset(
        (doc_id, *expected_overlap(plain_words(text))) for doc_id, text in rows
    )
    assert to_multiset(benchmark_overlap(spark, medium_dir)) == expected


def test_drops_long_document_ending_with_benchmark_passage(spark):
    words = random_words(random.Random(13), 50_000)
    docs = documents(
        spark, [(1, " ".join(words)), (2, " ".join(words[:-8])), (3, None)]
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, "-".join(words[-15:]))])
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        docs.filter("doc_id > 1")
    )
    assert to_multiset(drop_contaminated(docs, benchmark.limit(0))) == to_multiset(docs)
