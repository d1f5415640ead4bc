"""Test source mixing against hand-computed targets, rebuilding the schedule from its spans."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from ledgergate.llm import mixing
from ledgergate.llm.mixing import (
    golden_ratio_stride,
    weights_by_name,
    plan_mix,
    round_robin_weights,
)
from ledgergate.llm.queries import source_mix
from tests.llm.support import documents, edge_case_rows, random_words, spaced_words
from tests.support import to_multiset, settings

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_schedule_meets_capped_targets_and_interleaves_evenly(spark):
    rng = random.Random(11)
    doc_lengths = {
        "B": [10] * 20,
        "a": [25] * 39 + [3025],
        "é": [20] * 200,
        None: [30] * 60,
    }
    doc_specs = [
        (source, n) for source, lengths in doc_lengths.items() for n in lengths
    ]
    rows = [
        (doc_id, "\n".join(random_words(rng, n)), source)
        for doc_id, (source, n) in enumerate(doc_specs)
    ]
    rows += [(900, None, "a"), (901, " ", None)]
    docs_df = documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    mix = plan_mix(
        docs_df, round_robin_weights([5, 2, 1]), 1.5, max_epochs=2, block_words=16
    )
    # B and the null source are capped at a combined 4,000 of 15,000 words. The rest is split 2:1.
    targets = {"B": 400, "a": 22_000 / 3, "é": 11_000 / 3, None: 3600}

    texts = {r[0]: r[1] for r in rows}
    sources = {r[0]: r[2] for r in rows}
    sampled_words = Counter()
    for row in mix.taken().collect():
        source = sources.pop(row.doc_id)
        assert (
            row.size == len(spaced_words(texts[row.doc_id]))
            and row.taken <= 2 * row.size
        )
        assert row.source_size == sum(doc_lengths[source])
        assert row.target == pytest.approx(targets[source])
        sampled_words[source] += row.taken
    assert not sources and sampled_words == {
        source: round(target) for source, target in targets.items()
    }

    spans = sorted(
        mix.texts(docs_df).collect(), key=lambda span: (span.slot, span.offset)
    )
    blocks = {
        slot: list(slot_spans)
        for slot, slot_spans in groupby(spans, lambda span: span.slot)
    }
    assert list(blocks) == list(range(len(blocks)))
    cumulative_words = Counter()
    used_positions = defaultdict(set)
    for slot, block in blocks.items():
        (source,), words_in_block = {span.source for span in block}, 0
        for span in block:
            assert span.offset == words_in_block
            assert span.text == "\n".join(
                texts[span.doc_id].split("\n")[span.start : span.end]
            )
            assert used_positions[span.doc_id, span.epoch].isdisjoint(
                range(span.start, span.end)
            )
            used_positions[span.doc_id, span.epoch].update(range(span.start, span.end))
            words_in_block += span.end - span.start
        assert words_in_block == min(
            16, sampled_words[source] - cumulative_words[source]
        )
        cumulative_words[source] += words_in_block
        assert (
            abs(cumulative_words[source] / 16 - (slot + 1) * targets[source] / 15_000)
            < 4
        )
    assert cumulative_words == sampled_words


def test_includes_edge_case_rows_and_excludes_unlisted_sources(spark):
    rows = [
        (*row, "kept")
        for row in [*edge_case_rows(0), (None, "no id"), (50, "a b"), (50, "a b")]
    ]
    docs_df = documents(
        spark, [*rows, (99, "not taken", "other")], DOCS_WITH_SOURCE_SCHEMA
    )
    mix = plan_mix(docs_df, weights_by_name({"kept": 1}))
    word_counts = [(doc_id, len(spaced_words(text))) for doc_id, text, _ in rows]
    assert to_multiset(mix.taken().select("doc_id", "taken")) == to_multiset(
        [*word_counts, (99, 0)]
    )
    assert to_multiset(mix.texts(docs_df).select("doc_id", "text")) == to_multiset(
        row[:2] for row in rows if spaced_words(row[1])
    )


def test_preserves_document_text_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_content_hash", lambda: lit(7).alias("content"))
    rows = [(1, "one two three"), (2, "four"), (None, "five six")]
    docs_df = documents(
        spark, [(*row, "only") for row in rows], DOCS_WITH_SOURCE_SCHEMA
    )
    spans_df = plan_mix(docs_df, weights_by_name({"only": 1})).texts(docs_df)
    assert to_multiset(spans_df.select("doc_id", "text")) == to_multiset(rows)


def test_mix_is_deterministic_across_partition_counts(spark, small_dir):
    expected = to_multiset(source_mix(spark, small_dir))
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert to_multiset(source_mix(spark, small_dir)) == expected


def test_stride_is_coprime_with_slot_count():
    for n_slots in [*range(1, 300), 30030, 510510, 10**12]:
        assert math.gcd(golden_ratio_stride(n_slots), n_slots) == 1
