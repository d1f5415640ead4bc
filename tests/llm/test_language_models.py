"""Test unigram scores against reference counts, and the context-mixing model's probabilities."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgergate.llm import context_mixing, unigrams
from ledgergate.llm.context_mixing import (
    fit_mixing_model,
    iter_lane_batches,
    mix_lanes,
    mixing_score,
)
from ledgergate.llm.queries import read_corpus_table, document_likelihoods
from tests.llm.support import documents, edge_case_rows, random_words, spaced_words


def expected_word_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*spaced_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        score = sum(math.log10((n + 1) / denominator) for n in token_counts)
        yield len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), pytest.approx(score)


@pytest.mark.parametrize("n_training", [0, 40])
def test_unigram_scores_match_reference_for_common_and_rare_words(
    spark, monkeypatch, n_training
):
    monkeypatch.setattr(unigrams, "MAX_COMMON_WORDS", 20)
    rng = random.Random(14)
    rows = edge_case_rows(100) + [
        (doc_id, " ".join(random_words(rng, 50, "aAb"))) for doc_id in range(50)
    ]
    rows += [
        (None, "no id"),
        rows[20],
        (200, " ".join(random_words(rng, 40_000, "ab"))),
    ]
    counts = unigrams.count_tokens(documents(spark, rows[:n_training]))
    actual = unigrams.score_tokens(documents(spark, rows), counts).collect()
    texts = [text for _, text in rows]
    expected = dict(
        zip(
            [doc_id for doc_id, _ in rows],
            expected_word_scores(texts[:n_training], texts),
        )
    )
    assert len(actual) == len(rows) and all(
        row[1:] == expected[row.doc.doc_id] for row in actual
    )


def test_document_likelihoods_match_reference_and_outperform_zlib(spark, small_dir):
    texts = dict(read_corpus_table(spark, small_dir).select("doc_id", "text").collect())
    train_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    expected = dict(zip(texts, expected_word_scores(train_texts, texts.values())))
    actual = document_likelihoods(spark, small_dir).collect()
    assert {row.doc_id: row[2:6] for row in actual} == expected
    held_out = [row for row in actual if row.held_out]
    assert len(held_out) == len(texts) - len(train_texts)
    compressed = zlib.compress(
        "".join(texts[row.doc_id] for row in held_out).encode(), 9
    )
    assert -sum(row.score for row in held_out) / math.log10(2) < 0.85 * 8 * len(
        compressed
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    rows = [
        (doc_id, " ".join(random_words(rng, 100))) for doc_id in range(200)
    ] + edge_case_rows(1000)
    return fit_mixing_model(documents(spark, rows))


def test_next_byte_probabilities_sum_to_one(model):
    def compute_bits(values):
        (lanes,) = iter_lane_batches(pa.array(values, pa.binary()))
        return mix_lanes(model, replace(lanes, lengths=lanes.lengths - 1))[0]

    prefix = "abc déf ghh xyz ab".encode() * 3
    next_byte_bits = compute_bits(
        [prefix + bytes([byte]) for byte in range(256)]
    ) - compute_bits([prefix])
    assert (2**-next_byte_bits).sum() == pytest.approx(1, abs=1e-3)


def test_scores_favor_in_domain_text_adapt_and_ignore_other_rows(spark, model):
    rng = random.Random(16)
    texts = [
        " ".join(random_words(rng, 20_000)),
        " ".join(random_words(rng, 150, "qrstuvwxy")),
    ]
    texts += ["e" * length for length in (20, 120, 900, 1000)]
    docs = documents(spark, [*enumerate(texts), *edge_case_rows(10)])
    scored = (
        docs.coalesce(1)
        .select(mixing_score("text", model).alias("s"))
        .select("s.*")
        .collect()
    )
    in_domain, out_of_domain, *repeats, null, empty = scored[:8]
    assert in_domain.bits_per_byte < 3.3 and out_of_domain.bits_per_byte > 5
    early_cost = repeats[0].score - repeats[1].score
    late_cost = repeats[2].score - repeats[3].score
    assert late_cost < 0.9 * early_cost
    assert null == empty and all(-math.inf < row.score < 0 for row in scored)
    isolated_score = (
        docs.filter(col("doc_id") == 1).select(mixing_score("text", model)).first()[0]
    )
    assert isolated_score == out_of_domain


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_score = mixing_score("text", fit_mixing_model(documents(spark, [])))
    actual = (
        documents(spark, [(1, "abc")])
        .select(untrained_score["bits_per_byte"])
        .first()[0]
    )
    assert actual == pytest.approx(8)


def test_mixer_tuning_uses_all_texts_regardless_of_length(spark, monkeypatch):
    rng = random.Random(17)
    original_tuned_state = context_mixing._tuned_state
    tuning_texts = []

    def spy_tuned_state(fold, model):
        tuning_texts.extend(row.text for row in fold.collect())
        return original_tuned_state(fold, model)

    monkeypatch.setattr(context_mixing, "_tuned_state", spy_tuned_state)
    texts = [" ".join(random_words(rng, 8000))[:17_000] for _ in range(130)]
    tuned_model = fit_mixing_model(documents(spark, list(enumerate(texts))))
    assert sorted(tuning_texts) == sorted(texts)
    assert tuned_model.weights.std() > 0.01


def test_counts_each_text_once_and_tunes_with_out_of_fold_odds(spark, monkeypatch):
    original_count_cells = context_mixing._count_cells
    counted_texts = []
    fold_checks = []

    def spy_count_cells(texts):
        counted_texts.extend(row.text for row in texts.collect())
        return original_count_cells(texts)

    def fake_tuned_state(fold, model):
        out_of_fold_texts = set(texts) - {row.text for row in fold.collect()}
        fold_checks.append(
            np.array_equal(model.odds, compute_log_odds(out_of_fold_texts))
        )
        return model.weights, model.curve

    def compute_log_odds(train_texts):
        counts = np.zeros(context_mixing.TABLE_OFFSETS[-1], np.int64)
        context_mixing._add_counts(counts, pa.array(list(train_texts)))
        return context_mixing._counts_to_log_odds(counts)

    monkeypatch.setattr(context_mixing, "_count_cells", spy_count_cells)
    monkeypatch.setattr(context_mixing, "_tuned_state", fake_tuned_state)
    rng = random.Random(18)
    texts = [" ".join(random_words(rng, 30)) for _ in range(20)]
    fitted_model = fit_mixing_model(documents(spark, list(enumerate(texts))))
    assert sorted(counted_texts) == sorted(texts)
    assert fold_checks == [True] * context_mixing.TUNING_PASSES
    assert np.array_equal(fitted_model.odds, compute_log_odds(texts))


def test_counting_and_scoring_use_the_same_contexts():
    texts = pa.array(
        ["", None, "a", "abcd", " ".join(random_words(random.Random(19), 900)), "é"]
    )
    scored_ngrams = np.concatenate(
        [ngrams for lanes in iter_lane_batches(texts) for ngrams in lanes.steps()]
    )
    scored_ngrams %= 256 ** (max(context_mixing.CONTEXT_BYTES) + 1)
    assert sorted(context_mixing._encode_byte_ngrams(texts)) == sorted(scored_ngrams)
