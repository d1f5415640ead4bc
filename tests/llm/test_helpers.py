"""Test executor-side helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgergate.llm.arrays import SortedHashIndex, distinct, generate_odd_constants
from ledgergate.llm.edit_distance import edit_distance, within_edits
from ledgergate.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModels,
    SmoothingConfig,
    iter_char_ngrams,
)
from ledgergate.llm.words import NON_WHITESPACE, LETTERS_AND_DIGITS, Words
from tests.llm.support import plain_words, spaced_words

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
text_list_strategy = st.lists(
    st.none() | st.text("aaaAbé😀0 ,\n\x00", max_size=40), max_size=6
)
text_strategy = st.text("abcé", max_size=60)


@deterministic_settings
@given(text_list_strategy)
def test_tokenization_matches_regex_reference(texts):
    for char_class, tokenize in (NON_WHITESPACE, spaced_words), (
        LETTERS_AND_DIGITS,
        plain_words,
    ):
        words = Words(pa.array(["sliced off", *texts], pa.string())[1:], char_class)
        expected = [tokenize(text) for text in texts]
        assert words.joined().to_pylist() == [
            " ".join(tokens).encode() for tokens in expected
        ]
        vocabulary, indices = words.vocabulary()
        assert vocabulary.take(indices).to_pylist() == [
            token.encode() for tokens in expected for token in tokens
        ]
        ngrams = [
            tuple(tokens[i : i + 3]) for tokens in expected for i in range(len(tokens))
        ]
        hashes, is_complete = words.shingles(3)
        assert list(is_complete) == [len(ngram) == 3 for ngram in ngrams]
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@deterministic_settings
@given(text_strategy, text_strategy, text_strategy, text_strategy)
def test_edit_distance_matches_dynamic_programming_reference(
    first, second, shared, last
):
    source = first + shared + last
    target = second + shared + first
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(source, target) == row[-1]
    assert within_edits(source, target, row[-1]) and not within_edits(
        source, target, row[-1] - 1
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 120), st.integers(0, 3), st.text("xy", max_size=3))
    )
)
def test_within_edits_bounds_agree_with_exact_distance(edits):
    source = target = "".join(map(chr, range(200, 320)))
    for position, n_removed, inserted in edits:
        target = target[:position] + inserted + target[position + n_removed :]
    distance = edit_distance(source, target)
    for pair in (source, target), (target, source):
        assert within_edits(*pair, distance) and not within_edits(*pair, distance - 1)


def test_sorted_hash_index_finds_only_indexed_hashes():
    hashes = distinct(generate_odd_constants(50_000, seed=1))
    assert list(SortedHashIndex(hashes).find(hashes)) == list(range(len(hashes)))
    assert set(SortedHashIndex(hashes).find(hashes - 1)) == {-1}
    assert set(SortedHashIndex(hashes[:0]).find(hashes)) == {-1}


@pytest.mark.parametrize(
    "smoothing", [SmoothingConfig(3, 0.75), SmoothingConfig(4, 1.9, shared_orders=2)]
)
def test_character_models_follow_the_kneser_ney_recursion(smoothing):
    order = smoothing.order
    discount = smoothing.discount
    words_by_class = [
        "abra cadabra abba bar barb rab abra".split(),
        "crab car carb é bé cab car".split(),
    ]

    def extract_ngrams(words):
        padded_words = [" " * (order - 1) + word + " " for word in words]
        return [
            padded[i : i + order]
            for padded in padded_words
            for i in range(len(padded) - order + 1)
        ]

    def occurrences(class_id, length):
        if length == order:
            return extract_ngrams(words_by_class[class_id])
        return [ngram[1:] for ngram in set(occurrences(class_id, length + 1))]

    def probability(class_id, ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        class_ids = [0, 1] if len(ngram) <= smoothing.shared_orders else [class_id]
        observed = [
            g
            for i in class_ids
            for g in occurrences(i, len(ngram))
            if g[:-1] == ngram[:-1]
        ]
        discounted = {
            g: max(observed.count(g) - discount, 0) / len(observed) for g in observed
        }
        return discounted.get(ngram, 0) + (1 - sum(discounted.values())) * probability(
            class_id, ngram[1:]
        )

    ngrams_by_class = [
        next(iter_char_ngrams(pa.array(words), order))[0] for words in words_by_class
    ]
    counts = np.repeat(
        np.eye(2, dtype=int), [len(ngrams) for ngrams in ngrams_by_class], axis=0
    )
    models = CharacterModels.estimate(
        np.concatenate(ngrams_by_class), counts, smoothing
    )
    words = ["abra", "carbé", "zz", "b", "ab" * 20_000]
    log_probs, lengths = models.word_logs(pa.array([word.upper() for word in words]))
    assert list(lengths) == [len(word) + 1 for word in words]
    for word, actual in zip(words, log_probs):
        unique_ngrams, ngram_counts = np.unique(
            extract_ngrams([word]), return_counts=True
        )
        expected = [
            ngram_counts @ np.log([probability(i, ngram) for ngram in unique_ngrams])
            for i in (0, 1)
        ]
        assert actual == pytest.approx(expected, rel=1e-5)
