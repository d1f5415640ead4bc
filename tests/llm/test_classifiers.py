"""Accuracy tests for language identification and toxicity classification on held-out documents."""

import random

import pytest
from pyspark.sql.functions import col

from ledgergate.llm.language_id import fit_languages, identify_languages
from ledgergate.llm.queries import (
    read_corpus_table,
    document_languages,
    document_toxicity,
)
from ledgergate.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import documents, edge_case_rows, random_words
from tests.support import to_multiset, make_df

DOCS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "жзикл"}


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = document_languages(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir), "doc_id"
    )
    held_out = predictions.filter("held_out").collect()
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 100
    )
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)


def test_language_id_rejects_unknown_languages_and_handles_edge_cases(spark):
    rng = random.Random(8)
    languages = enumerate(list(ALPHABETS) * 60)
    rows = [
        (doc_id, " ".join(random_words(rng, 40, ALPHABETS[lang])), lang)
        for doc_id, lang in languages
    ]
    rows += [(None, "x", "aa"), (900, None, "dd"), (901, "unlabelled", None), rows[0]]
    model = fit_languages(
        documents(spark, rows, DOCS_WITH_LANG_SCHEMA), max_examples=40
    )
    texts = [
        " ".join(random_words(rng, 30_000, alphabet)).upper()
        for alphabet in [*ALPHABETS.values(), "astuvw"]
    ]
    test_rows = [
        *enumerate(texts),
        *edge_case_rows(10),
        (None, "12 😀"),
        (None, "12 😀"),
    ]
    predictions = identify_languages(documents(spark, test_rows), model).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions[:3]] == [
        (lang, False) for lang in ALPHABETS
    ]
    assert predictions[3].lang_pred in ALPHABETS and predictions[3].rejected
    for (_, text), row in zip(test_rows, predictions, strict=True):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_learns_all_languages_with_words_and_warns_about_the_rest(spark):
    # Synthetic languages with disjoint three-character alphabets.
    rng = random.Random(10)
    rows = [(-1, "12 34", "wordless")]
    alphabets = {
        f"l{lang_id:03}": [chr(0x4E00 + 3 * lang_id + i) for i in range(3)]
        for lang_id in range(260)
    }
    for doc_id, lang in enumerate(list(alphabets) * 2):
        rows.append((doc_id, " ".join(random_words(rng, 10, alphabets[lang])), lang))
    with pytest.warns(UserWarning, match="wordless"):
        model = fit_languages(documents(spark, rows, DOCS_WITH_LANG_SCHEMA))
    test_rows = [
        (i, " ".join(random_words(rng, 10, alphabet)))
        for i, alphabet in enumerate(alphabets.values())
    ]
    predictions = identify_languages(documents(spark, test_rows), model).select(
        "doc_id", "lang_pred"
    )
    assert to_multiset(predictions) == to_multiset(enumerate(alphabets))


def test_language_is_undetermined_without_training_examples(spark):
    docs = documents(spark, [(1, "text", None), (2, None, "aa")], DOCS_WITH_LANG_SCHEMA)
    assert fit_languages(docs) is None and fit_languages(docs.limit(0)) is None
    assert to_multiset(identify_languages(docs, None)) == to_multiset(
        (doc_id, "und", 0.0, True) for doc_id in (1, 2)
    )


def test_toxicity_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    predictions = (
        document_toxicity(spark, medium_dir).filter("held_out").join(labels, "doc_id")
    )
    confusion = to_multiset(predictions.select("toxic", "predicted"))
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )


def test_drop_toxic_detects_sparse_toxic_words_and_keeps_edge_cases(spark):
    rng = random.Random(9)

    def make_text(n_words, is_toxic):
        insults = rng.choices(
            ["Zonk", "grumpwit", "snurt"], k=is_toxic * (1 + n_words // 50)
        )
        return " ".join(random_words(rng, n_words) + insults)

    rows = [(i, make_text(80, i % 5 == 0)) for i in range(200)] + edge_case_rows(1000)
    label_rows = [(i, int(i % 5 == 0)) for i in range(200)] * 2 + [
        (None, 1),
        (1000, 1),
        (7, None),
    ]
    labels = make_df(spark, "doc_id long, toxic int", label_rows)
    model = fit_toxicity(documents(spark, rows), labels)
    toxic_rows = [(-n_words, make_text(n_words, True)) for n_words in (20, 300, 40_000)]
    clean_rows = [
        (n_words, make_text(n_words, False)) for n_words in (20, 300, 40_000)
    ] + edge_case_rows(0)
    docs = documents(spark, toxic_rows + clean_rows + [clean_rows[0], (None, None)])
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        docs.filter("NOT coalesce(doc_id < 0, false)")
    )
    assert (
        score_toxicity(docs, model).filter(col("score").between(0, 1)).count()
        == docs.count()
    )

    assert fit_toxicity(documents(spark, rows), labels.filter("toxic = 0")) is None
    assert to_multiset(drop_toxic(docs, None)) == to_multiset(docs)
