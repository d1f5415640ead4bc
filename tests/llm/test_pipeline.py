"""Test that each pipeline stage takes effect and preserves clean and edge-case documents."""

import random

import pytest

import corpus_pipeline
from ledgergate.llm.queries import read_corpus_table
from ledgergate.llm.tasks import materialize_and_free_shuffle
from tests.llm.support import documents, edge_case_rows, random_words, spaced_words
from tests.support import to_multiset, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_DOC_IDS = set(range(0, 100, 5))
EXACT_COPY, REWRAPPED_COPY, LEAK = 200, 201, 202


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(17)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: " ".join(
            random_words(rng, 80) + ["zonk", "snurt"] * (doc_id in TOXIC_DOC_IDS)
        )
        for doc_id in range(100)
    }
    benchmark_text = " ".join(random_words(rng, 20))
    texts[EXACT_COPY], texts[REWRAPPED_COPY] = texts[1], texts[2].replace(" a", "\na")
    texts[LEAK] = f"{' '.join(random_words(rng, 50))} {benchmark_text}"
    for doc_id in (3, 4):
        texts[doc_id] += "\nFollow us for more"
    rows = [*texts.items(), *edge_case_rows(1000), (None, "no id"), (6, texts[6])]
    sources = ["big", "big", "small", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 4], text and len(text) or 0)
        for doc_id, text in rows
    ]
    tables = {
        "documents": documents(spark, rows, DOCUMENTS_SCHEMA),
        "labels": make_df(
            spark,
            "doc_id long, toxic int",
            [(n, int(n in TOXIC_DOC_IDS)) for n in range(80)],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [TOXIC_DOC_IDS, {EXACT_COPY}, {REWRAPPED_COPY}, {LEAK}]
    ):
        filtered_df = materialize_and_free_shuffle(
            stage(spark, docs_df, corpus_dir), name
        )
        assert filtered_df.dtypes == docs_df.dtypes
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            filtered_df.select("doc_id")
        ) + to_multiset(zip(removed_ids))
        docs_df = filtered_df
    assert to_multiset(
        docs_df.filter("text LIKE '%Follow us%'").select("doc_id")
    ) == to_multiset([(3,)])
    assert docs_df.filter("n_chars <> length(text)").isEmpty()
    n_words = sum(len(spaced_words(row.text)) for row in docs_df.collect())
    mixed_spans = mix_stage(spark, docs_df, corpus_dir).collect()
    assert (
        abs(sum(len(spaced_words(span.text)) for span in mixed_spans) - 1.5 * n_words)
        < 2
    )


def test_empty_tables_produce_empty_output(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
