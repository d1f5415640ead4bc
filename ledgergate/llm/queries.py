"""Queries that run each corpus operator on a data directory and summarize it in flat columns.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ledgergate.llm.context_mixing import fit_mixing_model, mixing_score
from ledgergate.llm.decontamination import find_contamination
from ledgergate.llm.language_id import fit_languages, identify_languages
from ledgergate.llm.license_scan import scan_licenses
from ledgergate.llm.line_dedup import line_dedup_report
from ledgergate.llm.mixing import Mix, plan_mix, round_robin_weights
from ledgergate.llm.near_duplicates import find_near_duplicates
from ledgergate.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from ledgergate.llm.tasks import limit_arrow_batch_size
from ledgergate.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from ledgergate.llm.unigrams import count_tokens, score_tokens
from ledgergate.llm.vector_search import build_approximations, search
from ledgergate.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``. Also applies ``limit_arrow_batch_size`` to the session."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int, fold: int) -> Column:
    """Flag rows in the holdout fold, assigning folds by the CRC-32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel | None:
    """Train a toxicity model on the labels in ``data_dir``, holding out a third of them."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out(3, 1))
    return fit_toxicity(read_corpus_table(spark, data_dir), labels)


def plan_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus word count, with weights 5, 2, 1 and up to 2 epochs per source."""
    return plan_mix(docs, round_robin_weights([5, 2, 1]), total_share=1.5, max_epochs=2)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their spans (``license:start:end``)."""
    return scan_licenses(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
        "array_max(matches.containment) AS containment",
        "array_join(transform(matches, m -> concat_ws(':', m.license, m.start, m.end)), ',') spans",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% word-bigram similarity and pick one to keep per cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=2, threshold=0.8
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(5, 0)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of strong findings, plus the spans of all findings."""
    strong_kinds = [pattern.name for pattern in SECRET_PATTERNS if not pattern.weak]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_findings(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ],
        sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and report the number removed per document."""
    return line_dedup_report(read_corpus_table(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every 20th embedding, ranked by integer score."""
    quantized = "transform(embedding, x -> if(abs(x) < double('inf'), floor(64 * double(x)), NULL))"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantized} AS vector"
    )
    index = build_approximations(vectors)
    queries = index.vectors.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return search(index, queries, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``plan_standard_mix`` samples from each document."""
    return plan_standard_mix(read_corpus_table(spark, data_dir)).taken()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's verbatim 10-gram benchmark overlap and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matched_positions = "flatten(transform(exact, m -> sequence(m.start, m.end - 1)))"
    item_ids = "array_compact(cast(exact.item_id AS array<string>))"
    return (
        find_contamination(
            read_corpus_table(spark, data_dir), benchmark, window_words=10
        )
        .selectExpr("*", "filter(matches, m -> m.verbatim) AS exact")
        .selectExpr("*", f"array_sort(array_distinct({item_ids})) AS items")
        .selectExpr(
            "doc_id",
            "n_words",
            f"bigint(size(array_distinct({matched_positions}))) AS n_hit",
            "bigint(size(items)) AS n_items",
            "sha2(array_join(items, ','), 256) AS items_sha256",
            "size(exact) > 0 AS contaminated",
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it reaches the threshold."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(3, 1), "score", predicted)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and context-mixing models.

    Both models are trained on six sevenths of the corpus.
    """
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(7, 2)
    train_docs = docs.filter(~is_held_out)
    mixing_col = mixing_score("text", fit_mixing_model(train_docs)).alias("mixed")
    scored = score_tokens(
        docs.select("doc_id", "text", mixing_col), count_tokens(train_docs)
    )
    return scored.select("doc.*", "*").select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "mixed.*",
    )
