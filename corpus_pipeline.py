"""Pipeline that turns raw documents into a mixed training stream.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns. See the operators' docstrings for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgergate.llm.decontamination import drop_contaminated
from ledgergate.llm.line_dedup import dedup_lines
from ledgergate.llm.near_duplicates import drop_near_duplicates
from ledgergate.llm.queries import (
    read_corpus_table,
    plan_standard_mix,
    train_toxicity_model,
)
from ledgergate.llm.tasks import materialize_and_free_shuffle
from ledgergate.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``.

    If there are no labels, all documents are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their words are dropped; those that had none to begin with are kept.
    """
    deduplicated = dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping each group's lowest id.

    Documents with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Empty ones are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training stream: document spans and their text, ordered by ``slot`` and ``offset``.

    Documents with no words produce no spans. A null source is treated like any other source.
    """
    return plan_standard_mix(docs).texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir), name)
    return docs
