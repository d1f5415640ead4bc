"""Train one character model per label on a bounded sample, with cross-validated scores.

Spark draws the sample, counts all its n-grams, smooths the count tables once per fold, and scores
each example with models trained on the other folds. Only the final models and a few scores per
example are collected to the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ledgergate.llm.arrays import (
    to_byte_buffers,
    distinct,
    from_binary,
    offsets_to_segment_ids,
    run_offsets,
    iter_batch_slices,
    to_binary,
)
from ledgergate.llm.kneser_ney import (
    CharacterModels,
    JoinedModels,
    SmoothingConfig,
    iter_char_ngrams,
    merge_ngram_counts,
)
from ledgergate.llm.tasks import materialize_and_free_shuffle
from ledgergate.llm.words import LETTERS, Words
from ledgergate.operators.partitioning import estimate_input_bytes

# A scoring function that returns one row of scores per text.
Measure = Callable[[JoinedModels, pa.Array], np.ndarray]

N_FOLDS = 3
# Labels per n-gram table. With many languages, a single shared table would be mostly zeros.
LABELS_PER_TABLE = 8
# Each distinct word is processed once per chunk, so larger chunks avoid more repeated work.
VOCABULARY_BYTES = 2 * 2**20


@dataclass(frozen=True)
class TrainingResult:
    """Models trained on all examples, plus each example's out-of-fold scores.

    ``classes``, ``weights`` and ``measures`` have one row per example. A class is an index into
    ``labels``, and a weight is the number of labeled rows that the example represents.
    """

    labels: list
    models: JoinedModels
    classes: np.ndarray
    weights: np.ndarray
    measures: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: SmoothingConfig,
    score_func: Measure,
    max_examples: int,
) -> TrainingResult | None:
    """Train on up to ``max_examples`` documents per label in ``labels`` (``doc_id``, ``label``).

    Rows with a null ID, label or text are dropped. Duplicate rows count once, as do repeated words
    within a document. Labels are trained in ascending order, on all n-grams of their examples.
    Labels whose examples contain no words are skipped with a warning. Returns ``None`` if no
    labels remain.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(sorted(labels.groupBy("label").count().collect()))
    if not label_counts:
        return None
    examples = materialize_and_free_shuffle(
        _sample_examples(docs, labels, label_counts, max_examples), "examples"
    )
    # Counts can only be pooled across labels in the same table.
    table_width = (
        len(label_counts)
        if smoothing.shared_orders
        else min(len(label_counts), LABELS_PER_TABLE)
    )
    counts = materialize_and_free_shuffle(
        _count_ngrams(examples, table_width, smoothing.order), "gram-counts"
    )
    observed = counts.selectExpr("table_no", "posexplode(counts)").filter("col > 0")
    observed = observed.selectExpr(
        f"table_no * {table_width} + pos % {table_width}"
    ).distinct()
    class_ids = sorted(class_id for (class_id,) in observed.collect())
    if skipped_labels := [
        label for i, label in enumerate(label_counts) if i not in class_ids
    ]:
        warnings.warn(
            f"labels left out, as their examples have no word: {skipped_labels}",
            stacklevel=2,
        )
    if not class_ids:
        return None
    label_names, n_labeled = zip(
        *[list(label_counts.items())[class_id] for class_id in class_ids]
    )
    models = materialize_and_free_shuffle(
        _fit_fold_models(counts, class_ids, table_width, smoothing), "models"
    )
    cv_results = _cross_validate(
        examples.filter(col("class_no").isin(class_ids)), models, score_func
    )
    classes, scores = map(np.array, zip(*sorted(cv_results.collect())))
    classes = np.searchsorted(class_ids, classes)
    weights = (n_labeled / np.bincount(classes))[classes]
    final_model_rows = (
        models.filter(col("fold") == N_FOLDS).select("table_no", "packed").collect()
    )
    final_models = JoinedModels.unpack([row.packed for row in sorted(final_model_rows)])
    return TrainingResult(list(label_names), final_models, classes, weights, scores)


def _fit_fold_models(
    counts: DataFrame,
    class_ids: list[int],
    table_width: int,
    smoothing: SmoothingConfig,
) -> DataFrame:
    """Fit ``packed`` models with each ``fold`` held out. Fold ``N_FOLDS`` uses all the data."""

    def estimate_models(table: pa.Table) -> pa.Table:
        ngrams = from_binary(table["gram"].combine_chunks(), np.uint32)
        fold_counts = table["counts"].combine_chunks().flatten().to_numpy()
        train_mask = np.arange(N_FOLDS) != table["fold"][0].as_py()
        totals = fold_counts.reshape(len(table), N_FOLDS, -1)[:, train_mask].sum(
            axis=1, dtype=np.int32
        )
        class_cols = [
            i % table_width
            for i in class_ids
            if i // table_width == table["table_no"][0].as_py()
        ]
        packed = CharacterModels.estimate(
            ngrams, totals[:, class_cols], smoothing
        ).pack()
        return (
            table[:1]
            .select(["fold", "table_no"])
            .append_column("packed", pa.array([packed]))
        )

    replicated_counts = counts.selectExpr(
        "*", f"explode(sequence(0, {N_FOLDS})) AS fold"
    )
    schema_ddl = "fold int, table_no long, packed binary"
    return replicated_counts.groupBy("fold", "table_no").applyInArrow(
        estimate_models, schema_ddl
    )


def _cross_validate(
    examples: DataFrame, models: DataFrame, score_func: Measure
) -> DataFrame:
    """Return each example's ``class_no`` and out-of-fold ``measures``, scoring a few MB at a time."""

    def score_examples(shard: pa.Table, fold_models: pa.Table) -> pa.Table:
        unpacked = JoinedModels.unpack(
            fold_models.sort_by("table_no")["packed"].to_pylist()
        )
        texts = shard["text"].combine_chunks()
        chunks = (
            iter_batch_slices(to_byte_buffers(texts)[1], VOCABULARY_BYTES)
            if len(shard)
            else []
        )
        scores = [row for chunk in chunks for row in score_func(unpacked, texts[chunk])]
        columns = [shard["class_no"], pa.array(scores, pa.list_(pa.float64()))]
        return pa.table(columns, ["class_no", "measures"])

    max_shard_id = estimate_input_bytes(examples) // (4 * N_FOLDS * VOCABULARY_BYTES)
    sharded = examples.selectExpr(
        "*", f"int(pmod(xxhash64(text), {max_shard_id + 1})) AS share"
    )
    cv_models = models.filter(col("fold") < N_FOLDS)
    cv_models = cv_models.selectExpr(
        "*", f"explode(sequence(0, {max_shard_id})) AS share"
    )
    cogrouped = sharded.groupBy("fold", "share").cogroup(
        cv_models.groupBy("fold", "share")
    )
    return cogrouped.applyInArrow(
        score_examples, "class_no int, measures array<double>"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, label_counts: dict, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents per label in hash order, as ``class_no``, ``fold``, ``text``."""
    class_id = array_position(lit(list(label_counts)), col("label")).cast("int") - 1
    sample_key = pmod(xxhash64("doc_id"), 2**52) / 2**52
    # Oversampling by 2x is enough to fill the sample and limits the rows ranked per label.
    fractions = lit([2 * (limit + 10) / count for count in label_counts.values()])
    rank_window = Window.partitionBy("class_no").orderBy("draw", "doc_id")
    sampled_labels = (
        labels.select("doc_id", class_id.alias("class_no"), sample_key.alias("draw"))
        .filter(col("draw") < get(fractions, "class_no"))
        .distinct()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
    )
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels.hint("broadcast"), "doc_id")
        .groupBy("class_no", "doc_id")
        .agg(F.min("text").alias("text"))
        .select("class_no", pmod(F.hash("text"), N_FOLDS).alias("fold"), "text")
        .distinct()
    )


def _count_ngrams(examples: DataFrame, table_width: int, order: int) -> DataFrame:
    """Return ``counts`` per (``table_no``, ``gram``), with ``table_width`` class counts per fold."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = run_offsets(batch["part"].to_numpy())
            for start, end in zip(offsets, offsets[1:]):
                slot = batch["part"][start]
                texts = batch["text"][start:end]
                for chunk in iter_batch_slices(
                    to_byte_buffers(texts)[1], VOCABULARY_BYTES
                ):
                    for ngrams, counts in _iter_ngram_counts(texts[chunk], order):
                        columns = [
                            pa.repeat(slot, len(counts)),
                            to_binary(ngrams),
                            counts,
                        ]
                        yield pa.record_batch(columns, names=["part", "gram", "n"])

    n_slots = N_FOLDS * table_width
    slot_expr = f"class_no DIV {table_width} * {n_slots} + fold * {table_width} + class_no % {table_width}"
    slot_sums = ", ".join(
        f"int(sum(if(part % {n_slots} = {i}, n, 0)))" for i in range(n_slots)
    )
    return (
        examples.selectExpr(f"int({slot_expr}) AS part", "text")
        .sortWithinPartitions("part")
        .mapInArrow(count_partition, "part int, gram binary, n long")
        .groupBy(expr(f"part DIV {n_slots}").alias("table_no"), "gram")
        .agg(expr(f"array({slot_sums}) AS counts"))
    )


def _iter_ngram_counts(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams and their counts, counting each word once per text."""
    words = Words(texts, LETTERS)
    vocabulary, word_ids = words.vocabulary()
    doc_word_ids = distinct(
        word_ids * len(texts) + offsets_to_segment_ids(words.offsets)
    ) // len(texts)
    doc_frequencies = np.bincount(doc_word_ids, minlength=len(vocabulary))
    for ngrams, ngram_word_ids in iter_char_ngrams(vocabulary, order):
        yield merge_ngram_counts(ngrams, doc_frequencies[ngram_word_ids])
