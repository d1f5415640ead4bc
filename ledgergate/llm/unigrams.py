"""A unigram language model with add-one smoothing, used as a baseline for stronger models.

Text is split on whitespace, A-Z is lowercased, and an end token is appended. Counts are exact and
cover the full vocabulary. The most frequent tokens are scored map-side so they never become hot
keys; the remaining tokens are joined to their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    rint,
    struct,
)

from ledgergate.llm.arrays import to_byte_buffers, iter_batch_slices, segment_sums
from ledgergate.llm.tasks import materialize_and_free_shuffle, make_text_udf
from ledgergate.llm.words import NON_WHITESPACE, Words
from ledgergate.operators.lookup import skew_safe_join

END = b""
CHUNK_BYTES = 3 * 2**20
# Limits on the number and byte length of the common tokens sent to each task.
MAX_COMMON_WORDS = 400_000
MAX_COMMON_BYTES = 32
# Logarithms are shuffled as fixed-point integers in this unit, so sums are order-independent.
LOG_UNIT = 2**-30


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token``, as bytes, with its count ``n``. The end token is empty."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"token": [END], "n": [len(batch)]})
            for chunk in iter_batch_slices(
                to_byte_buffers(batch["text"])[1], CHUNK_BYTES
            ):
                tokens, token_ids = Words(
                    batch["text"][chunk], NON_WHITESPACE
                ).vocabulary()
                yield pa.record_batch(
                    {"token": tokens.cast(pa.binary()), "n": np.bincount(token_ids)}
                )

    counts = docs.select("text").mapInArrow(count_partition, "token binary, n long")
    return materialize_and_free_shuffle(
        counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )


def score_tokens(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``base_score`` per row.

    Input columns other than ``text`` are preserved in the ``doc`` struct. Null text is treated as
    empty and scored as a single end token. Rows are scored independently, regardless of their IDs.
    If ``counts`` is empty, every token has probability 1.
    """
    n_train, vocab_size = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    common_counts = _most_frequent_tokens(counts).sort_by("token")
    common_tokens = common_counts["token"].combine_chunks().cast(pa.large_binary())
    # The end token sorts first. The appended entry is a sentinel for rare and unseen tokens.
    common_log_counts = np.log10(np.append(common_counts["n"].to_numpy(), 0) + 1)

    def score_common(texts: pa.Array) -> dict:
        words = Words(texts, NON_WHITESPACE)
        tokens, token_ids = words.vocabulary()
        log_counts = common_log_counts[
            pc.index_in(tokens, common_tokens).fill_null(-1).to_numpy()
        ][token_ids]
        rare_positions = np.flatnonzero(log_counts == 0)
        offsets = np.searchsorted(rare_positions, words.offsets)
        return {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - np.diff(offsets) + (n_train > 0),
            "logs": segment_sums(log_counts, words.offsets) + common_log_counts[0],
            "rare": pa.LargeListArray.from_arrays(
                offsets, tokens.take(token_ids[rare_positions])
            ),
        }

    schema_ddl = "n_tokens long, n_known long, logs double, rare array<binary>"
    common_scores = make_text_udf(score_common, schema_ddl, CHUNK_BYTES)("text")
    scored = docs.select(
        struct("*").dropFields("text").alias("doc"), common_scores.alias("found")
    )
    scored = scored.select(monotonically_increasing_id().alias("row"), "doc", "found.*")
    scored = materialize_and_free_shuffle(scored, "common-scores")
    rare_log_count = rint(log10(col("n") + 1) / LOG_UNIT).cast("long")
    rare_scores = (
        skew_safe_join(
            scored.selectExpr("row", "explode(rare) AS token"),
            counts,
            ["token"],
            "inner",
        )
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(rare_log_count).alias("rare_logs"))
    )
    log_count_sum = col("logs") + coalesce(col("rare_logs") * LOG_UNIT, lit(0.0))
    return scored.join(rare_scores, "row", "left").select(
        "doc",
        "n_tokens",
        expr("n_known + coalesce(n_rare, 0) AS n_known"),
        lit(n_train).cast("long").alias("train_tokens"),
        (log_count_sum - col("n_tokens") * math.log10(n_train + vocab_size + 1)).alias(
            "base_score"
        ),
    )


def _most_frequent_tokens(counts: DataFrame) -> pa.Table:
    """Return the end token and the most frequent tokens, using a count histogram for the cutoff.

    A sort with a limit would send up to ``MAX_COMMON_WORDS`` rows from every partition to one task.
    """
    short_tokens = counts.filter(length("token") <= MAX_COMMON_BYTES)
    bucket = floor(8 * log2("n"))
    remaining = MAX_COMMON_WORDS
    cutoff = -1
    for bucket_id, n_words in sorted(
        short_tokens.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining -= n_words
        if remaining < 0:
            cutoff = bucket_id
            break
    return short_tokens.filter((bucket > cutoff) | (col("token") == END)).toArrow()
