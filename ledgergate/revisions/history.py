"""Audit trail of each material group's uploaded versions and their validity periods (SCD Type 2)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from ledgergate.functions.codes import row_hash
from ledgergate.functions.flags import flags_as_words
from ledgergate.operators.lookup import skew_safe_join
from ledgergate.operators.ordering import RANGE_NO, assign_range_buckets
from ledgergate.sources.tables import LINE_COLUMNS
from ledgergate.sources.workspace import materialize

_UPLOAD_ORDER = ["sent_at", "upload_id"]


def version_history(uploaded_lines: DataFrame) -> DataFrame:
    """Return one row per group and upload that changed its lines, with its validity period.

    A catch-all group can appear in most uploads, so timelines are split into range buckets to avoid
    skew. Changes are detected within each bucket. One summary row per bucket then determines
    whether its first upload is also a change, its version number offset, and when its last version
    ends.
    """
    uploads = assign_range_buckets(
        _content_fingerprints(uploaded_lines), ["mg", *_UPLOAD_ORDER]
    )
    bucket_window = Window.partitionBy("mg", RANGE_NO).orderBy(*_UPLOAD_ORDER)
    changes = (
        uploads.withColumn("previous", lag("content").over(bucket_window))
        .filter("NOT content <=> previous")
        .withColumn("step", row_number().over(bucket_window))
        .withColumn("next_step_at", lead("sent_at").over(bucket_window))
    )

    asc_window = Window.partitionBy("mg").orderBy(RANGE_NO)
    desc_window = Window.partitionBy("mg").orderBy(desc(RANGE_NO))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first_unchanged = col("first_content").eqNullSafe(
        lag("last_content").over(asc_window)
    )
    bucket_summaries = (
        changes.groupBy("mg", RANGE_NO)
        .agg(
            F.count("*").alias("n_steps"),
            min_by("content", "step").alias("first_content"),
            max_by("content", "step").alias("last_content"),
            F.min("sent_at").alias("first_at"),
            F.min("next_step_at").alias("second_at"),
        )
        .withColumn("n_unchanged", is_first_unchanged.cast("int"))
        .select(
            "mg",
            RANGE_NO,
            "n_unchanged",
            F.sum(expr("n_steps - n_unchanged"))
            .over(preceding_window)
            .alias("n_earlier"),
            F.min(expr("if(n_unchanged = 0, first_at, second_at)"))
            .over(following_window)
            .alias("ends_at"),
        )
    )
    return (
        changes.join(bucket_summaries, ["mg", RANGE_NO])
        .filter("step > n_unchanged")
        .selectExpr(
            "mg",
            "int(coalesce(n_earlier, 0) + step - n_unchanged) AS version_no",
            "upload_id",
            "sender",
            "content.n_lines",
            "sent_at AS valid_from",
            "coalesce(next_step_at, ends_at) AS valid_to",
        )
    )


def _content_fingerprints(uploaded_lines: DataFrame) -> DataFrame:
    """Fingerprint the lines of each group and upload as a line count and a sum of hashes.

    The sum is order-independent, is sensitive to duplicates, and avoids collecting the lines. To
    detect hash collisions, uploads that share a fingerprint are verified to have the same lines
    with the same counts. On a collision, the lines are rehashed with a new seed.
    """
    upload_cols = ["mg", *_UPLOAD_ORDER, "sender"]
    line_counts = flags_as_words(uploaded_lines.filter("mg IS NOT NULL")).groupBy(
        *upload_cols, *LINE_COLUMNS[1:]
    )
    line_counts = materialize(line_counts.count(), "counted-lines")
    for seed in count(1):
        hash_sum = F.sum(
            row_hash(seed, *LINE_COLUMNS, "count").cast("decimal(20)")
        ).alias("total")
        fingerprint = struct(F.sum("count").alias("n_lines"), hash_sum).alias("content")
        fingerprints = materialize(
            line_counts.groupBy(*upload_cols).agg(fingerprint), "contents"
        )
        uploads_per_fingerprint = fingerprints.groupBy("mg", "content").agg(
            F.count("*").alias("n_uploads")
        )
        uploads_per_line = (
            skew_safe_join(
                line_counts,
                fingerprints.drop("sent_at", "sender"),
                ["mg", "upload_id"],
                "inner",
            )
            .groupBy("content", *LINE_COLUMNS, "count")
            .agg(F.count("*").alias("n_holders"))
        )
        comparison = skew_safe_join(
            uploads_per_line,
            uploads_per_fingerprint.filter("n_uploads > 1"),
            ["mg", "content"],
            "inner",
        )
        if comparison.filter("n_holders < n_uploads").isEmpty():
            return fingerprints
