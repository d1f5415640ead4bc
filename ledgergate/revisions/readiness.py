"""Daily readiness metrics for the sheet as corrections are applied.

Daily snapshots are never built. Each group version that was current at the end of a day is scored
once, and the daily totals are the running sum of the deltas between versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from ledgergate.analysis.summaries import score_groups
from ledgergate.operators.lookup import skew_safe_join
from ledgergate.plans.validation import Validation
from ledgergate.revisions.merging import extract_correction_lines
from ledgergate.sources.tables import LINE_COLUMNS
from ledgergate.sources.uploads import sent_day
from ledgergate.sources.workspace import materialize

# A group version's contribution to the totals of each day on which it is current.
_TOTAL_EXPRESSIONS = {
    "n_ready": "bigint(status = 'ready')",
    "n_partial": "bigint(status = 'partial')",
    "n_blocked": "bigint(status = 'blocked')",
    "n_entries": "n_entries",
    "n_valid": "n_valid",
}
_BASELINE_DATE_SQL = "date '1900-01-01'"


def daily_readiness(baseline: Validation, raw_uploads: DataFrame) -> DataFrame:
    """Return group counts by status, entry counts and status transitions per UTC day with uploads."""
    scores = score_groups(
        baseline.for_sheet(_daily_versions(baseline, raw_uploads), by=["as_of"])
    )
    # Both windows are small: a group has at most one version per day, and the result one row per day.
    group_window = Window.partitionBy("mg").orderBy("as_of")
    running_window = Window.orderBy("as_of")
    deltas = [
        (expr(metric_sql) - lag(expr(metric_sql), default=0).over(group_window)).alias(
            name
        )
        for name, metric_sql in _TOTAL_EXPRESSIONS.items()
    ]
    has_previous_version = (
        lag("status").over(group_window).isNotNull().alias("is_known")
    )
    upload_days = raw_uploads.select(sent_day().alias("as_of")).distinct()
    return (
        scores.select("as_of", *deltas, has_previous_version)
        .unionByName(upload_days, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            *[F.sum(name).alias(name) for name in _TOTAL_EXPRESSIONS],
            expr("count_if(is_known AND n_ready > 0) AS n_fixed"),
            expr("count_if(n_ready < 0) AS n_broken"),
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in _TOTAL_EXPRESSIONS}
        )
        .filter(f"as_of > {_BASELINE_DATE_SQL}")
        .fillna(0)
    )


def _daily_versions(baseline: Validation, raw_uploads: DataFrame) -> DataFrame:
    """Return the baseline lines plus each group's lines from its latest upload per ``as_of`` day."""
    correction_lines = extract_correction_lines(raw_uploads).withColumn(
        "as_of", sent_day()
    )
    correction_lines = materialize(correction_lines, "uploaded-lines")
    latest_upload_id = expr("max(struct(sent_at, upload_id)).upload_id AS upload_id")
    uploads = correction_lines.select("mg", "as_of", "sent_at", "upload_id").distinct()
    latest_uploads = uploads.groupBy("mg", "as_of").agg(latest_upload_id)
    daily_lines = skew_safe_join(
        correction_lines, latest_uploads, ["mg", "upload_id"], "left_semi"
    ).select(*LINE_COLUMNS, "as_of")
    baseline_lines = baseline.sheet.stored.selectExpr(*LINE_COLUMNS, _BASELINE_DATE_SQL)
    return materialize(daily_lines, "daily-versions").union(baseline_lines)
