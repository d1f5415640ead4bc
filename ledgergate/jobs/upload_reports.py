"""Validate each upload as an independent sheet, using a single query plan for all uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, count, count_if, expr

from ledgergate.functions import verdicts
from ledgergate.functions.verdicts import CHECKS, VERDICTS_COLUMN
from ledgergate.plans.validation import validate
from ledgergate.sources.tables import LINE_COLUMNS, Tables
from ledgergate.sources.uploads import uploaded_lines
from ledgergate.sources.versions import VersionedFolder
from ledgergate.sources.workspace import materialize


def validate_uploads(
    uploads: DataFrame, tables: Tables, firm: str, output_dir: str
) -> DataFrame:
    """Write the failing entries, replacing any previous output, and return a summary per upload.

    The output table has ``upload_id`` and the error report columns. An upload's status is
    ``empty`` if it has no entries, and otherwise ``passed`` or ``failed``.
    """
    lines = materialize(
        uploaded_lines(uploads).select("upload_id", *LINE_COLUMNS), "uploaded-lines"
    )
    entries = validate(tables, firm, sheet=lines, by=["upload_id"]).entries()
    error_list = verdicts.error_list().alias("error_columns")
    with VersionedFolder(lines.sparkSession, output_dir).publish() as version:
        columns = [
            "upload_id",
            error_list,
            "bukrs",
            *LINE_COLUMNS,
            *verdicts.outcome_columns(*CHECKS),
        ]
        entries.failing().select(*columns).write.parquet(version.path)

    line_counts = lines.groupBy("upload_id").agg(count("*").alias("n_lines"))
    count_exprs = [
        count("*").alias("n_entries"),
        count_if(~verdicts.is_valid()).alias("n_errors"),
    ]
    entry_stats = (
        entries.all()
        .groupBy("upload_id")
        .agg(*count_exprs, bit_or(VERDICTS_COLUMN).alias(VERDICTS_COLUMN))
    )
    status_sql = "if(n_entries = 0, 'empty', if(n_errors = 0, 'passed', 'failed'))"
    return (
        uploads.select("upload_id")
        .distinct()
        .join(line_counts, "upload_id", "left")
        .join(entry_stats, "upload_id", "left")
        .fillna(0)
        .withColumns(
            {"failed_checks": verdicts.failed_checks(), "status": expr(status_sql)}
        )
        .drop(VERDICTS_COLUMN)
    )
