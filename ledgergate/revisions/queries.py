"""Queries for uploaded corrections over the tables in a data directory.

If ``output_dir`` is omitted, output goes to a new directory under the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgergate.checks.masters import DEFAULT_FIRM
from ledgergate.plans.validation import validate
from ledgergate.revisions.follow_up import publish_delta, update_scorecard
from ledgergate.revisions.history import version_history
from ledgergate.revisions.merging import Corrections, diff_lines, merge_sheet
from ledgergate.revisions.readiness import daily_readiness
from ledgergate.sources.tables import ParquetTables, read_table
from ledgergate.sources.uploads import uploaded_lines
from ledgergate.sources.workspace import new_folder


def merge_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded material groups into the stored sheet."""
    tables = ParquetTables(spark, data_dir)
    table_dir = output_dir or new_folder(spark, "merged-sheet")
    return merge_sheet(tables["map_lines"], tables["sheet_uploads"], table_dir).drop(
        "sent_at"
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet lines that the uploaded corrections add, remove or change."""
    tables = ParquetTables(spark, data_dir)
    return diff_lines(tables["map_lines"], Corrections.parse(tables["sheet_uploads"]))


def revalidate_after_merge(
    spark: SparkSession,
    data_dir: str,
    firm: str = DEFAULT_FIRM,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored scorecard and report which corrected groups were fixed or regressed."""
    tables = ParquetTables(spark, data_dir)
    table_dir = output_dir or new_folder(spark, "scorecard")
    corrections = Corrections.parse(tables["sheet_uploads"])
    return update_scorecard(validate(tables, firm), corrections, table_dir)


def relation_entry_delta(
    spark: SparkSession,
    data_dir: str,
    firm: str = DEFAULT_FIRM,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and publish the relation entries that the corrections add or delete."""
    tables = ParquetTables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "relations")
    corrections = Corrections.parse(tables["sheet_uploads"])
    return publish_delta(validate(tables, firm), corrections, output_dir)


def group_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material group's uploaded versions with their sender and validity period."""
    return version_history(uploaded_lines(read_table(spark, data_dir, "sheet_uploads")))


def readiness_history(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Return daily counts of ready, partially ready and blocked groups after corrections."""
    tables = ParquetTables(spark, data_dir)
    return daily_readiness(validate(tables, firm), tables["sheet_uploads"])
