"""Entry points for loading and auditing the uploaded sheets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgergate.sources.tables import read_table
from ledgergate.sources.uploads import audit_uploads, load_uploads
from ledgergate.sources.workspace import new_folder


def load_sheet_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CSV sheets into a table, quarantining invalid records."""
    deliveries = read_table(spark, data_dir, "sheet_uploads")
    lines, _ = load_uploads(
        deliveries, output_dir or new_folder(spark, "uploaded-lines")
    )
    return lines


def upload_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-upload counts of loaded records and of rejected records by reason."""
    return audit_uploads(read_table(spark, data_dir, "sheet_uploads"))
