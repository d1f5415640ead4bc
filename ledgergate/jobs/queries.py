"""File-writing jobs that run on the tables in a data directory. Each returns what it wrote.

If ``output_dir`` is not set, a job writes to a new directory under the session's shared directory.
Jobs that accept ``compression`` gzip their CSV part files unless it is set to ``none``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgergate.checks.counts import COUNT_CHECKS
from ledgergate.checks.masters import DEFAULT_FIRM
from ledgergate.jobs.flag_recoding import recode_and_restore
from ledgergate.jobs.upload_reports import validate_uploads
from ledgergate.plans.validation import validate
from ledgergate.sources.tables import LINE_COLUMNS, ParquetTables, read_table
from ledgergate.sources.workspace import freeing_shuffles, new_folder

# The country variant under which each member firm's companies are listed.
FIRM_VARIANTS = {"F1": "V001", "F2": "V002", "F3": "V003", "F4": "V005"}
COMPANIES_WITH_MOST_LEDGERS = """
    SELECT bukrs
    FROM ledger_accounts JOIN (SELECT DISTINCT gl FROM map_lines) ON saknr = gl
    GROUP BY bukrs
    HAVING 2 * count(DISTINCT saknr) > (SELECT count(DISTINCT gl) FROM map_lines)
"""


def validate_each_upload(
    spark: SparkSession,
    data_dir: str,
    firm: str = DEFAULT_FIRM,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each upload independently, write its error report, and return its status."""
    tables = ParquetTables(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "upload-reports")
    return validate_uploads(tables["sheet_uploads"], tables, firm, output_dir)


def recode_and_restore_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recode the flags in a stored copy of the sheet to 1/0 and back to Yes/No. Safe to interrupt."""
    sheet = read_table(spark, data_dir, "map_lines")
    return recode_and_restore(sheet, output_dir or new_folder(spark, "sheet-copy"))
