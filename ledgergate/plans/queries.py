"""Queries for the validation report and its subsets over a data directory. None writes an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgergate.checks.companies import get_companies_in_scope
from ledgergate.checks.masters import DEFAULT_FIRM, MasterData, deduplicate_with_weights
from ledgergate.checks.sheet import Sheet
from ledgergate.functions import verdicts
from ledgergate.operators.ordering import add_row_numbers
from ledgergate.plans.validation import CODES, validate
from ledgergate.sources.tables import LINE_COLUMNS, ParquetTables
from ledgergate.sources.workspace import materialize


def error_list(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Return every entry with a string listing its failed checks."""
    entries = validate(ParquetTables(spark, data_dir), firm).entries().all()
    return entries.select(
        "bukrs", *LINE_COLUMNS, verdicts.error_list().alias("error_columns")
    )


def valid_entries(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Return the entries that pass all seventeen checks, with their looked-up codes."""
    validation = validate(ParquetTables(spark, data_dir), firm, with_codes=True)
    return validation.entries().valid().select("bukrs", *LINE_COLUMNS, *CODES)


def case_insensitive_report(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Run all checks ignoring case and trailing spaces, like most default database collations."""
    entries = (
        validate(ParquetTables(spark, data_dir), firm, ignore_case=True).entries().all()
    )
    return entries.select(
        "bukrs", *LINE_COLUMNS, *verdicts.outcome_columns(*verdicts.CHECKS)
    )
