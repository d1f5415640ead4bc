"""Queries that generate model-based proposals from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgergate.checks.masters import DEFAULT_FIRM
from ledgergate.learning import drafts, flags, oddities
from ledgergate.plans.validation import validate
from ledgergate.sources.tables import ParquetTables


def learn_receive_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the receive-by-amount flag for group-account pairs where the sheet is ambiguous."""
    return flags.propose_receive_by_amount(ParquetTables(spark, data_dir))


def learn_preferred_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a preferred account for groups that have none or more than one."""
    return flags.PREFERRED_ACCOUNT.propose(ParquetTables(spark, data_dir))


def learn_default_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a default ledger for group-account pairs that have none or more than one."""
    return flags.DEFAULT_LEDGER.propose(ParquetTables(spark, data_dir))


def draft_missing_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft lines for known material groups that are missing from the sheet."""
    return drafts.draft_lines(ParquetTables(spark, data_dir))


def unusual_lines(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Compute anomaly scores, relative to similar groups, for lines that pass every check."""
    return oddities.score_lines(validate(ParquetTables(spark, data_dir), firm))
