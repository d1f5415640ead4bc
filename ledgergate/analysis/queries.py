"""Summary and audit queries over the tables in a data directory.

Queries that write output use a new folder under the session's shared folder if no ``output_dir``
is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgergate.analysis import (
    master_audits,
    profiling,
    repairs,
    rule_ranges,
    summaries,
    taxonomy,
)
from ledgergate.checks.masters import DEFAULT_FIRM, MasterData
from ledgergate.checks.sheet import Sheet
from ledgergate.operators.similarity import find_similar_sets
from ledgergate.plans.validation import validate
from ledgergate.sources.tables import ParquetTables, read_table
from ledgergate.sources.workspace import new_folder


def outcome_summary(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Count entries and material groups by check and outcome."""
    return summaries.summarise_outcomes(validate(ParquetTables(spark, data_dir), firm))


def error_patterns(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Rank combinations of failed checks to show which causes account for most errors."""
    return summaries.rank_error_patterns(validate(ParquetTables(spark, data_dir), firm))


def group_scorecard(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Report each material group's status (ready, partial or blocked) and failed checks."""
    return summaries.score_groups(validate(ParquetTables(spark, data_dir), firm))


def company_readiness(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Report how much of the sheet could be uploaded for each company, in scope or not."""
    tables = ParquetTables(spark, data_dir)
    validation = validate(tables, firm, scope=tables["company_codes"])
    return summaries.score_companies(validation, tables["scope_codes"])


def top_blocking_fixes(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Return the top 100 master data issues, ranked by how many entries each alone blocks."""
    return summaries.rank_blocking_fixes(validate(ParquetTables(spark, data_dir), firm))


def resolve_group_defaults(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Preview a buyer's default account and ledger for each company and material group."""
    validation = validate(ParquetTables(spark, data_dir), firm, with_codes=True)
    return summaries.resolve_defaults(validation)


def missing_master_data(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """List the sheet's codes that are missing from a master table, with affected line counts."""
    tables = ParquetTables(spark, data_dir)
    return master_audits.find_missing_codes(
        Sheet(tables["map_lines"]), MasterData(tables, firm)
    )


def unused_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups, combinations, ledgers and account types that no line references."""
    tables = ParquetTables(spark, data_dir)
    return master_audits.find_unused_codes(
        Sheet(tables["map_lines"]), MasterData(tables)
    )


def lookup_fanout_audit(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Find duplicate master keys that cause join fan-out and spurious duplicate errors."""
    tables = ParquetTables(spark, data_dir)
    return master_audits.find_duplicate_keys(
        Sheet(tables["map_lines"]), MasterData(tables, firm)
    )


def master_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values in the master data exports."""
    return master_audits.find_orphaned_codes(ParquetTables(spark, data_dir))


def rule_range_coverage(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Match each ledger in the sheet to the firm's posting rules, treated as from-to ranges."""
    tables = ParquetTables(spark, data_dir)
    return rule_ranges.compute_range_coverage(
        tables["map_lines"], MasterData(tables, firm).rules()
    )


def rule_range_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posting rules within a firm that permit and refuse the same ledger accounts."""
    return rule_ranges.find_range_conflicts(
        read_table(spark, data_dir, "posting_rules")
    )


def taxonomy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the taxonomy codes that would make the export map ambiguous."""
    tables = ParquetTables(spark, data_dir)
    return taxonomy.find_ambiguous_codes(tables["mg_gt"], tables["map_lines"])


def taxonomy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of material groups connected by shared taxonomy codes."""
    return taxonomy.cluster_groups(read_table(spark, data_dir, "mg_gt"))


def similar_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate material groups by comparing their accounts and ledgers."""
    lines = read_table(spark, data_dir, "map_lines")
    return find_similar_sets(lines, "mg", ["ac", "gl"], threshold).withColumnRenamed(
        "other", "other_mg"
    )


def sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet column for nulls, blanks, padding, unusual characters and length."""
    return profiling.profile_columns(read_table(spark, data_dir, "map_lines"))


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: groups, accounts and ledgers that occur in a large share of lines."""
    return profiling.find_heavy_hitters(read_table(spark, data_dir, "map_lines"))


def approx_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size percentiles for groups, pairs and ledgers to help identify oversized ones."""
    return profiling.compute_size_percentiles(read_table(spark, data_dir, "map_lines"))


def suggest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended code for each unknown material group, ledger or account name."""
    return repairs.suggest_known_codes(ParquetTables(spark, data_dir))
