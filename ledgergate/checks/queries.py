"""Standalone check queries over a data directory. Each reads only the tables it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgergate.checks import counts, groups, masters
from ledgergate.checks.companies import get_companies_in_scope, matched_ledger_columns
from ledgergate.checks.masters import DEFAULT_FIRM, MasterLookup, MasterData
from ledgergate.checks.posting import (
    check_posting_rules,
    count_outcomes_by_firm,
    build_rule_index,
)
from ledgergate.checks.reconciliation import reconcile
from ledgergate.checks.sheet import Sheet, flag_verdicts_sql
from ledgergate.functions import verdicts
from ledgergate.functions.verdicts import outcome_columns, record
from ledgergate.operators import rules
from ledgergate.operators.repeat import repeat_rows
from ledgergate.sources.tables import (
    LINE_COLUMNS,
    ParquetTables,
    read_table,
    table_path,
)
from ledgergate.sources.uploads import uploaded_lines
from ledgergate.sources.workspace import materialize

_ORDER_KEY = ["l_orderkey"]
ORDER_LINE_RULES = (
    rules.ForeignKeyRule("unknown_order", _ORDER_KEY, "orders", ["o_orderkey"]),
    rules.AcceptedValuesRule("bad_flag", "l_returnflag", ["A", "N", "R"]),
    rules.UniqueKeyRule("duplicate_line", [*_ORDER_KEY, "l_linenumber"]),
    rules.CardinalityRule("first_line", _ORDER_KEY, "l_linenumber = 1"),
    rules.SingleValueRule("mixed_status", _ORDER_KEY, "l_linestatus"),
    rules.DistinctValuesRule("part_twice", _ORDER_KEY, "l_partkey"),
)


def check_01_02_known_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each line's group and account against the commodity and account type masters."""
    return _check_presence(spark, data_dir, masters.COMMODITIES, masters.ACCOUNT_TYPES)


def check_03_05_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each line's three flags hold allowed values."""
    lines = record(read_table(spark, data_dir, "map_lines"), flag_verdicts_sql())
    checks = (verdicts.PREFERRED_FLAG, verdicts.DEFAULT_FLAG, verdicts.AMOUNT_FLAG)
    return lines.select(*LINE_COLUMNS, *outcome_columns(*checks))


def check_06_duplicate_row(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Flag lines that are duplicated in the sheet or by join fan-out from a master table."""
    tables = ParquetTables(spark, data_dir)
    lines = masters.deduplicate_with_weights(
        Sheet(tables["map_lines"]), MasterData(tables, firm)
    )
    return repeat_rows(lines, "weight", LINE_COLUMNS).select(
        *LINE_COLUMNS,
        col("weight").alias("n_copies"),
        *outcome_columns(verdicts.UNIQUE_LINE),
    )


def check_07_08_preferred_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each line's material group has exactly one preferred account category."""
    sheet = Sheet(read_table(spark, data_dir, "map_lines"))
    return groups.check_groups(sheet, sheet.lines).select(
        *LINE_COLUMNS, *outcome_columns(*groups.GROUP_CHECKS)
    )


def check_09_10_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each group-account pair has consistent preferred and receive-by-amount flags."""
    sheet = Sheet(read_table(spark, data_dir, "map_lines"))
    lines = groups.check_pairs(sheet, sheet.lines, with_ledgers=False)
    return lines.select(
        *LINE_COLUMNS,
        *outcome_columns(verdicts.CONSISTENT_PREFERENCE, verdicts.CONSISTENT_AMOUNT),
    )


def check_11_12_default_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each group-account pair has exactly one default ledger and no duplicate ledger."""
    sheet = Sheet(read_table(spark, data_dir, "map_lines"))
    lines = groups.check_pairs(sheet, sheet.lines)
    return lines.select(
        *LINE_COLUMNS, *outcome_columns(verdicts.SINGLE_DEFAULT, verdicts.UNIQUE_LEDGER)
    )


def check_13_14_internal_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each line's group has a purchase group mapping and a taxonomy mapping."""
    return _check_presence(spark, data_dir, masters.PURCHASE_GROUPS, masters.TAXONOMY)


def check_15_posting_rules(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Check that the firm's posting rules allow payables and projects on each line's ledger."""
    tables = ParquetTables(spark, data_dir)
    sheet = Sheet(tables["map_lines"])
    lines = check_posting_rules(
        sheet, sheet.lines, build_rule_index(MasterData(tables, firm))
    )
    per_rule = repeat_rows(
        lines, masters.join_fanout_sql(masters.POSTING_RULES.n_alike), LINE_COLUMNS
    )
    return per_rule.select(*LINE_COLUMNS, *outcome_columns(verdicts.POSTING_RULE))


def check_16_allowed_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each line's group-ledger combination is in the allowlist."""
    return _check_presence(spark, data_dir, masters.ALLOWED_COMBOS)


def check_17_company_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each line's ledger is open in each company in scope."""
    tables = ParquetTables(spark, data_dir)
    sheet = Sheet(tables["map_lines"])
    companies = get_companies_in_scope(tables, tables["scope_codes"])
    lines = sheet.lines.withColumn("weight", lit(1))
    entries = companies.entries(
        companies.slices(companies.per_block(lines, sheet.lookups))
    )
    return entries.withColumns(matched_ledger_columns()).select(
        "bukrs",
        *LINE_COLUMNS,
        "ledger_bukrs",
        "ledger_saknr",
        *outcome_columns(verdicts.OPEN_LEDGER),
    )


def enrich_mapping(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Enrich each line with its purchase group, account ids, posting rule and a taxonomy code."""
    tables = ParquetTables(spark, data_dir)
    return masters.enrich_lines(Sheet(tables["map_lines"]), MasterData(tables, firm))


def group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics used by checks 07 and 08 for each material group."""
    return groups.compute_group_stats(read_table(spark, data_dir, "map_lines"))


def pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics used by checks 09 to 12 for each group-account pair."""
    return groups.compute_pair_stats(read_table(spark, data_dir, "map_lines"))


def rule_outcomes_all_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcomes of check 15 for every member firm in one query."""
    tables = ParquetTables(spark, data_dir)
    return count_outcomes_by_firm(tables["map_lines"], tables["posting_rules"])


def sheet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line counts and distinct counts used by the count checks."""
    return counts.compute_exact_counts(read_table(spark, data_dir, "map_lines"))


def approx_sheet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the sheet counts in a single scan, to quickly profile a very large sheet."""
    return counts.compute_approx_counts(read_table(spark, data_dir, "map_lines"))


def count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the fifteen count checks of the full report, without any master data."""
    return counts.with_count_verdicts(sheet_counts(spark, data_dir)).select(
        *counts.COUNT_CHECKS
    )


def count_contradiction_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the sheet counts to detect duplicate lines and conflicting flags."""
    return counts.with_count_verdicts(sheet_counts(spark, data_dir)).select(
        *("n_lines", "n_distinct_lines", "v03"),
        *("n_mg_ac", "n_mg_ac_preferred", "v07"),
        *("n_mg_ac_amt_rec", "v09"),
        *("n_mg_ac_gl", "n_mg_ac_gl_dflt", "v13"),
    )


def count_cardinality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the sheet counts to detect missing or multiple preferred accounts and default ledgers."""
    return counts.with_count_verdicts(sheet_counts(spark, data_dir)).select(
        *("n_lines", "n_mg", "n_mg_ac", "n_mg_ac_preferred", "n_mg_ac_gl"),
        *("n_pref_mg", "n_pref_mg_ac", "n_dflt_mg_ac", "n_dflt_mg_ac_gl"),
        *("n_both_lines", "n_both_mg", "v12", "v15"),
    )


def upload_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fifteen count checks on each upload separately, as a quick acceptance test."""
    sheet_uploads = read_table(spark, data_dir, "sheet_uploads")
    lines = materialize(
        uploaded_lines(sheet_uploads).select("upload_id", *LINE_COLUMNS),
        "uploaded-lines",
    )
    upload_counts = counts.compute_exact_counts(lines, by=["upload_id"])
    upload_ids = sheet_uploads.select("upload_id").distinct()
    all_upload_counts = upload_ids.join(upload_counts, "upload_id", "left").fillna(0)
    return counts.with_count_verdicts(all_upload_counts).select(
        "upload_id", *counts.COUNT_CHECKS
    )


def count_row_reconciliation(
    spark: SparkSession, data_dir: str, firm: str = DEFAULT_FIRM
) -> DataFrame:
    """Reconcile each count verdict with the row checks that detect the same error."""
    tables = ParquetTables(spark, data_dir)
    return reconcile(Sheet(tables["map_lines"]), MasterData(tables, firm))


def generic_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order lines against ``ORDER_LINE_RULES``, with an error list for each line."""
    order_lines = spark.read.parquet(table_path(data_dir, "lineitem"))
    orders = spark.read.parquet(table_path(data_dir, "orders"))
    return rules.apply_rules(order_lines, ORDER_LINE_RULES, {"orders": orders}).select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "error_columns",
        "n_failed",
    )


def _check_presence(
    spark: SparkSession, data_dir: str, *lookups: MasterLookup
) -> DataFrame:
    tables = ParquetTables(spark, data_dir)
    sheet = Sheet(tables["map_lines"])
    lines = MasterData(tables).with_matches(sheet, sheet.lines, *lookups)
    checks = [lookup.check for lookup in lookups]
    return record(lines, masters.lookup_verdicts_sql(*lookups)).select(
        *LINE_COLUMNS, *outcome_columns(*checks)
    )
