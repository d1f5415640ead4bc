"""Audits of the master tables against the sheet and against each other.

Both sides of every join are first aggregated to one row per code, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ledgergate.checks import masters as master
from ledgergate.checks.masters import MasterLookup, MasterData
from ledgergate.checks.sheet import Sheet
from ledgergate.functions.codes import combo_group, combo_ledger
from ledgergate.sources.tables import Tables

_LEDGER_ACCOUNTS = MasterLookup("ledger_accounts", "saknr", "gl")


def find_missing_codes(sheet: Sheet, masters: MasterData) -> DataFrame:
    """Return the sheet's codes that are missing from a master table, with line and group counts."""

    def find_missing(lookup: MasterLookup) -> DataFrame:
        keyed_lines = sheet.lines.dropna(
            subset=["mg", "gl"] if lookup is master.ALLOWED_COMBOS else lookup.key
        )
        code_counts = keyed_lines.groupBy(col(lookup.key).alias("code")).agg(
            count("*").alias("n_lines"), count_distinct("mg").alias("n_groups")
        )
        return _find_unmatched_codes(code_counts, masters.keyed(lookup), lookup.key)

    lookups = (*master.FANOUT_LOOKUPS, master.TAXONOMY, master.ALLOWED_COMBOS)
    return _union_with_labels(
        "master", ((lookup.table, find_missing(lookup)) for lookup in lookups)
    )


def find_unused_codes(sheet: Sheet, masters: MasterData) -> DataFrame:
    """Return the groups, combinations, ledgers and account types that no line references."""

    def find_unused(lookup: MasterLookup) -> DataFrame:
        return _find_unmatched_codes(
            _count_codes(masters.keyed(lookup), lookup.key), sheet.lines, lookup.key
        )

    lookups = (
        master.COMMODITIES,
        master.ALLOWED_COMBOS,
        _LEDGER_ACCOUNTS,
        master.ACCOUNT_TYPES,
    )
    return _union_with_labels(
        "master", ((lookup.table, find_unused(lookup)) for lookup in lookups)
    )


def find_duplicate_keys(sheet: Sheet, masters: MasterData) -> DataFrame:
    """Return the duplicate master keys that cause join fan-out.

    ``n_versions`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """

    def find_duplicates(lookup: MasterLookup) -> DataFrame:
        master_df = masters.keyed(lookup)
        duplicates = (
            master_df.groupBy(*master_df.columns)
            .count()
            .groupBy(lookup.key)
            .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
            .filter("n_rows > 1")
        )
        line_counts = sheet.lines.groupBy(lookup.key).agg(count("*").alias("n_lines"))
        return duplicates.join(line_counts, lookup.key, "left").withColumnRenamed(
            lookup.key, "code"
        )

    audits = (
        (lookup.table, find_duplicates(lookup)) for lookup in master.FANOUT_LOOKUPS
    )
    return _union_with_labels("master", audits).fillna(0)


def find_orphaned_codes(tables: Tables) -> DataFrame:
    """Return foreign key values in the master tables with no match in the referenced table."""
    groups = (tables["commodity_codes"], "uniquename")
    ledgers = (tables["ledger_accounts"], "saknr")
    companies = (tables["company_codes"], "bukrs")
    foreign_keys = {
        "pg_group": ("mg_pg", "mg", groups),
        "gt_group": ("mg_gt", "mg", groups),
        "combo_group": ("allowed_combos", combo_group("uniquename"), groups),
        "rule_ledger": ("posting_rules", "gl_from", ledgers),
        "combo_ledger": ("allowed_combos", combo_ledger("uniquename"), ledgers),
        "ledger_company": ("ledger_accounts", "bukrs", companies),
    }
    orphans = (
        (name, _find_unmatched_codes(_count_codes(tables[table], code), *target))
        for name, (table, code, target) in foreign_keys.items()
    )
    return _union_with_labels("link", orphans)


def _count_codes(df: DataFrame, code_col: Column | str) -> DataFrame:
    codes = df.select(code_col).toDF("code").filter("code IS NOT NULL")
    return codes.groupBy("code").agg(count("*").alias("n_rows"))


def _find_unmatched_codes(
    code_counts: DataFrame, target_df: DataFrame, target_col: str
) -> DataFrame:
    """Return the rows of ``code_counts`` whose code is not in ``target_df[target_col]``."""
    target_codes = target_df.select(col(target_col).alias("code")).distinct()
    return code_counts.join(target_codes, "code", "left_anti")


def _union_with_labels(
    label_col: str, named_dfs: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in named_dfs
    ]
    return reduce(DataFrame.union, labelled_dfs)
