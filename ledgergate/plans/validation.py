"""Run all seventeen checks on a sheet in a single query plan.

The plan deduplicates lines and tracks all multiplicities as counts. Anything that depends only on a
line's group and account is computed on the much smaller table of (group, account) pairs. Lines are
then joined three times (on combination, pair and ledger). They are expanded by company and
duplicate count only after the last join, and only for entry-level outputs. Group summaries skip the
pair join: they aggregate the lines first, then run the pair and group checks on the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from ledgergate.checks import masters as master
from ledgergate.checks.companies import (
    ENTRY_COUNT_COLUMNS,
    CompanyScope,
    unpivot_by_ledger_verdict,
    get_companies_in_scope,
    matched_ledger_columns,
    master_ledger_columns,
)
from ledgergate.checks.counts import (
    COUNT_CHECKS,
    compute_exact_counts,
    with_count_verdicts,
)
from ledgergate.checks.groups import (
    check_merged_lines,
    compute_pair_verdicts,
    prepare_merge_input,
    with_group_verdicts,
    with_pair_verdicts,
)
from ledgergate.checks.masters import DEFAULT_FIRM, MasterData
from ledgergate.checks.posting import check_posting_rules, build_rule_index
from ledgergate.checks.sheet import CaseInsensitiveSheet, Sheet, flag_verdicts_sql
from ledgergate.functions.codes import normalize_for_comparison
from ledgergate.functions.verdicts import (
    VERDICTS_COLUMN,
    combine_verdicts,
    is_valid,
    record,
)
from ledgergate.operators.lookup import salt_column_name
from ledgergate.sources.parallel import run_concurrently
from ledgergate.sources.tables import LINE_COLUMNS, Tables
from ledgergate.sources.workspace import freeing_shuffles, materialize

# Looked-up code columns required by the upload files.
CODES = ("pg", "account_type", "account_category", "gt_code")

_ACCOUNT_MASTERS = (master.ACCOUNT_TYPES, master.ACCOUNT_CATEGORIES)
_GROUP_MASTERS = (master.COMMODITIES, master.PURCHASE_GROUPS, master.TAXONOMY)
_CODE_MASTERS = (master.PURCHASE_GROUPS, *_ACCOUNT_MASTERS)
# Match counts that fan out every line of a pair, and the verdicts from its master data lookups.
_PAIR_MATCH_COLUMNS = [
    source.n_matches for source in (master.COMMODITIES, *_CODE_MASTERS)
]
_PAIR_MASTER_VERDICTS = combine_verdicts(
    master.lookup_verdicts_sql(master.ACCOUNT_TYPES, *_GROUP_MASTERS),
    master.duplicate_verdict_sql(*_PAIR_MATCH_COLUMNS),
)


def validate(
    tables: Tables,
    firm: str = DEFAULT_FIRM,
    scope: DataFrame | None = None,
    *,
    sheet: DataFrame | None = None,
    by: Sequence[str] = (),
    with_codes: bool = False,
    ignore_case: bool = False,
) -> Validation:
    """Build the plan that validates a sheet against the master data in ``tables``.

    Only the company lookup runs eagerly; the sheet is read when a result is requested.

    Args:
        tables: the input tables by name.
        firm: the member firm whose posting rules apply.
        scope: the companies to expand over, in a ``bukrs`` column; defaults to ``scope_codes``.
        sheet: the lines to check; defaults to ``map_lines``. Must contain complete material groups.
        by: non-null columns of ``sheet`` that partition it into independently validated sheets.
        with_codes: also look up the ``CODES`` used by the export map and the full report.
        ignore_case: ignore case and trailing spaces when comparing strings.
    """
    sheet_df = tables["map_lines"] if sheet is None else sheet
    prepared_sheet = (
        CaseInsensitiveSheet(sheet_df, by) if ignore_case else Sheet(sheet_df, by)
    )
    masters = MasterData(tables, firm, ignore_case)
    scope_df = tables["scope_codes"] if scope is None else scope
    companies = get_companies_in_scope(tables, scope_df, ignore_case)
    lines = _check_firm_independent_rules(prepared_sheet, masters, with_codes)
    return Validation(prepared_sheet, masters, companies, with_codes, lines)


@dataclass(frozen=True)
class Validation:
    """A sheet's validation plan for one firm and company scope, created by ``validate``."""

    sheet: Sheet
    masters: MasterData
    companies: CompanyScope
    with_codes: bool
    firmless_lines: DataFrame

    def lines(self) -> DataFrame:
        """Return the distinct lines with the ``verdicts`` of checks 01 to 16.

        A line has multiple rows if its posting rules or looked-up codes differ. Each row
        represents ``weight`` report rows per company.
        """
        return self.sheet.as_shown(self._checked_lines())

    def tallies(self) -> DataFrame:
        """Return the lines with the verdicts of all checks and the matching ``n_entries`` count.

        The rows are not expanded, so summaries are built from this result.
        """
        return self.sheet.as_shown(
            self.companies.tally(self._checked_lines(), self.sheet.lookups)
        )

    def group_tallies(self) -> DataFrame:
        """Return ``tallies`` aggregated to a few rows per ``mg``, with ``verdicts`` and ``n_entries``.

        Each source line is counted in the ``n_lines`` of exactly one row.
        """
        sheet, masters = self.sheet, self.masters
        lines = masters.with_matches(
            sheet, sheet.distinct_lines(), master.ALLOWED_COMBOS
        )
        merge_input = prepare_merge_input(
            sheet, record(lines, _line_verdicts_sql())
        ).selectExpr("*", "n_lines AS weight")
        merge_input = replace(self, firmless_lines=merge_input)._checked_lines()
        merge_input = self.companies.with_entry_counts(merge_input, sheet.lookups)
        merged = check_merged_lines(sheet, merge_input, *ENTRY_COUNT_COLUMNS)
        merged = record(
            masters.with_merged_matches(sheet, merged, *_GROUP_MASTERS),
            _PAIR_MASTER_VERDICTS,
        )
        return sheet.as_shown(unpivot_by_ledger_verdict(merged)).selectExpr(
            *sheet.by,
            "mg",
            VERDICTS_COLUMN,
            "if(is_open OR n_open_entries = 0, n_lines, 0) AS n_lines",
            f"n_entries * {master.join_fanout_sql(*_PAIR_MATCH_COLUMNS)} AS n_entries",
        )

    def per_company(self, df: DataFrame) -> DataFrame:
        """Expand rows with a ``gl`` column across companies and add the verdict of check 17."""
        ledger = col("gl")
        keyed_df = df.withColumns(
            {
                "gl": normalize_for_comparison(ledger, self.sheet.ignore_case),
                "_gl": ledger,
            }
        )
        return self.companies.per_company(keyed_df, self.sheet.lookups).withColumn(
            "gl", col("_gl")
        )

    def lines_with_ledgers(self) -> DataFrame:
        """Return the checked lines after the final (ledger) join, before expansion."""
        return self.companies.per_block(self._checked_lines(), self.sheet.lookups)

    def clean_blocks(self, *columns: str) -> DataFrame:
        """Select ``columns`` from lines that pass checks 01 to 16, for ``companies.split_blocks``."""
        lines = self.sheet.as_shown(self.lines_with_ledgers()).filter(is_valid())
        block_cols = [
            name for name in ("block", "ledger_rows") if name in lines.columns
        ]
        return lines.selectExpr(*columns, *block_cols)

    def entries(self, with_counts: bool = False) -> Entries:
        """Run the checks eagerly, and optionally run the count checks concurrently.

        The unexpanded result is materialized so that multiple outputs can reuse it.
        """
        spark = self.sheet.stored.sparkSession
        with freeing_shuffles(spark):
            lines, count_checks = run_concurrently(
                spark,
                lambda: materialize(self.lines_with_ledgers(), "checked-lines"),
                lambda: self.count_checks().first() if with_counts else None,
            )
        return Entries(self, self.companies.slices(lines), count_checks)

    def count_checks(self) -> DataFrame:
        """Return the results of the sheet's fifteen count checks as a single row."""
        counts = compute_exact_counts(
            self.sheet.stored, ignore_case=self.sheet.ignore_case
        )
        return with_count_verdicts(counts).select(*COUNT_CHECKS)

    def share_between_firms(self) -> Validation:
        """Materialize the firm-independent check results so that ``for_firm`` can reuse them."""
        with freeing_shuffles(self.sheet.stored.sparkSession):
            return replace(
                self, firmless_lines=materialize(self.firmless_lines, "checked-lines")
            )

    def for_sheet(self, sheet_df: DataFrame, by: Sequence[str] = ()) -> Validation:
        """Apply the same rules and companies to another sheet of complete material groups."""
        sheet = type(self.sheet)(sheet_df, by)
        lines = _check_firm_independent_rules(sheet, self.masters, self.with_codes)
        return replace(self, sheet=sheet, firmless_lines=lines)

    def for_firm(self, firm: str, scope: DataFrame) -> Validation:
        """Apply another firm's rules and companies to the same sheet."""
        companies = get_companies_in_scope(
            self.masters.tables, scope, self.sheet.ignore_case
        )
        return replace(
            self, masters=replace(self.masters, firm=firm), companies=companies
        )

    def _checked_lines(self) -> DataFrame:
        lines = check_posting_rules(
            self.sheet, self.firmless_lines, build_rule_index(self.masters)
        )
        lines = record(
            lines, master.duplicate_verdict_sql(master.POSTING_RULES.n_matches)
        )
        weight_sql = master.join_fanout_sql("weight", master.POSTING_RULES.n_alike)
        # Keep the salt column so that the ledger master join reuses the shuffle from check 15.
        retained_cols = {*self.firmless_lines.columns, salt_column_name(["gl"])} - {
            "weight"
        }
        output_cols = [name for name in lines.columns if name in retained_cols]
        return lines.selectExpr(*output_cols, f"{weight_sql} AS weight")


@dataclass(frozen=True)
class Entries:
    """Report entries: one per line and company, including duplicates.

    Each entry has ``bukrs``, the six sheet columns, all ``verdicts`` and any looked-up ``CODES``.
    The remaining columns are intermediates from the expansion. Passing an ``order`` over the sheet
    columns sorts the entries by company and then by those expressions.
    """

    validation: Validation
    slices: DataFrame
    count_checks: Row | None

    def all(self) -> DataFrame:
        """Return all entries."""
        return self._shown(self.validation.companies.entries(self.slices))

    def valid(self) -> DataFrame:
        """Return the entries that pass all seventeen checks."""
        return self._shown(self.validation.companies.valid_entries(self.slices))

    def failing(self, order: Sequence[Column] = ()) -> DataFrame:
        """Return the entries that fail at least one check."""
        return self.validation.companies.failing_entries(
            self._shown(self.slices), order
        )

    def with_matched_ledger(self, order: Sequence[Column] = ()) -> DataFrame:
        """Return all entries with the two codes from the matching ledger master row."""
        companies = self.validation.companies
        sheet = self.validation.sheet
        if not sheet.ignore_case:
            return companies.entries(self.slices, order).withColumns(
                matched_ledger_columns()
            )
        slices = companies.with_ledger_spellings(self.slices, sheet.lookups)
        return companies.entries(self._shown(slices), order).withColumns(
            master_ledger_columns()
        )

    def _shown(self, entries: DataFrame) -> DataFrame:
        return self.validation.sheet.as_shown(entries)


def _check_firm_independent_rules(
    sheet: Sheet, masters: MasterData, with_codes: bool
) -> DataFrame:
    """Return the distinct lines with all verdicts that do not depend on the posting rules."""
    lines = sheet.as_compared(
        masters.with_matches(sheet, sheet.distinct_lines(), master.ALLOWED_COMBOS)
    )
    lines = lines.withColumn("of_line", expr(_line_verdicts_sql()))
    lines = record(
        sheet.join_pairs(lines, _check_pairs(sheet, masters, with_codes)), "of_line"
    )
    output_cols = [
        *LINE_COLUMNS,
        *sheet.carried,
        VERDICTS_COLUMN,
        *(CODES if with_codes else ()),
    ]
    return lines.selectExpr(*output_cols, "n_lines * weight AS weight")


def _line_verdicts_sql() -> str:
    """Build SQL for a distinct line's flag, allowed-combination and duplicate verdicts."""
    count_based_verdicts = master.lookup_verdicts_sql(
        master.ALLOWED_COMBOS
    ), master.duplicate_verdict_sql("n_equal")
    return combine_verdicts(flag_verdicts_sql(), *count_based_verdicts)


def _check_pairs(sheet: Sheet, masters: MasterData, with_codes: bool) -> DataFrame:
    """Return each (group, account) pair with the verdicts, codes and ``weight`` its lines share."""
    fanout_cols = _PAIR_MATCH_COLUMNS
    output_cols = [*sheet.by, "mg", "ac", VERDICTS_COLUMN]

    pairs = compute_pair_verdicts(sheet)
    pairs = with_group_verdicts(sheet, with_pair_verdicts(pairs), pairs)
    pairs = pairs.withColumn("account_key", sheet.account_key())
    if with_codes:
        pairs = masters.with_matches(sheet, pairs, master.COMMODITIES)
        pairs = masters.with_values(
            sheet, masters.with_taxonomy_code(sheet, pairs), *_CODE_MASTERS
        )
        fanout_cols = [
            master.COMMODITIES.n_matches,
            *[source.n_alike for source in _CODE_MASTERS],
        ]
        output_cols += CODES
    else:
        pairs = masters.with_matches(sheet, pairs, *_GROUP_MASTERS, *_ACCOUNT_MASTERS)
    pairs = record(pairs, _PAIR_MASTER_VERDICTS)
    return pairs.selectExpr(
        *output_cols, f"{master.join_fanout_sql(*fanout_cols)} AS weight"
    )
