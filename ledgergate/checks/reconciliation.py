"""Reconcile the count checks with the row checks to confirm that neither missed an error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ledgergate.checks import masters as master
from ledgergate.checks.counts import compute_exact_counts, with_count_verdicts
from ledgergate.checks.groups import (
    GROUP_CHECKS,
    check_merged_lines,
    prepare_merge_input,
)
from ledgergate.checks.masters import MasterData
from ledgergate.checks.sheet import Sheet
from ledgergate.functions import verdicts
from ledgergate.sources.workspace import materialize

# Maps each count check that produces a verdict to the row checks that detect the same error.
ROW_CHECKS_BY_COUNT_CHECK = {
    3: (verdicts.UNIQUE_LINE,),
    7: (verdicts.CONSISTENT_PREFERENCE,),
    9: (verdicts.CONSISTENT_AMOUNT,),
    12: GROUP_CHECKS,
    13: (verdicts.UNIQUE_LEDGER,),
    15: (verdicts.SINGLE_DEFAULT,),
}


def reconcile(sheet: Sheet, masters: MasterData) -> DataFrame:
    """Return one row per count verdict, with the number of lines its row checks flagged.

    ``status`` shows whether the count check, the row checks, both or neither found an error.
    """
    flagged_counts = (
        _run_row_checks(sheet, masters)
        .agg(
            *[
                F.sum(when(verdicts.fails_any(*checks), col("n_lines"))).alias(
                    f"v{check_no:02}"
                )
                for check_no, checks in ROW_CHECKS_BY_COUNT_CHECK.items()
            ]
        )
        .fillna(0)
    )
    count_verdicts = with_count_verdicts(
        compute_exact_counts(sheet.stored, ignore_case=sheet.ignore_case)
    )
    status_sql = """CASE WHEN verdict = '' THEN if(n_flagged = 0, 'clean', 'rows_only')
                     ELSE if(n_flagged = 0, 'counts_only', 'both') END"""
    return (
        _unpivot_count_checks(count_verdicts, "verdict")
        .join(_unpivot_count_checks(flagged_counts, "n_flagged"), "count_check")
        .withColumn("status", expr(status_sql))
    )


def _run_row_checks(sheet: Sheet, masters: MasterData) -> DataFrame:
    """Run checks 06 to 12. Each result row represents ``n_lines`` source lines."""
    lines = verdicts.record(
        sheet.distinct_lines(), master.duplicate_verdict_sql("n_equal")
    )
    # Only ledgers with multiple rules cause join fan-out. Materialize them to get accurate size
    # statistics, so they can be broadcast if small enough.
    rule_count_col = master.POSTING_RULES.n_matches
    multi_rule_ledgers = materialize(
        masters.match_counts(master.POSTING_RULES).filter(f"{rule_count_col} > 1"),
        "ledgers",
    )
    merge_input = sheet.lookups.join(
        prepare_merge_input(sheet, lines), multi_rule_ledgers, ["gl"]
    )
    merged = check_merged_lines(
        sheet,
        verdicts.record(merge_input, master.duplicate_verdict_sql(rule_count_col)),
    )
    merged = masters.with_merged_matches(
        sheet, merged, master.COMMODITIES, master.PURCHASE_GROUPS
    )
    match_count_cols = [
        lookup.n_matches
        for lookup in master.FANOUT_LOOKUPS
        if lookup is not master.POSTING_RULES
    ]
    return verdicts.record(merged, master.duplicate_verdict_sql(*match_count_cols))


def _unpivot_count_checks(df: DataFrame, value_col: str) -> DataFrame:
    stack_args = ", ".join(
        f"{check_no}, v{check_no:02}" for check_no in ROW_CHECKS_BY_COUNT_CHECK
    )
    return df.selectExpr(
        f"stack({len(ROW_CHECKS_BY_COUNT_CHECK)}, {stack_args}) AS (count_check, {value_col})"
    )
