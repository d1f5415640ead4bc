"""Check 15: the member firm's posting rules allow payables and projects on the line's ledger.

A rule applies to the ledger in its ``gl_from`` column. A null bound could match any ledger, so a
ledger without a rule is reported as missing only if it is absent from a bound column that contains
no nulls. Otherwise its outcome is unknown.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline_outer, posexplode_outer

from ledgergate.checks.masters import POSTING_RULES, MasterData
from ledgergate.checks.sheet import Sheet
from ledgergate.functions.verdicts import (
    POSTING_RULE,
    VERDICTS_COLUMN,
    outcome_columns,
    record,
)

# Cumulative uncertainty levels, which decide when a ledger without a rule is reported as unknown:
# null ledgers if the firm has any rules, also ledgers in gl_to if gl_from contains a null, and all
# ledgers if both bound columns contain nulls.
_NULL_LEDGER, _RULE_END, _ANY_LEDGER = 1, 2, 3
_RULE_UNCERTAINTY_SQL = f"""CASE WHEN count(*) = 0 THEN 0
                  WHEN count(gl_from) = count(*) THEN {_NULL_LEDGER}
                  WHEN count(gl_to) = count(*) THEN {_RULE_END}
                  ELSE {_ANY_LEDGER} END AS doubt"""


def _rule_verdict_sql() -> str:
    """Return SQL for a rule's verdict on its ``gl_from`` ledger."""
    return POSTING_RULE.verdict(
        is_range="gl_to <> gl_from",
        unknown="gl_to IS NULL OR ap <> 'X'",
        neither="ap IS NULL AND proj IS NULL",
        no_payables="ap IS NULL",
        no_projects="proj IS NULL",
    )


def _no_rule_verdict_sql(uncertainty_threshold: int | str) -> str:
    """Return SQL for the verdict of a ledger with no rule. Requires the firm's ``doubt`` column."""
    return POSTING_RULE.verdict(
        unknown=f"doubt >= {uncertainty_threshold}", missing="true"
    )


def _aggregate_rules_by_ledger(rules: DataFrame, *by: str) -> DataFrame:
    """Aggregate rules to one row per ledger that appears in ``gl_from`` or ``gl_to``.

    ``answers`` lists the distinct verdicts of the rules that start at the ledger, each with its
    rule count. It is empty for ledgers that appear only in ``gl_to``.
    """
    range_starts = rules.selectExpr(
        *by, "gl_from AS gl", f"{_rule_verdict_sql()} AS verdict"
    )
    range_ends = rules.filter("NOT gl_to <=> gl_from").selectExpr(*by, "gl_to", "NULL")
    verdict_counts_sql = ", ".join(
        f"struct({verdict}L AS rule_verdict, count_if(verdict = {verdict}L) AS {POSTING_RULES.n_alike})"
        for verdict in (0, *map(POSTING_RULE.fault, POSTING_RULE.faults))
    )
    return (
        range_starts.union(range_ends)
        .filter("gl IS NOT NULL")
        .groupBy(*by, "gl")
        .agg(
            count("verdict").alias(POSTING_RULES.n_matches),
            expr(f"array({verdict_counts_sql}) AS answers"),
        )
        .withColumn(
            "answers",
            expr(f"filter(answers, answer -> answer.{POSTING_RULES.n_alike} > 0)"),
        )
    )


class PostingRuleIndex(NamedTuple):
    """Lookup tables for a firm's rules: verdicts by ledger and a single-row uncertainty level."""

    ledgers: DataFrame
    doubt: DataFrame


def build_rule_index(
    masters: MasterData, one_row_per_ledger: bool = False
) -> PostingRuleIndex:
    """Build the lookup index for a firm's posting rules.

    With ``one_row_per_ledger``, keep a single verdict per ledger, preferring a failing one.
    """
    rules = masters.rules()
    ledgers = _aggregate_rules_by_ledger(rules)
    if one_row_per_ledger:
        ledgers = ledgers.withColumn("answers", expr("array(array_max(answers))"))
    first_verdict = expr("get(answers, 0).rule_verdict AS first_verdict")
    ledgers = ledgers.select(
        "gl", POSTING_RULES.n_matches, first_verdict, inline_outer("answers")
    )
    return PostingRuleIndex(ledgers, rules.selectExpr(_RULE_UNCERTAINTY_SQL))


def check_posting_rules(
    sheet: Sheet, lines: DataFrame, rule_index: PostingRuleIndex
) -> DataFrame:
    """Apply check 15, returning one row per line and distinct verdict of its ledger's rules.

    Adds ``POSTING_RULES.n_matches`` (the number of matching rules) and ``POSTING_RULES.n_alike``
    (the number with that verdict). If ``n_lines`` is present, it is set to 0 on all but the first
    row of each line to avoid double counting.
    """
    lines = sheet.lookups.join(lines, rule_index.ledgers, ["gl"]).withColumn(
        "doubt", rule_index.doubt.scalar()
    )
    if "n_lines" in lines.columns:
        adjusted_count = expr("if(rule_verdict <=> first_verdict, n_lines, 0)")
        lines = lines.withColumn("n_lines", adjusted_count)
    lines = lines.drop("first_verdict")
    uncertainty_threshold = f"""CASE WHEN gl IS NULL THEN {_NULL_LEDGER}
                             WHEN {POSTING_RULES.n_matches} = 0 THEN {_RULE_END}
                             ELSE {_ANY_LEDGER} END"""
    return record(
        lines, f"coalesce(rule_verdict, {_no_rule_verdict_sql(uncertainty_threshold)})"
    )


def count_outcomes_by_firm(lines: DataFrame, posting_rules: DataFrame) -> DataFrame:
    """Count rows and ledgers by firm and check 15 outcome.

    To avoid cross joining lines with firms, each firm starts from a baseline of the sheet's totals
    that assumes no rule matches. Only the ledgers its rules reference are then joined to adjust it.
    """
    rules = posting_rules.filter("firm IS NOT NULL")
    line_counts = lines.groupBy("gl").agg(count("*").alias("n_lines"))
    matched_counts = (
        _aggregate_rules_by_ledger(rules, "firm")
        .join(line_counts, "gl")
        .select(
            "firm", "n_lines", posexplode_outer("answers").alias("position", "answer")
        )
        .groupBy("firm", "answer.rule_verdict")
        .agg(
            expr(
                f"sum(n_lines * coalesce(answer.{POSTING_RULES.n_alike}, 1)) AS n_rows"
            ),
            expr("count(*) AS n_ledgers"),
            expr("sum(if(position > 0, 0, n_lines)) AS n_lines_once"),
            expr("sum(if(position > 0, 0, 1)) AS n_ledgers_once"),
        )
    )
    firms = rules.groupBy("firm").agg(expr(_RULE_UNCERTAINTY_SQL))
    sheet_totals = line_counts.selectExpr("""struct(count(gl) AS n_ledgers,
                  sum(if(gl IS NULL, 0, n_lines)) AS n_lines,
                  sum(if(gl IS NULL, n_lines, 0)) AS n_null_lines)""")

    no_rule_sql = _no_rule_verdict_sql(_ANY_LEDGER)
    baseline_sql = f"""stack(2,
        {no_rule_sql}, sheet.n_lines, sheet.n_ledgers,
        {_no_rule_verdict_sql(_NULL_LEDGER)}, sheet.n_null_lines, 0L)"""
    adjustments_sql = f"""stack(2,
        {no_rule_sql}, -n_lines_once, -n_ledgers_once,
        coalesce(rule_verdict, {_no_rule_verdict_sql(_RULE_END)}), n_rows, n_ledgers)"""
    return (
        firms.withColumn("sheet", sheet_totals.scalar())
        .selectExpr("firm", f"{baseline_sql} AS ({VERDICTS_COLUMN}, n_rows, n_ledgers)")
        .union(matched_counts.join(firms, "firm").selectExpr("firm", adjustments_sql))
        .groupBy("firm", VERDICTS_COLUMN)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_ledgers").alias("n_ledgers"))
        .filter("n_rows > 0")
        .select("firm", *outcome_columns(POSTING_RULE), "n_rows", "n_ledgers")
    )
