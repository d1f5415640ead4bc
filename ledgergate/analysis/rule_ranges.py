"""Posting rule audits that, unlike check 15, treat each rule as a from-to range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from ledgergate.operators.intervals import join_overlapping_ranges, sum_covering_ranges


def compute_range_coverage(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rules covering each ledger in the sheet and report whether they permit posting."""
    ledgers = (
        lines.filter("gl IS NOT NULL").groupBy("gl").agg(count("*").alias("n_lines"))
    )
    count_cols = {
        "n_rules": lit(1),
        "n_ranges": expr("int(low <> high)"),
        "n_permitting": _is_posting_allowed().cast("int"),
    }
    status_sql = """CASE WHEN n_rules = 0 THEN 'uncovered'
                     WHEN n_permitting = n_rules THEN 'permitted'
                     WHEN n_permitting = 0 THEN 'refused'
                     ELSE 'conflict' END"""
    coverage = sum_covering_ranges(
        ledgers, "gl", _as_ranges(rules).withColumns(count_cols), list(count_cols)
    )
    return coverage.withColumn("status", expr(status_sql))


def find_range_conflicts(rules: DataFrame) -> DataFrame:
    """Return pairs of permitting and refusing rules within a firm whose ledger ranges overlap."""
    ranges = _as_ranges(rules)
    overlaps = join_overlapping_ranges(
        ranges.filter(_is_posting_allowed()),
        ranges.filter(~_is_posting_allowed()),
        "firm",
    )
    return overlaps.selectExpr(
        "firm",
        "left.low AS permit_from",
        "left.high AS permit_to",
        "right.low AS refuse_from",
        "right.high AS refuse_to",
        "greatest(left.low, right.low) AS overlap_from",
        "least(left.high, right.high) AS overlap_to",
    )


def _as_ranges(rules: DataFrame) -> DataFrame:
    return rules.withColumnsRenamed({"gl_from": "low", "gl_to": "high"})


def _is_posting_allowed() -> Column:
    return expr("ap <=> 'X' AND proj IS NOT NULL")
