"""Checks 07 to 12, evaluated over all lines of a material group or a group-account pair.

Pair verdicts are derived from a few sums, minima and maxima, and group verdicts from the pair
verdicts. These aggregates combine map-side, so even a very large catch-all group causes no task
skew, and the same aggregates can be kept as streaming state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    row_number,
    when,
)

from ledgergate.checks.sheet import Sheet
from ledgergate.functions import verdicts
from ledgergate.functions.flags import flags_as_words, is_yes, is_yes_or_no
from ledgergate.functions.verdicts import VERDICTS_COLUMN, Check, get_bitmask
from ledgergate.operators.partitioning import repartition_by_input_size
from ledgergate.sources.tables import LINE_COLUMNS

PAIR_KEY = ["mg", "ac"]
GROUP_CHECKS = (verdicts.SINGLE_PREFERRED, verdicts.SOME_PREFERRED)
PAIR_CHECKS = (
    verdicts.CONSISTENT_PREFERENCE,
    verdicts.CONSISTENT_AMOUNT,
    verdicts.SINGLE_DEFAULT,
    verdicts.UNIQUE_LEDGER,
)
DUPLICATE_LEDGER_FAULT = verdicts.UNIQUE_LEDGER.fault("repeated")

# The aggregates used to evaluate a pair.
_PAIR_AGGREGATES = {
    **{
        f"{agg_func}_{flag}": f"{agg_func}(if(dflt IS NULL, NULL, {flag}))"
        for flag in ("preferred", "amt_rec")
        for agg_func in ("min", "max")
    },
    "n_defaults": "sum(dflt)",
    "is_preferred": "max(CASE preferred WHEN 'Yes' THEN true WHEN 'No' THEN false END)",
}
_PREFERENCE_VERDICT_SQL = f"of_pair & {verdicts.SOME_PREFERRED.mask}"
_IS_PREFERRED_ACCOUNT_SQL = f"{_PREFERENCE_VERDICT_SQL} = 0 AND ac IS NOT NULL"


def normalize_pair_flags(lines: DataFrame) -> DataFrame:
    """Normalize ``preferred`` to Yes/No, and ``dflt`` to 1, 0 or null if it is invalid."""
    numeric_default = when(is_yes_or_no("dflt"), is_yes("dflt").cast("long"))
    return flags_as_words(lines).withColumn("dflt", numeric_default)


def pair_verdicts() -> Column:
    """Return the aggregate expression for a pair's verdicts of checks 08 to 11, as ``of_pair``.

    Expects rows from ``normalize_pair_flags``. Checks 09 to 11 consider only lines with a valid
    ``dflt``; if there are none, 09 to 12 are unevaluated. Check 08 is evaluated as if the pair
    were the whole group.
    """
    return expr(f"{_pair_verdicts_sql(_PAIR_AGGREGATES)} AS of_pair")


def compute_group_verdicts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``of_pair`` into each group's verdicts of checks 07 and 08, as ``of_group``."""
    verdicts_sql = _group_verdicts_sql(
        f"count_if({_IS_PREFERRED_ACCOUNT_SQL})", f"min({_PREFERENCE_VERDICT_SQL})"
    )
    return pairs.groupBy(*by, "mg").agg(expr(f"{verdicts_sql} AS of_group"))


def compute_pair_verdicts(sheet: Sheet, with_ledgers: bool = True) -> DataFrame:
    """Return one row per pair, including null keys, with checks 08 to 12 in ``of_pair``.

    Spark uses sort-based aggregation for strings, so lines are first pre-aggregated to each pair's
    few distinct flag values. If ``with_ledgers`` is false, check 12 and its pass over the ledgers
    are skipped.
    """
    group_keys = [*sheet.by, *PAIR_KEY]
    normalized = normalize_pair_flags(sheet.lines)
    flags = normalized.groupBy(
        *group_keys, "preferred", "amt_rec", expr("dflt IS NULL AS is_unjudged")
    ).agg(F.sum("dflt").alias("dflt"), lit(0).cast("long").alias("of_ledgers"))
    if with_ledgers:
        ledger_counts = (
            normalized.dropna(subset=["gl", "dflt"]).groupBy(*group_keys, "gl").count()
        )
        duplicates = ledger_counts.filter("count > 1").selectExpr(
            *group_keys, f"{DUPLICATE_LEDGER_FAULT}L AS of_ledgers"
        )
        flags = flags.unionByName(duplicates, allowMissingColumns=True)
    pairs = flags.groupBy(*group_keys).agg(
        pair_verdicts(), F.max("of_ledgers").alias("of_ledgers")
    )
    return pairs.selectExpr(*group_keys, "of_pair | of_ledgers AS of_pair")


def with_group_verdicts(sheet: Sheet, df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Record checks 07 and 08 on rows with an ``mg``, using ``compute_pair_verdicts`` output."""
    # A plain filter on mg would be pushed down to the scan and prevent reuse of the pair shuffles.
    # Set mg to null for passing groups instead, so the null filter drops them too.
    failing_groups = compute_group_verdicts(pairs, sheet.by).withColumn(
        "mg", expr("if(of_group <> 0, mg, NULL)")
    )
    df = sheet.lookups.join(
        df, failing_groups.filter("mg IS NOT NULL"), ["mg"], also_on=sheet.by
    )
    return verdicts.record(df, _inherited_faults_sql("of_group", ["mg"], GROUP_CHECKS))


def with_pair_verdicts(df: DataFrame) -> DataFrame:
    """Record checks 09 to 12 from each row's ``of_pair``, where null means the pair passed."""
    return verdicts.record(df, _inherited_faults_sql("of_pair", PAIR_KEY, PAIR_CHECKS))


def check_groups(sheet: Sheet, lines: DataFrame) -> DataFrame:
    """Record on each line whether its group has exactly one preferred account (07 and 08)."""
    return with_group_verdicts(
        sheet, lines, compute_pair_verdicts(sheet, with_ledgers=False)
    )


def check_pairs(sheet: Sheet, lines: DataFrame, with_ledgers: bool = True) -> DataFrame:
    """Record checks 09 to 12 on each line, as evaluated by ``compute_pair_verdicts``."""
    failing_pairs = compute_pair_verdicts(sheet, with_ledgers).filter(
        f"of_pair & {get_bitmask(PAIR_CHECKS)}L <> 0"
    )
    return with_pair_verdicts(sheet.join_pairs(lines, failing_pairs))


def prepare_merge_input(sheet: Sheet, lines: DataFrame) -> DataFrame:
    """Project distinct lines with ``verdicts`` to the columns that ``check_merged_lines`` needs.

    Duplicate ledgers within a pair are flagged here, while each combination's lines are co-located.
    """
    ledger_window = Window.partitionBy("combo", *sheet.by, *PAIR_KEY, "gl")
    is_evaluated_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (*PAIR_KEY, "gl", "dflt")
    )
    n_evaluated = expr(f"sum(if({is_evaluated_sql}, n_lines, 0))").over(ledger_window)
    normalized = normalize_pair_flags(sheet.showing_only(lines, "mg")).withColumn(
        "n_judged", n_evaluated
    )
    normalized = verdicts.record(
        normalized, verdicts.UNIQUE_LEDGER.verdict(repeated="n_judged > 1")
    )
    return normalized.select(*sheet.carried, *LINE_COLUMNS, VERDICTS_COLUMN, "n_lines")


def check_merged_lines(sheet: Sheet, lines: DataFrame, *sum_columns: str) -> DataFrame:
    """Record checks 07 to 12 on ``prepare_merge_input`` rows, for results without line detail.

    A pair's lines with equal flags and verdicts are merged, summing ``n_lines`` and ``sum_columns``.
    Even a catch-all group then has only a few rows per account, so the rows are repartitioned by
    ``mg`` and evaluated with window functions. This avoids joining lines back to their pairs.
    """
    group_keys = [*sheet.carried, *PAIR_KEY, "preferred", "amt_rec", VERDICTS_COLUMN]
    sums = [F.sum(name).alias(name) for name in ("n_lines", *sum_columns)]
    merged = lines.groupBy(*group_keys, expr("dflt IS NULL AS is_unjudged")).agg(
        expr("sum(dflt * n_lines) AS dflt"), *sums
    )
    group_window = Window.partitionBy(*sheet.by, "mg")
    pair_window = Window.partitionBy(*sheet.by, *PAIR_KEY)
    pair_aggregates = _PAIR_AGGREGATES | {
        "of_ledgers": f"max({VERDICTS_COLUMN} & {DUPLICATE_LEDGER_FAULT}L)"
    }
    group_aggregates = {
        "n_preferred": f"count_if({_IS_PREFERRED_ACCOUNT_SQL} AND row_no = 1)",
        "best_preference": f"min({_PREFERENCE_VERDICT_SQL})",
    }
    df = (
        repartition_by_input_size(merged, "mg")
        .withColumns(
            {name: expr(sql).over(pair_window) for name, sql in pair_aggregates.items()}
        )
        .withColumn("row_no", row_number().over(pair_window.orderBy(lit(0))))
        .selectExpr(
            "*",
            f"{_pair_verdicts_sql({name: name for name in pair_aggregates})} | of_ledgers AS of_pair",
        )
        .withColumns(
            {
                name: expr(sql).over(group_window)
                for name, sql in group_aggregates.items()
            }
        )
        .selectExpr("*", f"{_group_verdicts_sql(*group_aggregates)} AS of_group")
    )
    df = verdicts.record(
        with_pair_verdicts(df), _inherited_faults_sql("of_group", ["mg"], GROUP_CHECKS)
    )
    return df.select(
        *sheet.carried, *PAIR_KEY, VERDICTS_COLUMN, "n_lines", *sum_columns
    )


def compute_group_stats(lines: DataFrame) -> DataFrame:
    """Compute the statistics behind checks 07 and 08, one row per material group."""
    account_stats = (
        lines.filter("mg IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("n_lines"),
            count_if(is_yes_or_no("preferred")).alias("n_flagged"),
            count_if(is_yes("preferred")).alias("n_preferred"),
        )
    )
    return account_stats.groupBy("mg").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_flagged").alias("n_flagged_lines"),
        F.sum("n_preferred").alias("n_preferred_lines"),
        count("ac").alias("n_accounts"),
        expr("count(ac) FILTER (WHERE n_preferred > 0)").alias("n_preferred_accounts"),
    )


def compute_pair_stats(lines: DataFrame) -> DataFrame:
    """Compute the statistics behind checks 09 to 12, one row per pair with evaluated lines."""
    evaluated_lines = flags_as_words(
        lines.dropna(subset=PAIR_KEY).filter(is_yes_or_no("dflt"))
    )
    flag_stats = (
        evaluated_lines.select(*PAIR_KEY, "preferred", "amt_rec")
        .distinct()
        .groupBy(*PAIR_KEY)
        .agg(
            count_distinct("preferred").alias("n_preferred_values"),
            count_distinct("amt_rec").alias("n_amt_rec_values"),
        )
    )
    ledger_stats = evaluated_lines.groupBy(*PAIR_KEY).agg(
        count("*").alias("n_lines"),
        count_if(is_yes("dflt")).alias("n_defaults"),
        count("gl").alias("n_ledger_lines"),
        count_distinct("gl").alias("n_ledgers"),
    )
    return ledger_stats.join(flag_stats, PAIR_KEY).select(
        *PAIR_KEY,
        "n_lines",
        "n_preferred_values",
        "n_amt_rec_values",
        "n_defaults",
        "n_ledger_lines",
        "n_ledgers",
    )


def _pair_verdicts_sql(aggregates: Mapping[str, str]) -> str:
    """Build SQL for a pair's checks 08 to 11, given SQL for each of the ``_PAIR_AGGREGATES``."""

    def build_consistency_sql(check: Check, flag: str) -> str:
        min_sql = aggregates[f"min_{flag}"]
        max_sql = aggregates[f"max_{flag}"]
        return check.verdict(
            unknown=f"{min_sql} IS NULL", contradicts=f"{min_sql} <> {max_sql}"
        )

    n_defaults = aggregates["n_defaults"]
    is_preferred = aggregates["is_preferred"]
    evaluated_sql = verdicts.combine_verdicts(
        build_consistency_sql(verdicts.CONSISTENT_PREFERENCE, "preferred"),
        build_consistency_sql(verdicts.CONSISTENT_AMOUNT, "amt_rec"),
        verdicts.SINGLE_DEFAULT.verdict(
            none=f"{n_defaults} = 0", several=f"{n_defaults} > 1"
        ),
    )
    preference_sql = verdicts.SOME_PREFERRED.verdict(
        none=f"NOT {is_preferred}", unjudged=f"{is_preferred} IS NULL"
    )
    pair_checks_sql = f"if({n_defaults} IS NULL, {_unevaluated_fault_bits(PAIR_CHECKS)}L, {evaluated_sql})"
    return verdicts.combine_verdicts(pair_checks_sql, preference_sql)


def _group_verdicts_sql(n_preferred: str, best_preference: str) -> str:
    """Build SQL for a group's verdicts of checks 07 and 08."""
    single_preferred_sql = verdicts.SINGLE_PREFERRED.verdict(
        unjudged=f"{best_preference} > 0",
        unknown=f"{n_preferred} = 0",
        several=f"{n_preferred} > 1",
    )
    # For check 08, a group takes its best pair verdict: a pass, then "none", then "unjudged".
    return verdicts.combine_verdicts(single_preferred_sql, best_preference)


def _unevaluated_fault_bits(checks: Sequence[Check]) -> int:
    return sum(check.fault("unjudged") for check in checks)


def _inherited_faults_sql(
    faults_column: str, key_columns: Sequence[str], checks: Sequence[Check]
) -> str:
    """Build SQL for the faults a row inherits from its group or pair; null keys are unevaluated."""
    has_null_key_sql = " OR ".join(f"{name} IS NULL" for name in key_columns)
    return f"if({has_null_key_sql}, {_unevaluated_fault_bits(checks)}L, coalesce({faults_column} & {get_bitmask(checks)}L, 0L))"
