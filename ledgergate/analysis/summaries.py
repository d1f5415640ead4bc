"""Validation summaries. Entry counts come from weights, without expanding to one row per entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from ledgergate.functions import verdicts
from ledgergate.functions.codes import concat_with_hyphens, relation_id, remove_spaces
from ledgergate.functions.verdicts import (
    CHECKS,
    VERDICTS_COLUMN,
    failed_checks,
    fails_any,
    is_valid,
)
from ledgergate.plans.validation import Validation
from ledgergate.sources.workspace import materialize


def summarise_outcomes(validation: Validation) -> DataFrame:
    """Return the entry count, group count and share of all entries for each check and outcome."""
    check_verdicts = posexplode(
        array(*[expr(f"{VERDICTS_COLUMN} & {check.mask}L") for check in CHECKS])
    )
    outcome = array(*[check.outcome() for check in CHECKS])[col("position")]
    outcome_counts = (
        _count_entries_by_group(validation.group_tallies())
        .select("mg", "n_entries", check_verdicts.alias("position", "verdict"))
        # Each group's tallies are already in one partition, so this aggregation needs no shuffle.
        .groupBy("mg", "position", "verdict")
        .agg(F.sum("n_entries").alias("n_entries"))
        .groupBy("position", col("verdict").alias(VERDICTS_COLUMN))
        .agg(F.sum("n_entries").alias("n_entries"), count("mg").alias("n_groups"))
        .select(
            (col("position") + 1).alias("check_no"),
            coalesce(outcome, lit("(none)")).alias("outcome"),
            "n_entries",
            "n_groups",
        )
    )
    total_entries = F.sum("n_entries").over(Window.partitionBy("check_no"))
    return outcome_counts.withColumn("share", col("n_entries") / total_entries)


def rank_error_patterns(validation: Validation) -> DataFrame:
    """Rank combinations of failed checks, with their cumulative share of invalid entries."""
    patterns = (
        _count_entries_by_group(validation.group_tallies().filter(~is_valid()))
        .groupBy(failed_checks().alias("failed_checks"))
        .agg(
            F.sum("n_entries").alias("n_entries"),
            count_distinct("mg").alias("n_groups"),
        )
    )
    # The 17 checks yield at most 2**17 patterns, so a single-partition window is safe.
    rank_window = Window.orderBy(desc("n_entries"), "failed_checks")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_share = F.sum("n_entries").over(rank_window) / F.sum("n_entries").over(
        unbounded_window
    )
    return patterns.select(
        "*",
        row_number().over(rank_window).alias("place"),
        running_share.alias("running_share"),
    )


def score_groups(validation: Validation) -> DataFrame:
    """Return entry counts, failed checks and readiness status for each material group."""
    group_cols = [*validation.sheet.by, "mg"]
    scores = (
        validation.group_tallies()
        .filter("mg IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_entries").alias("n_entries"),
            F.sum(when(is_valid(), col("n_entries")).otherwise(0)).alias("n_valid"),
            bit_or(VERDICTS_COLUMN).alias(VERDICTS_COLUMN),
        )
    )
    status_sql = "CASE n_valid WHEN n_entries THEN 'ready' WHEN 0 THEN 'blocked' ELSE 'partial' END"
    return scores.select(
        *group_cols,
        "n_lines",
        "n_entries",
        "n_valid",
        failed_checks().alias("failed_checks"),
        expr(status_sql).alias("status"),
    )


def score_companies(validation: Validation, scope: DataFrame) -> DataFrame:
    """Count each company's valid entries and those blocked only by its ledger master data.

    ``in_scope`` indicates whether the company is listed in ``scope``.
    """
    ledger_counts = (
        validation.lines()
        .groupBy("gl")
        .agg(
            F.sum("weight").alias("n_all"),
            F.sum(when(is_valid(), col("weight")).otherwise(0)).alias("n_clean"),
        )
    )
    n_clean_entries = expr("n_clean * n_copies")
    scores = (
        validation.per_company(ledger_counts)
        .groupBy("bukrs")
        .agg(
            expr("sum(n_all * n_copies)").alias("n_entries"),
            F.sum(when(is_valid(), n_clean_entries)).alias("n_valid"),
            F.sum(when(~is_valid(), n_clean_entries)).alias("n_only_ledger"),
        )
    )
    in_scope_companies = scope.select("bukrs", lit(True).alias("listed")).distinct()
    return (
        validation.companies.codes()
        .join(in_scope_companies, "bukrs", "left")
        .join(scores, "bukrs", "left")
        .fillna(0)
        .selectExpr(
            "bukrs",
            "listed IS NOT NULL AS in_scope",
            "n_entries",
            "n_valid",
            "n_only_ledger",
            "try_divide(n_valid, n_entries) AS valid_share",
        )
    )


def rank_blocking_fixes(validation: Validation, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` master data issues, ranked by how many entries each alone blocks."""
    check_codes = (
        (verdicts.KNOWN_GROUP, col("mg")),
        (verdicts.KNOWN_ACCOUNT, remove_spaces("ac")),
        (verdicts.HAS_PURCHASE_GROUP, col("mg")),
        (verdicts.HAS_TAXONOMY, col("mg")),
        (verdicts.POSTING_RULE, col("gl")),
        (verdicts.ALLOWED_COMBO, concat_with_hyphens("mg", "gl")),
        (verdicts.OPEN_LEDGER, col("gl")),
    )
    sole_failure = coalesce(
        *[
            when(
                fails_any(check)
                & ~fails_any(*[other for other in CHECKS if other is not check]),
                struct(lit(check.number).alias("check_no"), code.alias("code")),
            )
            for check, code in check_codes
        ]
    )
    issues = materialize(
        validation.tallies()
        .select(inline(array(sole_failure)), "mg", "weight", "n_entries")
        .filter("check_no IS NOT NULL")
        .groupBy("check_no", "code")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            count_distinct("mg").alias("n_groups"),
            F.sum("weight").alias("weight"),
        ),
        "problems",
    )
    # A closed ledger is a separate issue in each company; expand it only after aggregating.
    is_closed_ledger = col("check_no") == verdicts.OPEN_LEDGER.number
    closed_ledgers = (
        validation.per_company(
            issues.filter(is_closed_ledger).withColumnRenamed("code", "gl")
        )
        .filter(fails_any(verdicts.OPEN_LEDGER))
        .select("check_no", relation_id(), expr("weight * n_copies"), "n_groups")
    )
    sort_cols = [desc("n_entries"), "check_no", "code"]
    top_issues = issues.filter(~is_closed_ledger).drop("weight").union(closed_ledgers)
    top_issues = top_issues.orderBy(*sort_cols).limit(top_n)
    return top_issues.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def resolve_defaults(validation: Validation) -> DataFrame:
    """Resolve the preferred account and its default ledger for each company and material group."""
    default_cols = ["ac", "gl", "amt_rec", "account_type"]
    clean_blocks = validation.clean_blocks(
        "mg", *default_cols, "preferred = 'Yes' AND dflt = 'Yes' AS leads"
    )
    # Co-locate each group's lines so that its entries are partially aggregated before the shuffle.
    ledger_window = Window.partitionBy(
        "mg", "gl", *{"block"} & set(clean_blocks.columns)
    ).orderBy("ac")
    is_first = row_number().over(ledger_window) == 1
    clean_blocks = clean_blocks.repartitionByRange("mg", "gl").withColumn(
        "is_first", is_first
    )
    entries = validation.companies.split_blocks(
        materialize(clean_blocks, "clean")
    ).filter(is_valid())

    group_cols = ["bukrs", "mg"]
    return (
        entries.groupBy(*group_cols, "ac")
        .agg(count_if("is_first").alias("n_ledgers"))
        .groupBy(*group_cols)
        .agg(count("ac").alias("n_accounts"), F.sum("n_ledgers").alias("n_ledgers"))
        .join(
            entries.filter("leads").select(*group_cols, "leads", *default_cols),
            group_cols,
            "left",
        )
        .selectExpr(
            *group_cols,
            "leads IS NOT NULL AS resolved",
            *default_cols,
            "n_accounts",
            "n_ledgers",
        )
    )


def _count_entries_by_group(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("mg", VERDICTS_COLUMN).agg(
        F.sum("n_entries").alias("n_entries")
    )
