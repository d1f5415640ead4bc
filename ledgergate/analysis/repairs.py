"""Fix unambiguous data entry errors in a sheet and suggest corrections for unknown codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    lpad,
    nullif,
    struct,
    when,
)

from ledgergate.functions.codes import ascii_lower, ascii_upper, remove_spaces
from ledgergate.operators.lookup import SkewSafeJoiner
from ledgergate.operators.partitioning import with_source_partition
from ledgergate.operators.spelling import match_within_one_edit
from ledgergate.sources.tables import LINE_COLUMNS, Tables
from ledgergate.sources.workspace import materialize

PADDING_CHARS = " \t\u00a0"
LEDGER_DIGITS = 10

# Maps each code column in the sheet to the master table and column that list its valid values.
_REFERENCE_COLUMNS = {
    "mg": ("commodity_codes", "uniquename"),
    "gl": ("ledger_accounts", "saknr"),
    "ac": ("account_types", "name"),
}


def repair_lines(tables: Tables) -> DataFrame:
    """Normalize padding, flag values, code case and leading zeros, then deduplicate the lines.

    A code is only rewritten if that turns an unknown code into a known one. ``n_lines`` counts
    the source rows merged into each repaired line, and ``n_changed`` those that were modified.
    """
    cleaned_cols = {
        name: nullif(btrim(name, lit(PADDING_CHARS)), lit("")) for name in LINE_COLUMNS
    }
    for flag in ("preferred", "dflt", "amt_rec"):
        cleaned_cols[flag] = _normalize_flag(cleaned_cols[flag])
    lines = tables["map_lines"].withColumns(
        {**cleaned_cols, "stored": struct(*LINE_COLUMNS)}
    )
    lines = lines.select(
        *LINE_COLUMNS, (struct(*LINE_COLUMNS) != col("stored")).alias("changed")
    )

    joiner = SkewSafeJoiner(lines, [["mg"], ["gl"]], spread_by=LINE_COLUMNS)
    rewrites = {
        "mg": (col("mg").rlike("[a-z]"), ascii_upper("mg")),
        "gl": (length("gl") < LEDGER_DIGITS, lpad("gl", LEDGER_DIGITS, "0")),
    }
    repaired = with_source_partition(lines)
    for name, (condition, replacement) in rewrites.items():
        known_values = _get_known_values(tables, name)
        corrections = (
            lines.filter(condition)
            .select(name)
            .distinct()
            .join(known_values.toDF(name), name, "left_anti")
            .join(known_values.toDF("fixed"), replacement == col("fixed"))
        )
        repaired = (
            joiner.join(repaired, corrections, [name])
            .withColumns(
                {
                    name: coalesce("fixed", name),
                    "changed": expr("changed OR fixed IS NOT NULL"),
                }
            )
            .drop("fixed")
        )
    return repaired.groupBy(*LINE_COLUMNS).agg(
        count("*").alias("n_lines"), count_if("changed").alias("n_changed")
    )


def suggest_known_codes(tables: Tables) -> DataFrame:
    """Suggest the closest known value for each unknown group, ledger or account name.

    Candidates must be within an edit distance of 1, ignoring spaces and ASCII case.
    """
    known_values = reduce(
        DataFrame.union,
        [
            _get_known_values(tables, name).select(
                lit(name).alias("column_name"), "value"
            )
            for name in _REFERENCE_COLUMNS
        ],
    )
    is_account = col("column_name") == "ac"
    join_key = when(is_account, remove_spaces("value")).otherwise(col("value"))
    normalized_text = ascii_lower(remove_spaces("value")).alias("text")

    known_codes = known_values.select("column_name", join_key.alias("code")).distinct()
    unknown_codes = materialize(
        tables["map_lines"]
        .unpivot([], list(_REFERENCE_COLUMNS), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_lines"))
        .withColumn("code", join_key)
        .join(known_codes, ["column_name", "code"], "left_anti")
        .select(
            "column_name", col("value").alias("entered"), "n_lines", normalized_text
        ),
        "unknown-codes",
    )
    candidates = known_values.groupBy("column_name", normalized_text).agg(
        count("*").alias("n_values"), F.min("value").alias("value")
    )
    best_matches = (
        match_within_one_edit(unknown_codes, candidates, "column_name")
        .groupBy("column_name", "text")
        .agg(
            F.min(struct("distance", "value")).alias("best"),
            expr(
                "coalesce(sum(n_values) FILTER (WHERE distance = 0), sum(n_values)) AS n"
            ),
        )
    )
    return unknown_codes.join(best_matches, ["column_name", "text"], "left").selectExpr(
        "column_name",
        "entered",
        "n_lines",
        "best.distance",
        "coalesce(n, 0) AS n_candidates",
        "best.value AS suggestion",
    )


def _get_known_values(tables: Tables, sheet_col: str) -> DataFrame:
    table, master_col = _REFERENCE_COLUMNS[sheet_col]
    return tables[table].select(col(master_col).alias("value")).dropna().distinct()


def _normalize_flag(value: Column) -> Column:
    # Without the u flag, Java's case-insensitive regex matching applies to ASCII letters only.
    return (
        when(value.isin("Yes", "No"), value)
        .when(value.rlike(r"(?i)\A(1|yes)\z"), "Yes")
        .when(value.rlike(r"(?i)\A(0|no)\z"), "No")
        .otherwise(value)
    )
