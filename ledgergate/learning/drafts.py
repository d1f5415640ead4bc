"""Draft sheet lines for known material groups that are missing from the sheet.

A draft uses the ledgers from the group's allowed combinations. Each ledger is assigned the account
that other groups post it under, and the flag models predict the remaining columns. By construction,
a drafted group has one preferred account, and each of its accounts has one default ledger.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from ledgergate.functions.aggregates import argmax
from ledgergate.functions.codes import combo_group, combo_ledger
from ledgergate.functions.flags import is_yes
from ledgergate.learning import flags
from ledgergate.learning.flags import DEFAULT_LEDGER, PREFERRED_ACCOUNT
from ledgergate.learning.traits import FEATURE_COLUMNS, ledger_class, with_features
from ledgergate.operators.lookup import SkewSafeJoiner, skew_safe_join
from ledgergate.sources.parallel import map_concurrently
from ledgergate.sources.tables import LINE_COLUMNS, Tables
from ledgergate.sources.uploads import MAX_COLUMN_LENGTHS
from ledgergate.sources.workspace import materialize

# A context with fewer lines than this falls back to the next broader context.
MIN_SUPPORT = 20


def draft_lines(tables: Tables) -> DataFrame:
    """Draft lines for every group in the commodity master that has none.

    ``ledger_from`` is 'allowed combination' or, if the group has no combination yet, the peer
    context whose most common default ledger was used instead. ``account_from`` is the context the
    account was inferred from, and ``account_share`` is the fraction of its lines with that account.
    """
    steps = (
        _assign_ledger_accounts,
        flags.amount_cases,
        PREFERRED_ACCOUNT.cases,
        DEFAULT_LEDGER.cases,
    )
    spark = tables["map_lines"].sparkSession
    assignments, amount_cases, account_cases, ledger_cases = map_concurrently(
        spark, lambda step: step(tables), steps
    )

    drafts = flags.fit_amount_model(amount_cases).score(assignments, "p_yes")
    drafts = drafts.withColumn("amt_rec", expr("if(p_yes >= 0.5, 'Yes', 'No')"))
    for choice, cases in (
        (PREFERRED_ACCOUNT, account_cases),
        (DEFAULT_LEDGER, ledger_cases),
    ):
        predictions = choice.pick(choice.model(cases), assignments)
        flag = expr(f"if({choice.option} = predicted, 'Yes', 'No')")
        drafts = skew_safe_join(
            drafts, predictions, choice.unit, "inner", sample_from=assignments
        )
        drafts = drafts.withColumn(choice.flag, flag).drop("predicted")
    return drafts.select(*LINE_COLUMNS, "ledger_from", "account_from", "account_share")


def _assign_ledger_accounts(tables: Tables) -> DataFrame:
    """Return one row per missing group and ledger, with the account to post it under."""
    lines = tables["map_lines"].dropna(subset=["mg", "ac", "gl"])
    is_preferred_default = (is_yes("preferred") & is_yes("dflt")).alias("leads")
    examples = (
        with_features(lines, tables)
        .groupBy("ac", "gl", *FEATURE_COLUMNS, is_preferred_default)
        .count()
    )
    examples = materialize(examples, "examples").withColumn(
        "ledger_class", ledger_class()
    )

    ledgers = materialize(
        with_features(_get_allowed_ledgers(tables), tables), "wanted-ledgers"
    )
    ledger_contexts = {"segment": ["segment"], "purchase group": ["segment", "pg"]}
    imputed = _with_context_mode(
        ledgers.filter("gl IS NULL"), examples.filter("leads"), "gl", ledger_contexts
    )
    imputed = imputed.selectExpr(
        "mg", *FEATURE_COLUMNS, "habit.value AS gl", "habit.source AS ledger_from"
    )
    allowed = ledgers.dropna(subset="gl").selectExpr(
        "mg", *FEATURE_COLUMNS, "gl", "'allowed combination'"
    )

    account_contexts = {
        "ledger class": ["ledger_class"],
        "ledger class in segment": ["ledger_class", "segment"],
        "ledger": ["gl"],
    }
    ledgers = imputed.union(allowed).withColumn("ledger_class", ledger_class())
    assignments = _with_context_mode(
        ledgers, examples, "ac", account_contexts
    ).selectExpr(
        *imputed.columns,
        "habit.value AS ac",
        "habit.source AS account_from",
        "habit.share AS account_share",
    )
    return materialize(assignments.dropna(subset=["ac", "gl"]), "placed-ledgers")


def _get_allowed_ledgers(tables: Tables) -> DataFrame:
    """Return each missing group's well-formed allowed ledgers, or a null ``gl`` if it has none."""
    known_groups = (
        tables["commodity_codes"].selectExpr("uniquename AS mg").dropna().distinct()
    )
    mapped_groups = tables["map_lines"].select("mg").distinct()
    missing_groups = materialize(
        known_groups.join(mapped_groups, "mg", "left_anti"), "missing-groups"
    )
    combos = tables["allowed_combos"].select(
        combo_group("uniquename").alias("mg"), combo_ledger("uniquename").alias("gl")
    )
    valid_combos = combos.filter(
        col("gl").rlike(rf"\A\S{{1,{MAX_COLUMN_LENGTHS['gl']}}}\z")
    )
    allowed = materialize(
        skew_safe_join(valid_combos, missing_groups, ["mg"], "inner").distinct(),
        "allowed-ledgers",
    )
    unmatched_groups = missing_groups.join(
        allowed.select("mg").distinct(), "mg", "left_anti"
    )
    return allowed.union(unmatched_groups.selectExpr("mg", "NULL"))


def _with_context_mode(
    df: DataFrame,
    examples: DataFrame,
    value_col: str,
    contexts: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add ``habit``: the mode of ``value_col`` in the row's narrowest context with enough support.

    Examples are weighted by ``count``, the number of lines they represent. ``contexts`` are ordered
    from broad to narrow; the mode over all examples is the final fallback.
    """

    def compute_modes(source: str, context: Sequence[str]) -> DataFrame:
        mode = struct(
            argmax(value_col, "count").alias("value"),
            lit(source).alias("source"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        value_counts = examples.groupBy(*context, value_col).agg(
            F.sum("count").alias("count")
        )
        return value_counts.groupBy(*context).agg(
            mode.alias("narrower"), F.sum("count").alias("n")
        )

    result = df.withColumn("habit", compute_modes("whole sheet", []).drop("n").scalar())
    joiner = SkewSafeJoiner(df, list(contexts.values()), spread_by=df.columns)
    for source, context in contexts.items():
        supported_modes = compute_modes(source, context).filter(col("n") >= MIN_SUPPORT)
        result = joiner.join(result, supported_modes, context)
        result = result.select(
            *df.columns, coalesce("narrower", "habit").alias("habit")
        )
    return result
