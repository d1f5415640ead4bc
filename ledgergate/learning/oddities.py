"""Scoring valid lines by how far they stray from what other material groups do.

A line is looked at in three respects. In each, its oddness is log2 of how many times more groups
make the usual choice than make the line's own. A group counts once and never vouches for itself,
so a catch-all group cannot make its habits look normal.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from ledgergate.functions.aggregates import argmax
from ledgergate.functions.codes import remove_spaces
from ledgergate.functions.verdicts import is_valid
from ledgergate.learning.traits import MISSING_FEATURE, ledger_class, with_features
from ledgergate.operators.lookup import SkewSafeJoiner, skew_safe_join
from ledgergate.plans.validation import Validation
from ledgergate.sources.tables import LINE_COLUMNS
from ledgergate.sources.workspace import materialize

# A line is unusual from this score on: sixteen groups make the usual choice for each that doesn't.
ANOMALY_THRESHOLD = 4.0


class _AnomalyDimension(NamedTuple):
    """Among the lines that share a ``context``, which ``choice`` do groups make?"""

    name: str
    context: Sequence[str]
    choice: str
    reason: str

    @property
    def key(self) -> list[str]:
        return [*self.context, self.choice]


_LEDGER_DIMENSION = _AnomalyDimension(
    "by_ledger", ["gl"], "segment", "ledger belongs to other kinds of group"
)
_BROAD_DIMENSIONS = (
    _AnomalyDimension(
        "by_class", ["account"], "ledger_class", "ledger class is rare for the account"
    ),
    _AnomalyDimension(
        "by_amount",
        ["segment", "account"],
        "amt_rec",
        "receiving differs from the segment",
    ),
)


def score_lines(
    validation: Validation, unusual_from: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every line that is valid in some company by its oddest respect, named in ``reason``.

    ``n_alike`` other groups make the line's choice there, and ``n_usual`` the commonest one.
    """
    valid = validation.tallies().filter(is_valid()).select(*LINE_COLUMNS)
    valid = with_features(
        valid, validation.masters.tables, sample_from=validation.sheet.stored
    )
    features = {"account": remove_spaces("ac"), "ledger_class": ledger_class()}
    valid = materialize(valid.withColumns(features), "valid-lines")

    # Findings are few. Stored, they have their true size, and mostly reach the lines by broadcast.
    lone = skew_safe_join(
        _find_isolated_ledgers(valid),
        _find_rare_choices(valid, _LEDGER_DIMENSION),
        _LEDGER_DIMENSION.key,
        "inner",
        sample_from=valid,
    )
    lone = materialize(lone.select("mg", "gl", _LEDGER_DIMENSION.name), "odd-ledgers")
    scored = skew_safe_join(valid, lone, ["mg", "gl"])
    lookups = SkewSafeJoiner(
        valid, [respect.key for respect in _BROAD_DIMENSIONS], spread_by=LINE_COLUMNS
    )
    for respect in _BROAD_DIMENSIONS:
        odd = materialize(_find_rare_choices(valid, respect), "odd-choices")
        scored = lookups.join(scored, odd, respect.key)
    oddest = "greatest(by_class, by_amount, by_ledger) AS oddest"
    return (
        scored.selectExpr(*LINE_COLUMNS, oddest)
        .selectExpr(*LINE_COLUMNS, "coalesce(oddest.oddness, 0) AS score", "oddest.*")
        .drop("oddness")
        .withColumn("unusual", col("score") >= unusual_from)
    )


def _count_groups_by_choice(lines: DataFrame, respect: _AnomalyDimension) -> DataFrame:
    known = lines.filter(col(respect.choice) != MISSING_FEATURE)
    return known.groupBy(*respect.key).agg(count_distinct("mg").alias("n_groups"))


def _find_rare_choices(lines: DataFrame, respect: _AnomalyDimension) -> DataFrame:
    """The choices that fewer groups make than the commonest one in their context."""
    made = _count_groups_by_choice(lines, respect)
    usual = made.groupBy(*respect.context).agg(F.max("n_groups").alias("n_usual"))
    finding = struct(
        expr("log2((n_usual + 1) / n_groups) AS oddness"),
        lit(respect.reason).alias("reason"),
        expr("n_groups - 1 AS n_alike"),
        "n_usual",
    )
    return (
        skew_safe_join(made, usual, respect.context, "inner", sample_from=lines)
        .filter("n_groups < n_usual")
        .select(*respect.key, finding.alias(respect.name))
    )


def _find_isolated_ledgers(lines: DataFrame) -> DataFrame:
    """The ledgers that are their group's only one from the segment that mostly uses them.

    A group with several ledgers of a foreign segment is filed oddly, but not mapped wrongly.
    """
    home = argmax("segment", "n_groups").alias("home")
    homes = _count_groups_by_choice(lines, _LEDGER_DIMENSION).groupBy("gl").agg(home)
    used = lines.select("mg", "segment", "gl").distinct()
    return (
        skew_safe_join(used, homes, ["gl"], "inner", sample_from=lines)
        .groupBy("mg", "segment", "home")
        .agg(F.min("gl").alias("gl"), (count("*") == 1).alias("is_lone"))
        .filter("is_lone")
    )
