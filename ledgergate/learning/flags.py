"""Model the sheet's three flags to propose values where they are missing or conflicting.

Groups whose code ends in 0 or 5 form a holdout set. They are scored but never trained on, so the
accuracy of the proposals can be evaluated on every run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from ledgergate.functions.aggregates import argmax
from ledgergate.functions.flags import is_yes
from ledgergate.learning.rates import RateModel
from ledgergate.learning.traits import FEATURE_COLUMNS, with_features
from ledgergate.operators.lookup import skew_safe_join
from ledgergate.sources.tables import Tables
from ledgergate.sources.workspace import materialize

# Prior for a candidate not seen in training: a one-in-five chance of being selected.
UNSEEN_CANDIDATE_RATE = 0.2


def is_held_out() -> Column:
    """Return whether the row's group is in the holdout set."""
    return expr("right(mg, 1) IN ('0', '5')")


def amount_cases(tables: Tables) -> DataFrame:
    """Return each group-account pair with features and a Yes/No ``label``, null if ambiguous."""
    lines = tables["map_lines"].dropna(subset=["mg", "ac"])
    has_yes, has_no = (count_if(col("amt_rec") == value) > 0 for value in ("Yes", "No"))
    label = when(has_yes & ~has_no, "Yes").when(has_no & ~has_yes, "No")
    pairs = lines.groupBy("mg", "ac").agg(label.alias("label"))
    return materialize(with_features(pairs, tables, sample_from=lines), "amount-cases")


def fit_amount_model(cases: DataFrame) -> RateModel:
    """Fit the receive-by-amount probability by segment, account and purchase group."""
    labelled = cases.filter("label IS NOT NULL").withColumn(
        "won", col("label") == "Yes"
    )
    levels = (["segment"], ["segment", "ac"], ["segment", "ac", "pg"])
    return RateModel(labelled, levels, prior=0.5, strength=4)


def propose_receive_by_amount(tables: Tables) -> DataFrame:
    """Predict ``amt_rec`` for held-out pairs and pairs with a missing or conflicting value."""
    cases = amount_cases(tables).withColumn("held_out", is_held_out())
    model = fit_amount_model(cases.filter("NOT held_out"))
    return model.score(cases.filter("held_out OR label IS NULL"), "p_yes").selectExpr(
        "mg",
        "ac",
        "held_out",
        "label",
        "if(p_yes >= 0.5, 'Yes', 'No') AS predicted",
        "p_yes",
    )


@dataclass(frozen=True)
class ChoiceFlag:
    """A flag that selects one candidate value of column ``option`` per grouping key ``unit``."""

    unit: Sequence[str]
    option: str
    flag: str
    levels: Sequence[Sequence[str]]
    strength: float

    def cases(self, tables: Tables) -> DataFrame:
        """Return each unit's candidates with ``n_candidates`` and ``label``.

        The label is the flagged candidate, or null unless exactly one is flagged.
        """
        lines = tables["map_lines"].dropna(subset=[*self.unit, self.option])
        candidates = lines.groupBy(*self.unit, self.option).agg(
            (count_if(is_yes(self.flag)) > 0).alias("flagged")
        )
        label_sql = (
            f"if(count_if(flagged) = 1, min(if(flagged, {self.option}, NULL)), NULL)"
        )
        units = candidates.groupBy(*self.unit).agg(
            count("*").alias("n_candidates"), expr(label_sql).alias("label")
        )
        if any(
            feature in level for level in self.levels for feature in FEATURE_COLUMNS
        ):
            units = with_features(units, tables, sample_from=lines)
        cases = skew_safe_join(candidates, units, self.unit, "inner", sample_from=lines)
        return materialize(cases, "choice-cases")

    def model(self, cases: DataFrame) -> RateModel:
        """Fit each candidate's selection rate on the labelled units."""
        labelled = cases.filter("label IS NOT NULL").withColumnRenamed("flagged", "won")
        return RateModel(
            labelled, self.levels, prior=UNSEEN_CANDIDATE_RATE, strength=self.strength
        )

    def pick(
        self, model: RateModel, candidates: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return each unit's top-scoring candidate as ``predicted``, with its ``keep`` columns."""
        scored_by_unit = model.score(candidates, "rate").groupBy(*self.unit, *keep)
        return scored_by_unit.agg(argmax(self.option, "rate").alias("predicted"))

    def propose(self, tables: Tables) -> DataFrame:
        """Predict the choice for held-out units and units with no or multiple flagged candidates."""
        cases = self.cases(tables).withColumn("held_out", is_held_out())
        model = self.model(cases.filter("NOT held_out"))
        cases_to_score = cases.filter("held_out OR label IS NULL")
        return self.pick(
            model, cases_to_score, keep=["held_out", "n_candidates", "label"]
        )


PREFERRED_ACCOUNT = ChoiceFlag(
    ["mg"], "ac", "preferred", (["ac"], ["ac", "segment"]), strength=4
)
DEFAULT_LEDGER = ChoiceFlag(["mg", "ac"], "gl", "dflt", (["gl"],), strength=1)
