"""A hierarchical rate model that smooths observed rates according to their sample size.

Cases are grouped at several levels, from coarse to fine. Each level's rate is its fraction of
positive cases, shrunk towards the parent level with a pseudo-count of ``strength``. Training is one
count aggregation per level, so the model is deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from ledgergate.operators.lookup import SkewSafeJoiner


@dataclass(frozen=True)
class RateModel:
    """Rates estimated from ``cases``, which need the level columns and a boolean target ``won``."""

    cases: DataFrame
    levels: Sequence[Sequence[str]]
    prior: float
    strength: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the smoothed rate as ``output_col``, skipping levels where a row's key is unseen."""
        joiner = SkewSafeJoiner(df, self.levels, spread_by=df.columns)
        rate_sql = (
            f"(n_won + {self.strength} * {output_col}) / (n_cases + {self.strength})"
        )
        scored = df.withColumn(output_col, lit(self.prior))
        for level in self.levels:
            level_counts = self.cases.groupBy(*level).agg(
                count_if("won").alias("n_won"), count("*").alias("n_cases")
            )
            scored = joiner.join(scored, level_counts, level)
            scored = scored.selectExpr(
                *df.columns, f"coalesce({rate_sql}, {output_col}) AS {output_col}"
            )
        return scored
