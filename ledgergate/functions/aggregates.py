"""Deterministic aggregate functions that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def argmax(value: str, score: str) -> Column:
    """Return the ``value`` with the highest ``score``, breaking ties by the smallest value."""
    return expr(f"min(named_struct('rank', -{score}, 'value', {value})).value")
