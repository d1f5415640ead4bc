"""Range joins with inclusive bounds over any orderable type, including strings.

Spark would plan ``low <= x <= high`` as a nested loop join. These operators use a sweep line
instead: all bounds are sorted together, and running totals track the open ranges at each position.
Cost scales with input and output size, regardless of range width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from ledgergate.operators.lookup import skew_safe_join
from ledgergate.operators.ordering import running_totals
from ledgergate.operators.repeat import repeat_rows
from ledgergate.sources.workspace import materialize

# Sort order for events at the same position, chosen to make both bounds inclusive.
_OPENS, _POINT, _CLOSES = 0, 1, 2


def sum_covering_ranges(
    points: DataFrame,
    point_column: str,
    ranges: DataFrame,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add to each point the sums of ``value_columns`` over the ranges that cover it.

    A range covers a point if ``low <= point_column <= high``. Ranges with a null bound or with
    ``low > high`` are ignored.
    """
    ranges = ranges.filter("low <= high")
    open_events = ranges.selectExpr(
        f"low AS {point_column}", f"{_OPENS} AS event", *value_columns
    )
    close_events = ranges.selectExpr(
        "high", str(_CLOSES), *[f"-{name}" for name in value_columns]
    )
    deltas = (
        open_events.union(close_events)
        .groupBy(point_column, "event")
        .agg(*[F.sum(c).alias(c) for c in value_columns])
    )
    events = points.withColumn("event", lit(_POINT)).unionByName(
        deltas, allowMissingColumns=True
    )
    totals = running_totals(events, [point_column, "event"], value_columns)
    return totals.filter(col("event") == _POINT).drop("event")


def join_overlapping_ranges(
    left: DataFrame, right: DataFrame, join_key: str
) -> DataFrame:
    """Join the distinct ranges (``join_key``, ``low``, ``high``) of two DataFrames on overlap.

    Returns ``join_key`` and the structs ``left`` and ``right``. Two ranges overlap when one opens
    while the other is open. Each side's ranges are numbered in opening order, so a range matches a
    consecutive run of numbers: the other side's ranges that open before it closes.
    """
    sides = [
        side.select(join_key, "low", "high", lit(side_index == 0).alias("is_left"))
        for side_index, side in enumerate((left, right))
    ]
    ranges = (
        sides[0]
        .union(sides[1])
        .filter(f"{join_key} IS NOT NULL AND low <= high")
        .distinct()
    )
    events = ranges.selectExpr(
        "*", f"stack(2, low, {_OPENS}, high, {_CLOSES}) AS (position, event)"
    ).selectExpr(
        "*",
        f"int(event = {_OPENS} AND is_left) AS lefts",
        f"int(event = {_OPENS} AND NOT is_left) AS rights",
    )
    order_by = [join_key, "position", "event", "is_left", "low", "high"]
    totals = running_totals(events, order_by, ["lefts", "rights"])
    numbered = materialize(
        totals.groupBy(join_key, "is_left", struct("low", "high").alias("bounds")).agg(
            expr("min(if(is_left, lefts, rights))").alias("number"),
            expr("min(if(is_left, rights, lefts))").alias("others_at_open"),
            expr("max(if(is_left, rights, lefts))").alias("others_at_close"),
        ),
        "numbered-ranges",
    )
    n_matches_sql = "others_at_close - others_at_open"
    probes = repeat_rows(
        numbered.filter(f"{n_matches_sql} > 0"), n_matches_sql, ["number"]
    ).selectExpr(
        join_key,
        "bounds",
        "NOT is_left AS is_left",
        "others_at_open + 1 + copy_no AS number",
    )
    range_lookup = numbered.selectExpr("is_left", "number", "bounds AS partner")
    return skew_safe_join(
        probes, range_lookup, ["is_left", "number"], "inner"
    ).selectExpr(
        join_key,
        "if(is_left, partner, bounds) AS left",
        "if(is_left, bounds, partner) AS right",
    )
