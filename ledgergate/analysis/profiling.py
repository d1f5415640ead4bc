"""Data profiling for an input sheet: column statistics, heavy hitters and size percentiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    length,
    lit,
)

from ledgergate.functions.aggregates import argmax
from ledgergate.operators.partitioning import group_for_sketch_merge
from ledgergate.sources.tables import LINE_COLUMNS

# Maximum error of a heavy hitter's estimated frequency, as a fraction of the share threshold.
HEAVY_HITTER_ERROR = 0.1


def profile_columns(lines: DataFrame) -> DataFrame:
    """Count each column's null, blank, padded and unusual values, and find its most frequent value.

    A value is unusual if it contains a character outside printable ASCII.
    """
    values = lines.unpivot([], list(LINE_COLUMNS), "column_name", "value")
    # Add a zero-count null per column so that an empty sheet still yields a row for each column.
    placeholders = lines.sparkSession.range(1).select(
        explode(array(*map(lit, LINE_COLUMNS))), lit(None), lit(0)
    )
    value_counts = values.groupBy("column_name", "value").count().union(placeholders)

    def count_lines_where(condition: str, alias: str) -> Column:
        return expr(f"sum(if({condition}, count, 0)) AS {alias}")

    return (
        value_counts.withColumn("n_filled", expr("if(value IS NULL, 0, count)"))
        .groupBy("column_name")
        .agg(
            count_lines_where("value IS NULL", "n_null"),
            count_lines_where("trim(value) = ''", "n_blank"),
            count_lines_where("trim(value) NOT IN ('', value)", "n_padded"),
            count_lines_where("value RLIKE '[^ -~]'", "n_unusual"),
            count("value").alias("n_distinct"),
            F.max(length("value")).alias("max_length"),
            argmax("value", "n_filled").alias("top_value"),
            F.max("n_filled").alias("n_top"),
        )
    )


def find_heavy_hitters(
    lines: DataFrame,
    columns: Sequence[str] = ("mg", "ac", "gl"),
    min_share: float = 0.005,
) -> DataFrame:
    """Return the codes that occur in at least ``min_share`` of the lines, with estimated counts.

    Builds fixed-size frequent-item sketches in a single scan and merges their top-k lists. To avoid
    false negatives, codes within the error margin below ``min_share`` are also reported.
    """
    error = HEAVY_HITTER_ERROR * min_share
    # Truncating to the top k undercounts by at most 1 / k; an m-item sketch adds at most 3.5 / m.
    k = math.ceil(1 / error)
    max_items_tracked = math.ceil(3.5 / error)
    top_k_exprs = [
        expr(f"approx_top_k({name}, {k}, {max_items_tracked}) AS {name}")
        for name in columns
    ]
    total_lines = lines.agg(count("*")).scalar()
    return (
        group_for_sketch_merge(lines)
        .agg(*top_k_exprs)
        .unpivot([], list(columns), "column_name", "top")
        .select("column_name", inline("top").alias("code", "n_lines"))
        .groupBy("column_name", "code")
        .agg(F.sum("n_lines").alias("n_lines"))
        .filter(
            col("code").isNotNull()
            & (col("n_lines") >= (min_share - error) * total_lines)
        )
    )


def compute_size_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Compute percentiles of lines per group, ledgers per pair and groups per ledger.

    No sketch is needed: n lines yield fewer than sqrt(2n) + 2 distinct sizes, so the histogram is
    always small.
    """
    measures = {
        "lines_per_group": (["mg"], count("*")),
        "ledgers_per_pair": (["mg", "ac"], count_distinct("gl")),
        "groups_per_ledger": (["gl"], count_distinct("mg")),
    }
    size_dfs = [
        lines.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(size_expr.alias("size"))
        .select(lit(measure).alias("measure"), "size")
        for measure, (group_cols, size_expr) in measures.items()
    ]
    histogram = reduce(DataFrame.union, size_dfs).groupBy("measure", "size").count()
    measure_window = Window.partitionBy("measure")
    return (
        histogram.withColumn(
            "n_up_to", F.sum("count").over(measure_window.orderBy("size"))
        )
        .withColumn("pct", explode(lit(list(percentiles))))
        .withColumn("n_units", F.max("n_up_to").over(measure_window))
        .filter("100 * n_up_to >= pct * n_units")
        .groupBy("measure", "pct")
        .agg(F.min("size").alias("size"), F.max("n_units").alias("n_units"))
    )
