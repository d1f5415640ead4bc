"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, one range per shuffle partition, and materialized so that the boundaries
cannot change. Each range is then processed independently, offset by the total of the preceding
ranges. Only one row per range is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ledgergate.sources.workspace import materialize

RANGE_NO = "range_no"


def assign_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition on ``order_by`` into similar-sized buckets, numbered in ``range_no``."""
    bucketed = df.repartitionByRange(*order_by).withColumn(
        RANGE_NO, spark_partition_id()
    )
    return materialize(bucketed, "ranges")


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], value_columns: Sequence[str]
) -> DataFrame:
    """Replace each integer column in ``value_columns`` with its inclusive cumulative sum."""
    bucketed = assign_range_buckets(df, order_by)
    sums = (
        bucketed.groupBy(RANGE_NO)
        .agg(*[F.sum(name).alias(name) for name in value_columns])
        .collect()
    )
    window = (
        Window.partitionBy(RANGE_NO)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {}
    for name in value_columns:
        offsets = _exclusive_prefix_sums(
            {row[RANGE_NO]: row[name] or 0 for row in sums}
        )
        totals[name] = _lookup_by_range(offsets) + coalesce(
            F.sum(name).over(window), lit(0)
        )
    return bucketed.withColumns(totals).drop(RANGE_NO)


def add_row_numbers(sorted_df: DataFrame, name: str) -> DataFrame:
    """Add consecutive 1-based row numbers to a sorted DataFrame as the column ``name``."""
    # These ids are consecutive within a partition, which avoids a window and its shuffle.
    id_columns = {RANGE_NO: spark_partition_id(), name: monotonically_increasing_id()}
    bucketed = materialize(sorted_df.withColumns(id_columns), "numbered")
    stats = (
        bucketed.groupBy(RANGE_NO)
        .agg(count("*").alias("n"), F.min(name).alias("id"))
        .collect()
    )
    offsets = _exclusive_prefix_sums({row[RANGE_NO]: row.n for row in stats})
    shifts = {row[RANGE_NO]: offsets[row[RANGE_NO]] + 1 - row.id for row in stats}
    return bucketed.withColumn(name, col(name) + _lookup_by_range(shifts)).drop(
        RANGE_NO
    )


def _exclusive_prefix_sums(sums: Mapping[int, int]) -> dict[int, int]:
    prefix_sums, total = {}, 0
    for range_no in sorted(sums):
        prefix_sums[range_no] = total
        total += sums[range_no]
    return prefix_sums


def _lookup_by_range(values: Mapping[int, int]) -> Column:
    literals = ", ".join(
        f"{values.get(i, 0)}L" for i in range(max(values, default=0) + 1)
    )
    return expr(f"array({literals})[{RANGE_NO}]")
