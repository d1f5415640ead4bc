"""Expand rows with counts back into duplicate rows.

Jobs represent duplicates as counts for as long as possible. A single row may expand to a large part
of the output, so it is split into slices that are expanded by different tasks. Copy counts are
passed as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgergate.operators.partitioning import (
    estimate_input_bytes,
    deterministic_salt_sql,
    shuffle_partitions,
)

SLICE_ROWS = 1024
SMALL_SLICE_ROWS = 16
INPUT_BYTES_PER_TASK = 16 * 2**20


def slice_rows(
    df: DataFrame, max_copies_sql: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Split rows into slices for up to ``max_copies_sql`` copies and distribute them across tasks.

    A row with few copies becomes one slice and stays in its partition. Only the others are
    shuffled, which scans ``df`` a second time. Beyond ``SLICE_ROWS`` slices, slice count and size
    both grow with the square root of the copy count. If rows may have identical ``salt_columns``,
    apply ``with_source_partition`` first.
    """
    is_large = expr(f"coalesce(({max_copies_sql}) > {SLICE_ROWS}, false)")
    n_slices_sql = (
        f"ceil(least(({max_copies_sql}) / {SLICE_ROWS}, sqrt({max_copies_sql})))"
    )
    sliced = (
        df.filter(is_large)
        .selectExpr("*", f"{n_slices_sql} AS _n_slices")
        .selectExpr("*", "explode(sequence(0L, _n_slices - 1)) AS _slice")
        .repartition(
            expansion_partition_count(df),
            expr(deterministic_salt_sql(df, salt_columns)),
            "_slice",
        )
    )
    return (
        df.filter(~is_large)
        .selectExpr("*", "1L AS _n_slices", "0L AS _slice")
        .union(sliced)
    )


def expand_slices(slices: DataFrame, copies_sql: str) -> DataFrame:
    """Explode each row's slices into ``copies_sql`` rows in total, with a 0-based ``copy_no``."""
    # Nearly all rows occur once, and a constant is much cheaper than a sequence.
    indices_sql = """CASE WHEN _slice >= _copies THEN array()
                    WHEN _copies = 1 THEN array(0L)
                    ELSE sequence(_slice, _copies - 1, _n_slices) END"""
    return (
        slices.selectExpr("*", f"{copies_sql} AS _copies")
        .selectExpr("*", f"explode({indices_sql}) AS copy_no")
        .drop("_slice", "_n_slices", "_copies")
    )


def subdivide_slices(slices: DataFrame, max_copies_sql: str) -> DataFrame:
    """Split slices down to a few copies each, so that they all have a similar cost."""
    n_slices_sql = f"ceil(({max_copies_sql}) / {SMALL_SLICE_ROWS})"
    subslices = expand_slices(slices, n_slices_sql).withColumnRenamed(
        "copy_no", "_slice"
    )
    return subslices.withColumn("_n_slices", expr(n_slices_sql))


def repeat_rows(
    df: DataFrame, copies_sql: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Repeat each row ``copies_sql`` times, numbering the copies from 0 in ``copy_no``."""
    return expand_slices(slice_rows(df, copies_sql, salt_columns), copies_sql)


def expansion_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count, since Spark would coalesce by pre-expansion size."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // INPUT_BYTES_PER_TASK,
    )
    return min(n_partitions, shuffle_partitions(spark))
