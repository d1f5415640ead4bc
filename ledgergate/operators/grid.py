"""A many-to-many join that balances its output across tasks regardless of key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from ledgergate.operators.lookup import skew_safe_join
from ledgergate.operators.partitioning import shuffle_partitions
from ledgergate.sources.workspace import materialize

ROWS_PER_BUCKET = 256


def grid_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner-join two DataFrames of distinct rows on ``join_key``.

    Each side's rows for a key are hashed into buckets, and each left-right bucket pair is joined in
    its own grid cell. The partition count is fixed because Spark would otherwise size partitions by
    their small input.
    """
    tagged_keys = left.selectExpr(join_key, "true AS is_left").union(
        right.selectExpr(join_key, "false")
    )
    grid_sizes = tagged_keys.groupBy(join_key).agg(
        expr(f"int(ceil(count_if(is_left) / {ROWS_PER_BUCKET})) AS _n_across"),
        expr(f"int(ceil(count_if(NOT is_left) / {ROWS_PER_BUCKET})) AS _n_down"),
    )
    grid_sizes = materialize(
        grid_sizes.filter("bigint(_n_across) * _n_down > 1"), "grids"
    )
    cell_key = [join_key, "_across", "_down"]

    def replicate_to_cells(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = pmod(F.hash(*df.columns), f"_n{hash_axis}").alias(hash_axis)
        replicas = expr(f"explode(sequence(0, _n{replica_axis} - 1)) AS {replica_axis}")
        with_sizes = skew_safe_join(df, grid_sizes, [join_key]).fillna(
            1, ["_n_across", "_n_down"]
        )
        replicated = with_sizes.select(*df.columns, bucket, replicas)
        return replicated.repartition(shuffle_partitions(df.sparkSession), *cell_key)

    joined = replicate_to_cells(left, "_across", "_down").join(
        replicate_to_cells(right, "_down", "_across"), cell_key
    )
    return joined.drop("_across", "_down")
