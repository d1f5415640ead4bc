"""Helpers for size estimation, broadcast thresholds, partition sizing and salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, spark_partition_id

SOURCE_PARTITION_COLUMN = "_origin"
SKETCH_MERGE_GROUPS = 1024
LEAST_BYTES_PER_TASK = 2 * 2**20
UNKNOWN_SIZE = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job.

    This bounds any DataFrame that only filters, aggregates or annotates its input, no matter how
    often it scans it. Inputs of unknown size are treated as very large.
    """
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    inputs = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in inputs.values())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_by_input_size(df: DataFrame, at_least: int = 1) -> DataFrame:
    """Coalesce ``df`` to a partition count based on its input size.

    Otherwise a small table produces as many tasks and files as the largest one in the session.
    """
    n_partitions = max(
        at_least, math.ceil(estimate_input_bytes(df) / LEAST_BYTES_PER_TASK)
    )
    return df.coalesce(min(n_partitions, 2**31 - 1))


def repartition_by_input_size(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition ``df`` by ``key``, scaling the partition count with the input size.

    Spark would size partitions by their compressed bytes, but a sort or a wide aggregation needs
    many times that much memory.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(estimate_partition_count(df), n_cores), *key)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many small, fixed-size partitions the input of ``df`` would fill."""
    spark = df.sparkSession
    n_bytes = estimate_input_bytes(df)
    return (
        n_bytes // LEAST_BYTES_PER_TASK
        if n_bytes < UNKNOWN_SIZE
        else shuffle_partitions(spark)
    )


def with_source_partition(df: DataFrame) -> DataFrame:
    """Add the partition id so that ``deterministic_salt_sql`` can separate duplicate rows."""
    return df.withColumn(SOURCE_PARTITION_COLUMN, spark_partition_id())


def deterministic_salt_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL for an evenly distributed salt, hashed from the ``columns`` present in ``df``.

    Unlike a random salt, it is stable across task retries.
    """
    hashable = [name for name, data_type in df.dtypes if "map<" not in data_type]
    hash_args = ", ".join(
        f"`{name}`"
        for name in hashable
        if name in columns or name == SOURCE_PARTITION_COLUMN
    )
    return f"xxhash64({hash_args})"


def group_for_sketch_merge(df: DataFrame) -> GroupedData:
    """Group whole partitions for the first stage of a sketch merge.

    A plain global aggregation would send every input partition's sketch to a single task.
    """
    return with_source_partition(df).groupBy(
        (col(SOURCE_PARTITION_COLUMN) % SKETCH_MERGE_GROUPS).alias("merger")
    )
