"""Skew-safe lookup joins using broadcasting or key salting.

A lookup table whose input is within Spark's broadcast threshold is broadcast. Otherwise, the probe
side is sampled to find hot keys that would overload a task. Their rows are spread over salt buckets
in proportion to their frequency, and the matching lookup rows are replicated to each bucket.
Adaptive query execution cannot do this by itself: it does not split a join whose other side has
just been aggregated, as lookup tables have.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, lit, posexplode, xxhash64

from ledgergate.operators.partitioning import (
    SOURCE_PARTITION_COLUMN,
    get_broadcast_threshold,
    coalesce_by_input_size,
    repartition_by_input_size,
    estimate_input_bytes,
    deterministic_salt_sql,
    shuffle_partitions,
    with_source_partition,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 16
SALTS_PER_SHARE = 8


class SkewSafeJoiner:
    """Skew-safe joins for DataFrames derived from ``source``, on any of the ``join_keys``.

    ``source`` is sampled once for all keys, and only when a lookup table is too large to broadcast.
    ``spread_by`` names the columns that distinguish rows with the same key; if rows may be
    identical, also apply ``with_source_partition``. Lookup tables must have few rows per key.
    """

    def __init__(
        self,
        source: DataFrame,
        join_keys: Sequence[Sequence[str]],
        spread_by: Sequence[str],
    ):
        self._source = source
        self._keys = [tuple(key) for key in join_keys]
        self._spread_by = spread_by

    @cached_property
    def hot_keys(self) -> dict[tuple[str, ...], DataFrame]:
        """Map each skewed key to its hot values' hashes (``_hot``) and salt counts (``_n_lanes``).

        A value is hot if it would fill half an average partition, so each DataFrame has at most two
        rows per shuffle partition. A salt bucket holds an eighth of an average partition.
        """
        spark = self._source.sparkSession
        hashes = array(*[xxhash64(*key) for key in self._keys], lit(0))
        counts = coalesce_by_input_size(
            self._source.sample(SAMPLE_FRACTION, seed=1)
            .select(posexplode(hashes).alias("key_no", "_hot"))
            .groupBy("key_no", "_hot")
            .agg(count("*").alias("n"))
        )
        # Every row has the array's trailing constant, so the maximum count is the sample size.
        partition_load = (
            col("n") * shuffle_partitions(spark) / counts.agg(F.max("n")).scalar()
        )
        hot_values = (
            counts.filter((col("n") >= MIN_SAMPLED_ROWS) & (partition_load >= 0.5))
            .select(
                "key_no",
                "_hot",
                ceil(SALTS_PER_SHARE * partition_load).alias("_n_lanes"),
            )
            .toArrow()
        )
        return {
            key: spark.createDataFrame(
                values_for_key.drop_columns("key_no").combine_chunks()
            )
            for key_index, key in enumerate(self._keys)
            if len(values_for_key := hot_values.filter(pc.field("key_no") == key_index))
        }

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: Sequence[str],
        how: str = "left",
        also_on: Sequence[str] = (),
        spread: bool = True,
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df`` (left, inner, semi or anti) on ``key`` and ``also_on``.

        The result may retain a salt column so that the next join on the same key avoids a shuffle;
        callers should finish by selecting the columns they need. Pass ``spread=False`` to skip
        salting when ``df`` is already aggregated to a few rows per key.
        """
        join_columns = [*key, *also_on]
        lookup_bytes = estimate_input_bytes(lookup_df)
        threshold = get_broadcast_threshold(df.sparkSession)
        if lookup_bytes <= threshold:
            return df.join(lookup_df.hint("broadcast"), join_columns, how)

        if spread and (hot_keys := self.hot_keys.get(tuple(key))) is not None:
            salt_column = salt_column_name(key)
            if salt_column not in df.columns:
                salt_sql = f"coalesce(pmod({deterministic_salt_sql(df, self._spread_by)}, _n_lanes), 0)"
                df = _with_salt(df, key, hot_keys, salt_sql)
            all_salts_sql = (
                "explode(if(_n_lanes IS NULL, array(0L), sequence(0L, _n_lanes - 1)))"
            )
            lookup_df = _with_salt(lookup_df, key, hot_keys, all_salts_sql)
            join_columns.append(salt_column)
        if lookup_bytes <= threshold * shuffle_partitions(df.sparkSession):
            # Each lookup partition is small enough for a hash join, which avoids a sort.
            lookup_df = lookup_df.hint("shuffle_hash")
        return df.join(lookup_df, join_columns, how)


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a single skew-safe join; see ``SkewSafeJoiner``.

    If ``df`` is expensive to compute, set ``sample_from`` to a cheaper DataFrame with the same hot
    keys, such as the table it was aggregated from.
    """
    source = df if sample_from is None else sample_from
    joined = SkewSafeJoiner(source, [key], df.columns).join(
        with_source_partition(df), lookup_df, key, how
    )
    return joined.drop(salt_column_name(key), SOURCE_PARTITION_COLUMN)


def aggregate_after_shuffle(
    df: DataFrame,
    key: Sequence[str],
    *aggregates: Column,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by ``key`` after the shuffle, keeping partitions small regardless of input size.

    Suits aggregates whose state is much larger than a row, and high-cardinality keys. Only hot keys
    are partially aggregated before the shuffle, so that they do not overload a single task. For
    ``sample_from``, see ``skew_safe_join``.
    """
    source = df if sample_from is None else sample_from
    hot_keys = SkewSafeJoiner(source, [key], df.columns).hot_keys.get(tuple(key))
    if hot_keys is None:
        return repartition_by_input_size(df, *key).groupBy(*key).agg(*aggregates)
    non_skewed, skewed = (
        df.join(hot_keys.hint("broadcast"), xxhash64(*key) == col("_hot"), how)
        for how in ("left_anti", "left_semi")
    )
    non_skewed = (
        repartition_by_input_size(non_skewed, *key).groupBy(*key).agg(*aggregates)
    )
    return non_skewed.union(skewed.groupBy(*key).agg(*aggregates))


def salt_column_name(key: Sequence[str]) -> str:
    """Return the name of the salt column added by a salted join on ``key``."""
    return "_lane_" + "_".join(key)


def _with_salt(
    df: DataFrame, key: Sequence[str], hot_keys: DataFrame, salt_sql: str
) -> DataFrame:
    joined = df.join(hot_keys.hint("broadcast"), xxhash64(*key) == col("_hot"), "left")
    return joined.selectExpr("*", f"{salt_sql} AS {salt_column_name(key)}").drop(
        *hot_keys.columns
    )
