"""Find one near-duplicate for each set without an all-pairs comparison.

* MinHash LSH: sets become candidates only if all hashes in a band (e.g. six) match, so sharing a
  few common items is not enough. A set too small to differ from its match at all is compared only
  with identical sets.
* Incremental probing: a set is first compared with a few members of each of its LSH buckets, and
  with more only while it is unmatched. A large cluster of duplicates is therefore resolved in
  linear time, without truncating any bucket.
* Every reported similarity is computed exactly from the items.

Sets are stored as one row per item throughout and are never collected into arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from ledgergate.operators.lookup import aggregate_after_shuffle, skew_safe_join
from ledgergate.sources.workspace import materialize

# Target size of the sub-buckets of an LSH bucket. The first round probes only one sub-bucket.
TABLE_SEATS = 4
WAVE_GROWTH = 8
# Use the longest band on which sets at the threshold still collide with at least this probability.
BAND_AGREEMENT = 0.25


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    item_cols: Sequence[str],
    threshold: float,
    recall: float = 0.99,
) -> DataFrame:
    """Return one row per owner whose item set has Jaccard similarity >= ``threshold`` to another.

    The result has ``owner_col``, ``n_items``, one matching ``other`` and their exact
    ``similarity``. A set whose only match is exactly at the threshold is found with probability
    ``recall``; other matches are more likely to be found. Rows with a null in the owner or item
    columns are ignored.
    """
    min_similarity = Fraction(str(threshold))
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    set_items = df.dropna(subset=[owner_col, *item_cols]).select(
        col(owner_col).alias("owner"), *item_cols
    )
    set_items = materialize(set_items.distinct(), "holdings")
    bands = materialize(
        compute_band_keys(set_items, item_cols, threshold, recall), "bands"
    )
    buckets = bands.groupBy("band").agg(count("*").alias("n")).filter("n > 1")
    buckets = buckets.selectExpr("band", f"ceil(n / {TABLE_SEATS}) AS n_tables")
    unmatched = materialize(
        skew_safe_join(bands, buckets, ["band"], "inner"), "searching"
    )
    # Every round shuffles the items, so drop sets that share no band and will never be compared.
    set_items = skew_safe_join(
        set_items, unmatched.select("owner").distinct(), ["owner"], "left_semi"
    )
    set_items = materialize(set_items, "holdings")
    lsh_index = unmatched.selectExpr(
        "band",
        "pmod(xxhash64(owner, band), n_tables) AS table_no",
        "owner AS other",
        "n_items AS other_items",
    )

    round_matches, start, end = [], 0, 1
    while not round_matches or not unmatched.isEmpty():
        sub_bucket = expr(f"explode(sequence({start}, least({end}, n_tables) - 1))")
        candidates = _candidates(
            unmatched.withColumn("table_no", sub_bucket), lsh_index, min_similarity
        )
        matches = _best_verified_matches(
            materialize(candidates, "candidates"), set_items, item_cols, min_similarity
        )
        round_matches.append(materialize(matches, "partners"))
        unmatched = unmatched.filter(f"n_tables > {end}")
        unmatched = skew_safe_join(
            unmatched, round_matches[-1].select("owner"), ["owner"], "left_anti"
        )
        unmatched = materialize(unmatched, "searching")
        start = end
        end = end * WAVE_GROWTH
    return reduce(DataFrame.union, round_matches).withColumnRenamed("owner", owner_col)


def compute_band_keys(
    set_items: DataFrame, item_cols: Sequence[str], threshold: float, recall: float
) -> DataFrame:
    """Return one row per ``owner`` and LSH ``band``, with ``n_items``, from distinct ``set_items``."""
    band_size = max([1, *[n for n in range(1, 17) if threshold**n >= BAND_AGREEMENT]])
    n_bands = math.ceil(
        math.log1p(-recall) / math.log1p(-min(threshold**band_size, recall))
    )
    minhashes = [f"min(xxhash64(token, {seed}))" for seed in range(band_size * n_bands)]
    bands = [
        f"xxhash64({', '.join(minhashes[band::n_bands])})" for band in range(n_bands)
    ]
    allows_inexact_match = _ratio_at_least(
        col("n_items"), col("n_items") + 1, Fraction(str(threshold))
    )
    band_keys = when(allows_inexact_match, col("bands")).otherwise(
        array(xxhash64("bands"))
    )
    tokens = set_items.select("owner", xxhash64(*item_cols).alias("token"))
    signature_aggs = count("*").alias("n_items"), expr(
        f"array({', '.join(bands)}) AS bands"
    )
    signatures = aggregate_after_shuffle(tokens, ["owner"], *signature_aggs)
    return signatures.select("owner", "n_items", explode(band_keys).alias("band"))


def _candidates(
    probes: DataFrame, lsh_index: DataFrame, min_similarity: Fraction
) -> DataFrame:
    size_cols = "n_items", "other_items"
    return (
        skew_safe_join(probes, lsh_index, ["band", "table_no"], "inner")
        .filter(
            expr("owner <> other")
            & _ratio_at_least(least(*size_cols), greatest(*size_cols), min_similarity)
        )
        .select("owner", "other", *size_cols)
        .distinct()
    )


def _best_verified_matches(
    candidates: DataFrame,
    set_items: DataFrame,
    item_cols: Sequence[str],
    min_similarity: Fraction,
) -> DataFrame:
    # Both sides are materialized, so AQE can split partitions skewed by a large set or by an owner
    # with many candidates.
    owner_items = set_items.join(candidates, "owner")
    other_items = set_items.withColumnRenamed("owner", "other")
    shared_items = skew_safe_join(
        owner_items, other_items, ["other", *item_cols], "left_semi"
    )
    intersection_size = col("count")
    union_size = expr("n_items + other_items - count")
    scored_match = struct((intersection_size / union_size).alias("similarity"), "other")
    return (
        shared_items.groupBy(*candidates.columns)
        .count()
        .filter(_ratio_at_least(intersection_size, union_size, min_similarity))
        .groupBy("owner", "n_items")
        .agg(F.max(scored_match).alias("best"))
        .select("owner", "n_items", "best.other", "best.similarity")
    )


def _ratio_at_least(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    """Test ``numerator / denominator >= min_ratio`` with integers, so exact threshold values pass."""
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator
