"""Cluster material groups by shared global taxonomy codes and detect ambiguous mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from ledgergate.functions.flags import is_yes
from ledgergate.operators.components import connected_components
from ledgergate.operators.grid import grid_join
from ledgergate.operators.lookup import skew_safe_join
from ledgergate.sources.workspace import materialize

# Codes with at most this many groups can use their group list as a deduplication key.
MAX_LISTED_GROUPS = 64


def find_ambiguous_codes(mg_gt: DataFrame, lines: DataFrame) -> DataFrame:
    """Return taxonomy codes whose groups default to different ledgers, with the most common ledger.

    A catch-all group may have both many codes and many ledgers. To limit join fan-out, each code's
    largest group is never expanded to its ledgers; it is only probed for the other groups' ledgers.
    Codes with identical groups are computed once, and the remaining pairs are distributed across
    all tasks.
    """
    default_lines = (
        lines.filter(is_yes("preferred") & is_yes("dflt")).select("mg", "gl").dropna()
    )
    default_ledgers = materialize(default_lines.distinct(), "leading-ledgers")
    group_sizes = default_ledgers.groupBy("mg").agg(
        expr("struct(count(*) AS n, mg, min(gl) AS gl) AS size")
    )
    group_codes = mg_gt.select("mg", "gt_code").dropna()
    sized_groups = skew_safe_join(
        group_codes.distinct(), group_sizes, ["mg"], "inner", sample_from=group_codes
    )
    sized_groups = materialize(sized_groups, "code-holders")
    shared_codes = (
        sized_groups.groupBy("gt_code")
        .agg(count("*").alias("n_groups"), F.max("size").alias("largest"))
        .filter("n_groups > 1")
    )
    smaller_groups = skew_safe_join(
        sized_groups.drop("size"), shared_codes, ["gt_code"], "inner"
    ).filter("mg <> largest.mg")
    smaller_groups = materialize(smaller_groups, "smaller-holders")
    equivalent_codes = materialize(
        _find_equivalent_codes(smaller_groups), "alike-codes"
    )
    smaller_groups = skew_safe_join(
        smaller_groups,
        equivalent_codes.filter("gt_code = first_code"),
        ["gt_code"],
        "left_semi",
    )
    ledger_counts = (
        grid_join(smaller_groups, default_ledgers, "mg")
        .groupBy(*shared_codes.columns, "gl")
        .count()
        .withColumn("mg", col("largest.mg"))
        .join(default_ledgers.withColumn("in_largest", lit(1)), ["mg", "gl"], "left")
    )
    rank_sql = "struct(-(count + coalesce(in_largest, 0)) AS rank, gl)"
    ambiguous_codes = (
        ledger_counts.groupBy(*shared_codes.columns)
        .agg(
            expr("largest.n + count_if(in_largest IS NULL) AS n_ledgers"),
            expr(f"least(min({rank_sql}), struct(-1L AS rank, largest.gl)) AS main"),
        )
        .filter("n_ledgers > 1")
        .withColumnRenamed("gt_code", "first_code")
    )
    return skew_safe_join(
        equivalent_codes, ambiguous_codes, ["first_code"], "inner"
    ).selectExpr(
        "gt_code",
        "n_groups",
        "n_ledgers",
        "main.gl AS main_gl",
        "-main.rank AS n_main_groups",
    )


def _find_equivalent_codes(smaller_groups: DataFrame) -> DataFrame:
    """Map each ``gt_code`` to ``first_code``, the lowest code known to have identical groups."""
    is_within_limit = col("n_groups") <= MAX_LISTED_GROUPS
    group_list = sort_array(collect_list(when(is_within_limit, col("mg"))))
    dedup_key = struct(
        "largest.mg", group_list, when(~is_within_limit, col("gt_code"))
    ).alias("groups")
    codes = smaller_groups.groupBy("gt_code", "n_groups", "largest").agg(dedup_key)
    canonical_codes = codes.groupBy("groups").agg(F.min("gt_code").alias("first_code"))
    return skew_safe_join(codes, canonical_codes, ["groups"], "inner").select(
        "gt_code", "first_code"
    )


def cluster_groups(mg_gt: DataFrame) -> DataFrame:
    """Cluster material groups into connected components linked by shared taxonomy codes."""
    group_codes = mg_gt.select("mg", "gt_code").filter("mg IS NOT NULL")
    min_group_by_code = group_codes.groupBy("gt_code").agg(
        F.min("mg").alias("first_mg")
    )
    edges = skew_safe_join(
        group_codes.dropna(), min_group_by_code, ["gt_code"], "inner"
    ).select("mg", "first_mg")
    labelled = skew_safe_join(
        group_codes, connected_components(edges).toDF("mg", "cluster_id"), ["mg"]
    )
    labelled = labelled.withColumn("cluster_id", coalesce("cluster_id", "mg"))
    labelled = materialize(labelled, "clustered")
    members = labelled.select("mg", "cluster_id").distinct()
    group_counts = members.groupBy("cluster_id").agg(count("*").alias("n_groups"))
    code_counts = labelled.groupBy("cluster_id").agg(
        count_distinct("gt_code").alias("n_codes")
    )
    cluster_stats = group_counts.join(code_counts, "cluster_id")
    return skew_safe_join(
        members, cluster_stats, ["cluster_id"], "inner", sample_from=labelled
    ).select("mg", "cluster_id", "n_groups", "n_codes")
