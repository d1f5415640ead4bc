"""Tests for query plans, skew handling and result equivalence when no table can be broadcast."""

import re

import pytest
from pyspark.sql.functions import bit_xor, count, xxhash64

from ledgergate import ParquetTables, validate
from ledgergate.checks.queries import check_15_posting_rules
from ledgergate.operators import lookup as lookup_module
from ledgergate.operators.lookup import SkewSafeJoiner, skew_safe_join
from ledgergate.operators.partitioning import estimate_input_bytes
from ledgergate.operators.repeat import SLICE_ROWS, repeat_rows
from ledgergate.sources.tables import read_table
from tests.support import largest_task_share, settings

N_PARTITIONS = 16


@pytest.fixture
def as_on_a_cluster(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": N_PARTITIONS,
    }
    with settings(spark, overrides):
        yield


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_strategy_depends_on_lookup_table_size(spark, small_dir):
    lines_df = read_table(spark, small_dir, "map_lines")
    lookup_df = read_table(spark, small_dir, "mg_pg").distinct()
    size = estimate_input_bytes(lookup_df)
    strategies = {
        size: "BroadcastHashJoin",
        size // 2: "ShuffledHashJoin",
        10: "SortMergeJoin",
    }
    for threshold, strategy in strategies.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert strategy in physical_plan(
                skew_safe_join(lines_df, lookup_df, ["mg"])
            )

    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), lookup_df.schema
    )
    assert "SortMergeJoin" in physical_plan(
        skew_safe_join(lines_df, unknown_size_df, ["mg"])
    )


@pytest.mark.parametrize("hot_key", ["6", "NULL"])
def test_skewed_join_is_balanced_and_matches_plain_join(
    spark, as_on_a_cluster, hot_key
):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "id * 10 AS value")
    assert largest_task_share(skew_safe_join(df, lookup_df, ["key"])) < 2 / N_PARTITIONS
    for how in ("left", "inner", "left_semi", "left_anti"):
        checksum_exprs = [count("*"), bit_xor(xxhash64("*"))]
        actual_df = skew_safe_join(df, lookup_df, ["key"], how)
        expected_df = df.join(lookup_df, "key", how)
        assert (
            actual_df.agg(*checksum_exprs).first()
            == expected_df.agg(*checksum_exprs).first()
        )


def test_salt_bucket_count_scales_with_hot_key_frequency(spark, monkeypatch):
    monkeypatch.setattr(lookup_module, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(lookup_module, "shuffle_partitions", lambda spark: 7500)
    df = spark.range(150_000).selectExpr("if(id < 100000, id % 5000, -1) AS key", "id")
    hot_keys_df = SkewSafeJoiner(df, [["key"]], ["id"]).hot_keys["key",]
    assert dict(hot_keys_df.groupBy("_n_lanes").count().collect()) == {
        8: 5000,
        8 * 2500: 1,
    }


def test_duplicate_rows_are_balanced_across_partitions(spark, as_on_a_cluster):
    df = spark.range(0, 60_000, 1, 64).selectExpr("if(id % 3 = 0, 6, id) AS key")
    lookup_df = spark.range(60_000).selectExpr("id AS key", "id AS value")
    assert largest_task_share(skew_safe_join(df, lookup_df, ["key"])) < 2 / N_PARTITIONS


def test_repeat_rows_balances_skewed_counts_across_cores(spark, as_on_a_cluster):
    counts_df = spark.range(100).selectExpr("id", "if(id = 0, 500000, 1) AS n")
    n_tasks = min(spark.sparkContext.defaultParallelism, N_PARTITIONS)
    with settings(spark, {"spark.sql.adaptive.enabled": True}):
        assert largest_task_share(repeat_rows(counts_df, "n", ["id"])) < 2 / n_tasks


def test_check_plans_avoid_expensive_operators_and_extra_scans(
    spark, as_on_a_cluster, small_dir
):
    validation = validate(ParquetTables(spark, small_dir))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        lines_plan = physical_plan(validation.lines_with_ledgers())
        counts_plan = physical_plan(validation.count_checks())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Window|Python|posexplode", lines_plan
    )
    assert [
        len(re.findall("FileScan.*map_lines", plan))
        for plan in (lines_plan, counts_plan)
    ] == [3, 2]


def test_entries_plan_shuffles_only_sliced_lines(spark, small_dir):
    plan = physical_plan(validate(ParquetTables(spark, small_dir)).entries().all())
    post_shuffle_plan, pre_shuffle_plan = plan.split("Exchange")
    assert "posexplode" in post_shuffle_plan and pre_shuffle_plan.count("FileScan") == 1
    assert re.search(rf"Filter (?!NOT).* > {SLICE_ROWS}\)", pre_shuffle_plan)


def test_firm_filter_is_pushed_down_to_posting_rules_scan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(check_15_posting_rules(spark, small_dir))
    scans = re.findall("FileScan.*posting_rules.*", plan)
    assert scans and all("EqualTo(firm,F1)" in scan for scan in scans)
