"""Check that large-sheet summaries keep shuffle and memory usage low. All test data is synthetic."""

import re

import pytest

from ledgergate import ParquetTables, validate
from ledgergate.catalog import get_all_queries
from ledgergate.checks.sheet import Sheet
from ledgergate.operators import lookup, partitioning
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_dirty_tables,
    settings,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, messy_dir):
    """Set the broadcast threshold to the combined size of the two account master tables."""
    tables = ParquetTables(spark, messy_dir)
    threshold = sum(
        partitioning.estimate_input_bytes(tables[name])
        for name in tables
        if "account_" in name
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def crowded_dir(tmp_path, monkeypatch):
    """Write skewed tables: a hot group, one line making up half the sheet, and conflicting rules."""
    monkeypatch.setattr(lookup, "SAMPLE_FRACTION", 1.0)
    tables = make_dirty_tables(seed=31)
    lines = tables["map_lines"]
    lines += [("G001", *line[1:]) for line in lines[:300]]
    lines += [("G002", "C", "Yes", "0100000001", "No", "No")] * len(lines)
    tables["posting_rules"] += [
        (line[3], line[3], None, "CL", "F1") for line in lines[:9]
    ]
    return write_tables(tmp_path, tables)


def physical_plan(spark, data_dir, query_name):
    return (
        get_all_queries()[query_name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def count_sheet_scans(plan):
    return len(re.findall("FileScan.*map_lines", plan))


def test_group_scorecard_uses_one_scan_and_no_join_on_pair(spark, messy_dir):
    plan = physical_plan(spark, messy_dir, "group_scorecard")
    assert count_sheet_scans(plan) == 1 and "Join [pair#" not in plan


@pytest.mark.parametrize("ignore_case", [False, True])
def test_group_level_totals_match_line_level_totals(spark, crowded_dir, ignore_case):
    tables = ParquetTables(spark, crowded_dir)
    sheet_df = tables["map_lines"].selectExpr("*", "hash(gl) % 5 = 0 AS part")
    validation = validate(tables, sheet=sheet_df, by=["part"], ignore_case=ignore_case)
    group_totals, line_totals = (
        to_multiset(counts_df.groupBy("part", "mg", "verdicts").sum("n_entries"))
        for counts_df in (validation.group_tallies(), validation.tallies())
    )
    assert group_totals == line_totals
    sizes_df = validation.group_tallies().groupBy("part", "mg").sum("n_lines")
    assert to_multiset(sizes_df) == to_multiset(sheet_df.groupBy("part", "mg").count())


def test_deduplication_partition_count_scales_with_input_size(
    spark, messy_dir, monkeypatch
):
    lines_df = ParquetTables(spark, messy_dir)["map_lines"]
    monkeypatch.setattr(
        partitioning,
        "LEAST_BYTES_PER_TASK",
        partitioning.estimate_input_bytes(lines_df) // 30,
    )
    assert Sheet(lines_df).distinct_lines().rdd.getNumPartitions() == 30
    plan = physical_plan(spark, messy_dir, "group_scorecard")
    assert plan.count("Exchange hashpartitioning(combo#") == 1


def test_cardinality_scan_stages_have_no_map_side_aggregation(spark, messy_dir):
    plan = physical_plan(spark, messy_dir, "count_cardinality_verdicts")
    scan_stages = [
        stage.rpartition("Exchange")[2] for stage in plan.split("FileScan")[:-1]
    ]
    assert len(scan_stages) == 2 and not any(
        "Aggregate" in stage for stage in scan_stages
    )


def test_skewed_sheet_is_counted_exactly_in_small_partitions(
    spark, crowded_dir, monkeypatch
):
    input_bytes = partitioning.estimate_input_bytes(
        ParquetTables(spark, crowded_dir)["map_lines"]
    )
    monkeypatch.setattr(partitioning, "LEAST_BYTES_PER_TASK", input_bytes // 30)
    n_tasks = max(30, spark.sparkContext.defaultParallelism)
    plan = physical_plan(spark, crowded_dir, "count_checks")
    assert re.search(rf"hashpartitioning\(kind#\d+, text#\d+, {n_tasks}\)", plan)
    assert "LeftSemi" in plan
    counts_df = get_all_queries()["count_checks"](spark, crowded_dir)
    assert_matches_sql(counts_df, crowded_dir, "count_checks")


def test_row_checks_add_one_scan_to_count_checks(spark, messy_dir):
    plan = physical_plan(spark, messy_dir, "count_row_reconciliation")
    assert count_sheet_scans(plan) == 3 and "Join [pair#" not in plan


def test_skewed_sheet_reconciliation_matches_sql(spark, crowded_dir):
    reconciled_df = get_all_queries()["count_row_reconciliation"](spark, crowded_dir)
    assert_matches_sql(reconciled_df, crowded_dir, "count_row_reconciliation")


def test_readiness_history_scans_each_version_once(spark, messy_dir):
    plan = physical_plan(spark, messy_dir, "readiness_history")
    assert (
        count_sheet_scans(plan)
        == len(re.findall("FileScan.*daily-versions", plan))
        == 1
    )


def test_groups_are_not_shuffled_once_per_outcome(spark, messy_dir):
    plan = physical_plan(spark, messy_dir, "outcome_summary")
    shuffles = re.findall(r"Exchange hashpartitioning\(.*", plan)
    assert not any("position#" in keys and "mg#" in keys for keys in shuffles)
    assert count_sheet_scans(plan) == 1
