"""Check that jobs keep shuffle, memory and disk usage low. All test data is synthetic."""

import gzip
import random
import re
from itertools import product
from pathlib import Path

import pytest

from ledgergate import ParquetTables
from ledgergate.analysis.queries import resolve_group_defaults
from ledgergate.checks.counts import compute_exact_counts
from ledgergate.checks.masters import MasterData, deduplicate_with_weights
from ledgergate.checks.queries import enrich_mapping
from ledgergate.checks.sheet import CaseInsensitiveSheet, Sheet
from ledgergate.jobs import queries as jobs
from ledgergate.learning.queries import unusual_lines
from ledgergate.operators.similarity import compute_band_keys
from ledgergate.plans.validation import Validation
from ledgergate.revisions import queries as revisions
from ledgergate.sources.workspace import SHUFFLE_CLEANUP, freeing_shuffles
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_input_df,
    settings,
)


def assert_gzipped(output_dir):
    parts = list(Path(output_dir).rglob("part-*.csv*"))
    assert parts and all(part.suffix == ".gz" for part in parts)
    header_prefixes = (
        b"ERROR_Columns,",
        b"RelationType.UniqueName,",
        b'"GeneralLedger,CompanyCode",',
    )
    assert all(
        gzip.decompress(part.read_bytes()).startswith(header_prefixes) for part in parts
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP, "false")
    contexts = [freeing_shuffles(session), freeing_shuffles(session)]
    conf_values = []
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
        conf_values.append(session.conf.get(SHUFFLE_CLEANUP))
    assert conf_values == ["true", "false"]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_signatures_are_computed_after_shuffle_and_unaffected_by_skew(spark):
    small_df = spark.range(0, 3000, 1, 4).selectExpr("id % 500 AS owner", "id AS item")
    large_df = spark.range(0, 20_000, 1, 4).selectExpr("-1L AS owner", "id AS item")
    small_bands, large_bands, union_bands = (
        compute_band_keys(df, ["item"], 0.8, 0.99)
        for df in (small_df, large_df, small_df.union(large_df))
    )
    assert "Aggregate" not in physical_plan(small_bands).partition("Exchange")[2]
    assert (
        to_multiset(union_bands) == to_multiset(small_bands) + to_multiset(large_bands)
        and large_bands.first().n_items == 20_000
    )


def test_replicating_enriched_lines_does_not_recompute_joins(spark, messy_dir):
    assert "Join" not in physical_plan(enrich_mapping(spark, messy_dir))


NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_case_variants_and_duplicates_are_counted_in_one_shuffle(spark, messy_dir):
    sheet = CaseInsensitiveSheet(ParquetTables(spark, messy_dir)["map_lines"])
    expected_df = sheet.distinct_lines()
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual_df = sheet.distinct_lines().select(*expected_df.columns)
        assert physical_plan(actual_df).count("Exchange") == 1
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_joining_a_few_anomalies_does_not_shuffle_lines(spark, small_dir):
    assert "Exchange hashpartitioning" not in physical_plan(
        unusual_lines(spark, small_dir)
    )


@pytest.mark.parametrize("query", ["relation_entry_delta", "revalidate_after_merge"])
def test_first_incremental_run_validates_only_once(
    spark, messy_dir, monkeypatch, query
):
    original_checked_lines = Validation._checked_lines
    calls = []

    def checked_lines_spy(validation):
        calls.append(validation)
        return original_checked_lines(validation)

    monkeypatch.setattr(Validation, "_checked_lines", checked_lines_spy)
    assert_matches_sql(getattr(revisions, query)(spark, messy_dir), messy_dir, query)
    assert len(calls) == 1


def n_shuffled(plan):
    children = map(plan.children().apply, range(plan.children().size()))
    metric = plan.metrics().get("shuffleRecordsWritten")
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(n_shuffled, children)
    )


def test_exact_counts_shuffle_one_key_per_typical_line(spark):
    lines = [("G", "A", "Yes", str(gl), "No", "No") for gl in range(1000)]
    counts_df = compute_exact_counts(make_input_df(spark, "map_lines", lines))
    assert counts_df.collect()[0].n_distinct_lines == 1000
    assert 1000 <= n_shuffled(counts_df._jdf.queryExecution().executedPlan()) < 1100


@pytest.mark.parametrize("ignore_case", [False, True])
def test_typical_and_irregular_lines_with_same_concatenated_key_count_once(
    spark, ignore_case
):
    codes = ["a", "A", "a ", "a-1", "", None]
    flags = ["1", "0", "1-1", None]
    lines = list(
        product(codes, codes, flags, [*codes, "1"], flags, ["Yes", "yes ", "No", None])
    )
    counts = compute_exact_counts(
        make_input_df(spark, "map_lines", lines), ignore_case=ignore_case
    ).first()
    key_indices = {
        "n_distinct_lines": range(6),
        "n_mg_ac_preferred": (0, 1, 2),
        "n_mg_ac_amt_rec": (0, 1, 5),
        "n_mg_ac_gl_dflt": (0, 1, 3, 4),
    }
    for name, indices in key_indices.items():
        keys = {"-".join(line[i] or "" for i in indices) for line in lines}
        assert counts[name] == len(
            {key.rstrip().lower() for key in keys} if ignore_case else keys
        )
    assert counts.n_lines == len(lines)


def test_defaults_are_resolved_without_rejoining_ledgers(spark, messy_dir):
    assert physical_plan(resolve_group_defaults(spark, messy_dir)).count("Join") == 1


def test_weighted_deduplication_joins_account_masters_after_large_masters(
    spark, messy_dir
):
    tables = ParquetTables(spark, messy_dir)
    plan = physical_plan(
        deduplicate_with_weights(Sheet(tables["map_lines"]), MasterData(tables))
    )
    assert re.findall(r"Join \[(\w+)#", plan) == ["account_key", "gl", "mg"]


def test_aqe_does_not_coalesce_deduplication_partitions(spark, messy_dir):
    aqe_settings = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.shuffle.partitions": 20,
    }
    with settings(spark, NO_BROADCAST_SETTINGS | aqe_settings):
        distinct_df = Sheet(
            ParquetTables(spark, messy_dir)["map_lines"]
        ).distinct_lines()
        assert distinct_df.rdd.getNumPartitions() == 20
