"""Tests for taxonomy conflicts involving a catch-all group with many codes and many ledgers."""

from ledgergate.analysis.queries import taxonomy_conflicts
from ledgergate.operators.grid import grid_join
from tests.support import to_multiset, largest_task_share, settings, write_tables


def test_conflicts_with_and_without_the_catch_all_group(spark, tmp_path):
    ledgers_by_group = {
        "all": [f"L{n:04}" for n in range(1, 2001)],
        "a": ["L0007"],
        "b": ["L0007"],
    }
    ledgers_by_group |= {"low": ["L0000"], "high": ["X"]}
    groups_by_code = {f"own{n}": ["all"] for n in range(2000)}
    groups_by_code |= {
        "agreed": ["a", "b"],
        "inside": ["all", "a", "b"],
        "small": ["a", "high"],
    }
    groups_by_code |= {"below": ["all", "low"], "above": ["all", "high"]}
    tables = {
        "map_lines": [
            (mg, "A", "1", gl, "Yes", "No")
            for mg in ledgers_by_group
            for gl in ledgers_by_group[mg]
        ],
        "mg_gt": [(mg, code) for code in groups_by_code for mg in groups_by_code[code]]
        * 2,
    }
    assert to_multiset(
        taxonomy_conflicts(spark, write_tables(tmp_path, tables))
    ) == to_multiset(
        [
            ("inside", 3, 2000, "L0007", 3),
            ("small", 2, 2, "L0007", 1),
            ("below", 2, 2001, "L0000", 1),
            ("above", 2, 2001, "L0001", 1),
        ]
    )


def test_conflicts_between_two_catch_all_groups_with_shared_codes(spark, tmp_path):
    ledgers_by_group = {"one": range(3000), "two": range(2000, 4000), "small": [2500]}
    groups_by_code = {f"both{n}": ["one", "two"] for n in range(3000)} | {
        "all": list(ledgers_by_group)
    }
    tables = {
        "map_lines": [
            (mg, "A", "1", f"L{n:04}", "1", "No")
            for mg in ledgers_by_group
            for n in ledgers_by_group[mg]
        ],
        "mg_gt": [(mg, code) for code in groups_by_code for mg in groups_by_code[code]],
    }
    assert to_multiset(
        taxonomy_conflicts(spark, write_tables(tmp_path, tables))
    ) == to_multiset(
        [
            ("all", 3, 4000, "L2500", 3),
            *[(f"both{n}", 2, 4000, "L2000", 2) for n in range(3000)],
        ]
    )


def test_grid_join_balances_hot_key_pairs_across_tasks(spark):
    codes_df = spark.range(3000).selectExpr("if(id < 2500, 0, id) AS mg", "id AS code")
    ledgers_df = codes_df.toDF("mg", "ledger")
    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": True}
    ):
        pairs_df = grid_join(codes_df, ledgers_df, "mg")
        assert pairs_df.count() == 2500**2 + 500 and largest_task_share(pairs_df) < 0.2
