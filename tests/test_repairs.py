"""Check that repairs fix data entry errors and change nothing else. The errors are synthetic."""

from ledgergate import ParquetTables
from ledgergate.analysis.repairs import repair_lines
from ledgergate.sources.tables import LINE_COLUMNS
from tests.support import to_multiset, make_input_df


def test_only_rewrites_unknown_codes_to_known_codes(spark):
    lines = [
        ("M1", "Cost Center", "Yes", "0600000010", "No", "Yes"),
        (" m1\t", " Cost Center ", "YES", "600000010", "0", "1"),
        ("m2", " ", "yeſ", "7", "Y", "no"),
        ("m3", "", None, "8", "No\n", ""),
    ]
    tables = {
        "map_lines": lines,
        "commodity_codes": [("M1",), ("M2",), ("m2",)],
        "ledger_accounts": [(None, "0600000010"), ("a", "7"), ("a", "0000000007")],
    }
    repaired_df = repair_lines(
        {name: make_input_df(spark, name, rows) for name, rows in tables.items()}
    )
    assert to_multiset(repaired_df) == to_multiset(
        [
            (*lines[0], 2, 1),
            ("m2", None, "yeſ", "7", "Y", "No", 1, 1),
            ("m3", None, None, "8", "No\n", None, 1, 1),
        ]
    )


def test_repair_is_idempotent(spark, messy_dir):
    tables = dict(ParquetTables(spark, messy_dir))
    repaired_rows = repair_lines(tables).select(*LINE_COLUMNS).collect()
    rerun_df = repair_lines(
        {**tables, "map_lines": make_input_df(spark, "map_lines", repaired_rows)}
    )
    assert to_multiset(rerun_df) == to_multiset((*line, 1, 0) for line in repaired_rows)
