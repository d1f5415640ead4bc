"""Case-insensitive validation matches exact validation on case- and space-normalised tables."""

import random
from collections import Counter

import pyarrow.parquet as pq

from ledgergate import ParquetTables, validate
from ledgergate.analysis.summaries import resolve_defaults
from ledgergate.functions.verdicts import CHECKS
from ledgergate.plain_sql import plain_sql
from ledgergate.plans.queries import case_insensitive_report
from ledgergate.sources.tables import LINE_COLUMNS, MASTER_COLUMNS
from tests.support import (
    connect_duckdb,
    make_tables_with_masters,
    make_dirty_tables,
    write_tables,
)

CONSTANTS = {"yes": "Yes", "no": "No", "x": "X", "f1": "F1"}


def normalised(value):
    if value is None:
        return None
    return CONSTANTS.get(value.rstrip(" ").lower(), value.rstrip(" ").lower())


def test_report_matches_exact_report_on_normalised_tables(spark, tmp_path):
    rng = random.Random(3)
    rows = make_dirty_tables(seed=11)
    # Trailing spaces in a group code end up inside its combination key; the next test covers this.
    rows["map_lines"] = [
        (mg and mg.rstrip(" "), *rest) for mg, *rest in rows["map_lines"]
    ]

    def write_transformed(folder, transform):
        names = ["map_lines", "scope_codes", *MASTER_COLUMNS]
        tables = {
            name: [tuple(map(transform, row)) for row in rows[name]] for name in names
        }
        return write_tables(tmp_path / folder, tables)

    mixed_case_dir = write_transformed(
        "scrambled", lambda v: v and rng.choice([v, v.upper(), v.lower()])
    )
    columns = ", ".join(["bukrs", *LINE_COLUMNS, *(check.column for check in CHECKS)])
    expected = connect_duckdb(write_transformed("normalised", normalised)).sql(
        f"SELECT {columns} FROM ({plain_sql('report_entries')})"
    )
    entries = case_insensitive_report(spark, mixed_case_dir).collect()
    assert entries
    actual = Counter((*map(normalised, entry[:7]), *entry[7:]) for entry in entries)
    assert actual == Counter(expected.fetchall())


def test_preserves_original_values_and_ignores_only_trailing_spaces(spark, tmp_path):
    tables = make_tables_with_masters(
        [(mg, "Ac", "Yes", "G1", "Yes", "No") for mg in ("M1", "M2", "M3", "M4")]
    )
    tables["company_codes"] = [("B310", "V003")]
    tables["scope_codes"] = [("b310 ",)]
    tables["ledger_accounts"] = [("b310", "g1")]
    tables["map_lines"] = [
        ("m1", "AC ", "yes ", "g1 ", "1 ", "NO"),
        ("M2 ", "Ac", "Yes", "G1", "Yes", "No"),
        (" M3", "Ac", "Yes", "G1", "Yes", "No"),
        ("M4", "Ac", "Yes", "G1", "Yes", "No"),
        ("m4", "ac", "YES", "G1", "1", "no"),
    ]
    data_dir = write_tables(tmp_path, tables)
    failed_checks = {
        entry[:7]: [check.number for check in CHECKS if entry[check.column] != ""]
        for entry in case_insensitive_report(spark, data_dir).collect()
    }
    assert failed_checks == {
        ("B310", "m1", "AC ", "Yes", "g1 ", "Yes", "NO"): [],
        ("B310", "M2 ", "Ac", "Yes", "G1", "Yes", "No"): [16],
        ("B310", " M3", "Ac", "Yes", "G1", "Yes", "No"): [1, 13, 14, 16],
        ("B310", "M4", "Ac", "Yes", "G1", "Yes", "No"): [6, 11, 12],
        ("B310", "m4", "ac", "Yes", "G1", "Yes", "no"): [6, 11, 12],
    }
    counts = (
        validate(ParquetTables(spark, data_dir), ignore_case=True)
        .count_checks()
        .first()
    )
    assert (counts.n_lines, counts.n_distinct_lines, counts.n_mg, counts.n_both_mg) == (
        5,
        4,
        4,
        4,
    )


def test_summaries_match_ledgers_ignoring_case_and_trailing_spaces(spark, tmp_path):
    tables = make_tables_with_masters([("M1", "Ac", "Yes", "G1", "Yes", "No")])
    tables["map_lines"] = [("m1", "AC", "YES", "G1 ", "yes", "No")]
    parquet_tables = ParquetTables(spark, write_tables(tmp_path, tables))
    [default] = resolve_defaults(
        validate(parquet_tables, with_codes=True, ignore_case=True)
    ).collect()
    assert tuple(default) == ("0110", "m1", True, "AC", "G1 ", "No", "AT-Ac", 1, 1)
