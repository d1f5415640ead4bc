"""Tests for validation outcomes on handwritten sheets, with one material group per scenario."""

from collections import Counter

import pytest

from ledgergate import ParquetTables, validate
from ledgergate.analysis.summaries import score_companies, summarise_outcomes
from ledgergate.checks.companies import get_companies_in_scope, matched_ledger_columns
from ledgergate.checks.counts import COUNT_CHECKS
from ledgergate.checks.queries import check_09_10_contradictions
from ledgergate.checks.sheet import Sheet
from ledgergate.functions.verdicts import CHECKS, OPEN_LEDGER, outcome_columns
from ledgergate.sources.tables import LINE_COLUMNS
from tests.support import assert_matches_sql, make_tables_with_masters, write_tables

SHEET = [
    ("clean", "A", "Yes", "G1", "Yes", "No"),
    ("digits", "A", "1", "G1", "1", "No"),
    ("amount 1", "A", "Yes", "G1", "Yes", "1"),
    ("unwanted", "A", "No", "G1", "Yes", "No"),
    ("undecided", "A", "TBD", "G1", "Yes", "No"),
    ("two words", "A", "TBD", "G1", "Yes", "No"),
    ("two words", "A", "tbd", "G2", "No", "No"),
    ("two liked", "A", "Yes", "G1", "Yes", "No"),
    ("two liked", "B", "Yes", "G1", "Yes", "No"),
    ("hidden", "A", "Yes", "G1", "Yes", "No"),
    ("hidden", "A", "No", "G2", "bad", "Yes"),
    ("unjudged", "A", "Yes", "G1", "bad", "No"),
    ("no flags", "A", None, "G1", "No", None),
    ("twice", "A", "Yes", "G1", "Yes", "No"),
    ("twice", "A", "1", "G1", "1", "No"),
    ("two pgs", "A", "Yes", "G1", "Yes", "No"),
    ("null codes", "A", "Yes", "G1", "Yes", "No"),
    (None, "A", "Yes", "G1", "Yes", "No"),
    ("null ac", None, "Yes", "G1", "Yes", "No"),
    ("null gl", "A", "Yes", None, "Yes", "No"),
    ("spaced", "Cost  Center", "Yes", "G1", "Yes", "No"),
    ("spaced", "CostCenter", "No", "G1", "Yes", "No"),
    ("two rules", "A", "Yes", "G3", "Yes", "No"),
    ("open twice", "A", "Yes", "G4", "Yes", "No"),
    ("closed", "A", "Yes", "G5", "Yes", "No"),
]
MISSING_PAIR_VERDICTS = dict.fromkeys(["c09", "c10", "c11", "c12"])
MISSING_GROUP_VERDICTS = dict.fromkeys(["c07", "c08"])
BAD_PREFERRED = {
    "c03": 'Value Other Than Yes/No in "Is Preferred Account Assignment?" column'
}
BAD_DEFAULT = {"c04": 'Value Other Than Yes/No in "Is Default GL?" column'}
BAD_AMOUNT = {
    "c05": 'Value Other Than Yes/No in "Requires Receive by Amount to be enabled?" column'
}
DUPLICATE = {"c06": "Duplicate Row"}

# Expected non-passing outcomes by material group, with one dict per entry.
EXPECTED = {
    "clean": [{}],
    "digits": [{}],
    "amount 1": [BAD_AMOUNT],
    "unwanted": [{"c07": None, "c08": "No Preferred Account Assignment"}],
    "undecided": [BAD_PREFERRED | MISSING_GROUP_VERDICTS],
    "two words": [
        BAD_PREFERRED
        | MISSING_GROUP_VERDICTS
        | {"c09": "Contradictory AccountAssignment Preference"}
    ]
    * 2,
    "two liked": [{"c07": "More than one Preferred Account Assignment"}] * 2,
    "hidden": [{}, BAD_DEFAULT],
    "unjudged": [BAD_DEFAULT | MISSING_PAIR_VERDICTS],
    "no flags": [
        BAD_PREFERRED
        | BAD_AMOUNT
        | MISSING_GROUP_VERDICTS
        | {
            "c09": "Unknown Error",
            "c10": "Unknown Error",
            "c11": "No Default GL Chosen",
        }
    ],
    "twice": [
        DUPLICATE
        | {
            "c11": "More than 1 Default GL Chosen",
            "c12": "Yes-Duplicate GL in the MG-AC Combo",
        }
    ]
    * 2,
    "two pgs": [DUPLICATE] * 2,
    "null codes": [{}],
    None: [
        MISSING_GROUP_VERDICTS
        | MISSING_PAIR_VERDICTS
        | {"c01": "Invalid MG", "c16": "Invalid MGGL(FMD)"}
        | {"c13": "No Valid PG Mapping", "c14": "No Valid GTCode Mapping"}
    ],
    "null ac": [
        MISSING_PAIR_VERDICTS
        | {"c02": "Invalid Account Assignment", "c07": "Unknown Error"}
    ],
    "null gl": [
        {"c15": "Unknown Error", "c16": "Invalid MGGL(FMD)", "c17": "Invalid CC-GL"}
    ],
    "spaced": [{}, {}],
    "two rules": [DUPLICATE, DUPLICATE | {"c15": "AP Entry Not Allowed"}],
    "open twice": [{}, {}],
    "closed": [{"c17": "Invalid CC-GL"}],
}


@pytest.fixture(scope="module")
def scenario_dir(tmp_path_factory):
    tables = make_tables_with_masters(SHEET)
    for table_name in ("mg_pg", "mg_gt"):
        tables[table_name] = [
            (mg, None if mg == "null codes" else code)
            for mg, code in tables[table_name]
        ]
    tables["mg_pg"].append(("two pgs", "002"))
    tables["mg_gt"].append(("clean", "T09"))
    tables["posting_rules"] += [
        ("G3", "G3", None, "CL", "F1"),
        ("G1", "G1", None, None, "F2"),
    ]
    tables["ledger_accounts"].append(("0110", "G4"))
    tables["ledger_accounts"].remove(("0110", "G5"))
    tables["scope_codes"] *= 2
    return write_tables(tmp_path_factory.mktemp("scenarios"), tables)


def test_empty_scope_produces_no_entries(spark, scenario_dir):
    tables = ParquetTables(spark, scenario_dir)
    validation = validate(tables, scope=tables["scope_codes"].limit(0))
    assert validation.entries().all().isEmpty()
    assert summarise_outcomes(validation).isEmpty()


def test_company_share_is_null_for_empty_sheet(spark, scenario_dir):
    tables = ParquetTables(spark, scenario_dir)
    validation = validate(tables, sheet=tables["map_lines"].limit(0))
    [company] = score_companies(validation, tables["scope_codes"]).collect()
    assert tuple(company) == ("0110", True, 0, 0, 0, None)


def test_splitting_scope_into_blocks_preserves_entries(spark, small_dir):
    tables = ParquetTables(spark, small_dir)
    sheet = Sheet(tables["map_lines"])
    lines_df = sheet.stored.selectExpr("*", "1 AS weight")
    companies = get_companies_in_scope(tables, tables["scope_codes"], block_size=1)

    entries_df = companies.entries(
        companies.slices(companies.per_block(lines_df, sheet.lookups))
    )
    entries_df = entries_df.withColumns(matched_ledger_columns())
    entries_df = entries_df.select(
        "bukrs", *LINE_COLUMNS, *matched_ledger_columns(), *outcome_columns(OPEN_LEDGER)
    )
    assert_matches_sql(entries_df, small_dir, "check_17_company_ledger")

    counts_df = (
        companies.tally(lines_df, sheet.lookups)
        .groupBy(*outcome_columns(OPEN_LEDGER))
        .sum("n_entries")
    )
    assert dict(counts_df.collect()) == Counter(
        entry.c17 for entry in entries_df.collect()
    )


def test_invalid_flags_contradict_only_when_raw_values_differ(spark, tmp_path):
    flags_by_group = {
        "same": ["TBD", "TBD"],
        "other": ["TBD", "TBD "],
        "recoded": ["Yes", "1"],
    }
    lines = [
        (mg, "A", flag, "G1", "No", flag)
        for mg in flags_by_group
        for flag in flags_by_group[mg]
    ]
    result_df = check_09_10_contradictions(
        spark, write_tables(tmp_path, {"map_lines": lines})
    )
    assert {(row.mg, row.c09 != "", row.c10 != "") for row in result_df.collect()} == {
        ("same", False, False),
        ("other", True, True),
        ("recoded", False, True),
    }
