"""Tests for count verdicts on handcrafted sheets and error bounds of approximate counts."""

import pytest

from ledgergate.checks.counts import (
    COUNT_NAMES,
    compute_approx_counts,
    compute_exact_counts,
    with_count_verdicts,
)
from ledgergate.checks.queries import approx_sheet_counts
from ledgergate.plain_sql import plain_sql
from ledgergate.sources.tables import LINE_COLUMNS
from tests.support import connect_duckdb, make_df, make_input_df

VERDICT_NAMES = ("v03", "v07", "v09", "v12", "v13", "v15")


def line(mg="M", ac="A", preferred="Yes", gl="G1", dflt="Yes", amt_rec="No"):
    return (mg, ac, preferred, gl, dflt, amt_rec)


# Sheet name -> (lines, expected failure verdicts). Unlisted checks are expected to pass.
SHEETS = {
    "clean": ([line(), line(gl="G2", preferred="1", dflt="0")], {}),
    "repeated line": (
        [line(), line(dflt="1")],
        {"v03": "Yes-Duplicates in MG_AC_GL_Map", "v15": "Unknown error"},
    ),
    "same text, other values": (
        [line("A-B", "C"), line("A", "B-C")],
        {
            "v03": "Yes-Duplicates in MG_AC_GL_Map",
            "v12": "Unknown Error",
            "v15": "Unknown error",
        },
    ),
    "preference contradicts": (
        [line(), line(preferred="No", gl="G2", dflt="No")],
        {
            "v07": "AC is marked both Yes/No for some MG(s)",
            "v12": "AC Preference Contradiction",
        },
    ),
    "amount contradicts": (
        [line(), line(gl="G2", dflt="No", amt_rec="Yes")],
        {"v09": "ReceiveByAmount is marked both Yes/No for some MG-AC Combo(s)"},
    ),
    "default contradicts": (
        [line(), line(dflt="No")],
        {
            "v13": "GL is marked both Yes/No for some MG-AC Combo(s)",
            "v15": "Unknown error",
        },
    ),
    "longer texts collide": (
        [line(amt_rec="B-No"), line(ac="A-B", preferred="No")],
        {"v09": "Unknown error"},
    ),
    "none preferred": (
        [line(preferred="No")],
        {"v12": "MGs with no Preferred AC exist", "v15": "Unknown error"},
    ),
    "two preferred": (
        [line(), line(ac="B")],
        {"v12": "Unknown Error", "v15": "Unknown error"},
    ),
    "two and none preferred": (
        [line(), line(ac="B"), line("N", preferred="No"), line("O", preferred="No")],
        {"v12": "MGs with Both >1 and 0 Preferred AC exist", "v15": "Unknown error"},
    ),
    "no default": ([line(dflt="No")], {"v15": "MG-AC Combos with no Default GL exist"}),
    "two defaults": (
        [line(), line(gl="G2")],
        {"v15": "MG-AC Combos with >1 Default GL exist"},
    ),
    "two and no defaults": (
        [line(), line(gl="G2"), line("N", dflt="No")],
        {"v15": "MG-AC Combos with Both >1 and 0 Default GL exist"},
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    schema = ", ".join(f"{name} string" for name in ("sheet", *LINE_COLUMNS))
    rows = [(name, *values) for name, (lines, _) in SHEETS.items() for values in lines]
    verdicts_df = with_count_verdicts(
        compute_exact_counts(make_df(spark, schema, rows), by=["sheet"])
    )
    return {row.sheet: row for row in verdicts_df.collect()}


@pytest.mark.parametrize("name", SHEETS)
def test_count_verdicts(verdicts, name):
    actual = {verdict: verdicts[name][verdict] for verdict in VERDICT_NAMES}
    assert actual == dict.fromkeys(VERDICT_NAMES, "") | SHEETS[name][1]


def test_empty_sheet_has_zero_counts_and_passes(spark):
    empty_df = make_input_df(spark, "map_lines", [])
    assert (
        tuple(with_count_verdicts(compute_exact_counts(empty_df)).first())
        == (0,) * 14 + ("",) * 6
    )
    assert tuple(compute_approx_counts(empty_df).first()) == (0,) * 14


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir"])
def test_approx_counts_are_within_tolerance_and_line_counts_are_exact(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exact = dict(
        zip(
            COUNT_NAMES,
            connect_duckdb(data_dir).sql(plain_sql("sheet_counts")).fetchall()[0],
        )
    )
    for name, estimate in approx_sheet_counts(spark, data_dir).first().asDict().items():
        tolerance = (
            0 if name in ("n_lines", "n_both_lines") else max(2, 0.05 * exact[name])
        )
        assert abs(estimate - exact[name]) <= tolerance, name
