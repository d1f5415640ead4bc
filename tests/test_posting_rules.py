"""Test check 15 against its specification for all tables of up to two rules over a small domain."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement, product

from ledgergate.checks.posting import count_outcomes_by_firm
from ledgergate.checks.queries import check_15_posting_rules
from tests.support import (
    to_multiset,
    make_input_df,
    make_tables_with_masters,
    write_tables,
)

UNKNOWN = "Unknown Error"
ABSENT = "GL is Not Present in GAR"
OUTCOMES_BY_PERMISSIONS = {
    ("X", True): "",
    ("X", False): "No WBS Types Are Allowed",
    (None, True): "AP Entry Not Allowed",
    (None, False): "BOTH AP Entry And WBS Types Are Not Allowed",
}


def expected_outcomes(gl, rules):
    matching_rules = [rule for rule in rules if gl is not None and rule[0] == gl]
    for gl_from, gl_to, ap, proj in matching_rules:
        if gl_to is None:
            yield UNKNOWN
        elif gl_to != gl_from:
            yield "GL value Mismatch between FROM and TO Columns"
        else:
            yield OUTCOMES_BY_PERMISSIONS.get((ap, proj is not None), UNKNOWN)
    if not matching_rules:
        is_known_absent = any(
            all(rule[bound] not in (gl, None) for rule in rules) for bound in (0, 1)
        )
        yield ABSENT if gl is not None and is_known_absent else UNKNOWN


def test_outcomes_match_specification_for_all_small_rule_tables(spark):
    bounds = ["1", "2", None]
    rules = list(product(bounds, bounds, ["X", "x", None], ["", None]))
    rules_by_firm = dict(
        enumerate([*zip(rules), *combinations_with_replacement(rules, 2)])
    )
    ledgers = ["1", "1", "1", "2", "3", "3", None]

    ledgers_by_outcome = defaultdict(list)
    for (firm, firm_rules), gl in product(rules_by_firm.items(), ledgers):
        for outcome in expected_outcomes(gl, firm_rules):
            ledgers_by_outcome[str(firm), outcome].append(gl)
    expected = Counter(
        (*key, len(gls), len(set(gls) - {None}))
        for key, gls in ledgers_by_outcome.items()
    )

    lines_df = make_input_df(
        spark, "map_lines", [("M", "A", "1", gl, "1", "No") for gl in ledgers]
    )
    all_rules = [
        (*rule, str(firm))
        for firm, firm_rules in rules_by_firm.items()
        for rule in firm_rules
    ]
    assert (
        to_multiset(
            count_outcomes_by_firm(
                lines_df, make_input_df(spark, "posting_rules", all_rules)
            )
        )
        == expected
    )


def test_all_ledgers_including_null_are_absent_when_firm_has_no_rules(spark, tmp_path):
    lines = [("M", "A", "Yes", gl, "Yes", "No") for gl in ("1", None)]
    checked_df = check_15_posting_rules(
        spark, write_tables(tmp_path, make_tables_with_masters(lines)), "F'9"
    )
    assert [line.c15 for line in checked_df.collect()] == [ABSENT, ABSENT]
