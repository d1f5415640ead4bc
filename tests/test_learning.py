"""Tests for model predictions: holdout accuracy, label leakage and validity of draft lines."""

from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from ledgergate import ParquetTables, validate
from ledgergate.learning import flags, queries
from ledgergate.learning.drafts import draft_lines
from ledgergate.learning.oddities import score_lines
from ledgergate.plain_sql import plain_sql
from tests.support import (
    to_multiset,
    connect_duckdb,
    make_input_df,
    make_tables_with_masters,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def load_segments(data_dir):
    segments = connect_duckdb(data_dir).sql(
        "SELECT mg, left(min(gt_code), 3) FROM mg_gt GROUP BY mg"
    )
    return dict(segments.fetchall())


def only(values):
    return next(iter(values)) if len(values) == 1 else None


def accuracy(predictions, labels):
    assert len(labels) >= 1000
    return sum(predictions[key] == label for key, label in labels.items()) / len(labels)


def is_held_out(key):
    return key[0].endswith(("0", "5"))


def test_receive_by_amount_meets_segment_majority_baseline(spark, large_dir):
    observed_flags = defaultdict(set)
    for mg, ac, flag in (
        connect_duckdb(large_dir)
        .sql("SELECT mg, ac, amt_rec FROM map_lines")
        .fetchall()
    ):
        observed_flags[mg, ac] |= {flag} & {"Yes", "No"}
    labels = {
        pair: only(values)
        for pair, values in observed_flags.items()
        if None not in pair
    }
    segments = load_segments(large_dir)
    label_counts = Counter(
        (segments.get(pair[0]), label)
        for pair, label in labels.items()
        if not is_held_out(pair)
    )

    rows = queries.learn_receive_by_amount(spark, large_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (*pair, is_held_out(pair), label)
        for pair, label in labels.items()
        if is_held_out(pair) or label is None
    )
    assert all(0 <= row.p_yes <= 1 for row in rows)
    assert all(row.predicted == ("Yes" if row.p_yes >= 0.5 else "No") for row in rows)
    holdout_labels = {
        pair: label for pair, label in labels.items() if is_held_out(pair) and label
    }
    baseline = {
        pair: max(
            ["No", "Yes"], key=lambda flag: label_counts[segments.get(pair[0]), flag]
        )
        for pair in holdout_labels
    }
    predictions = {row[:2]: row.predicted for row in rows}
    assert (
        accuracy(predictions, holdout_labels)
        >= accuracy(baseline, holdout_labels) - 0.01
    )


@pytest.mark.parametrize(
    "query, columns, by_segment",
    [
        (queries.learn_preferred_account, "mg, ac, preferred", True),
        (queries.learn_default_ledger, "mg, ac, gl, dflt", False),
    ],
)
def test_choice_predictions_meet_win_rate_baseline(
    spark, large_dir, query, columns, by_segment
):
    candidates = defaultdict(set)
    flagged = defaultdict(set)
    for *key, candidate, flag in (
        connect_duckdb(large_dir).sql(f"SELECT {columns} FROM map_lines").fetchall()
    ):
        if None not in (*key, candidate):
            candidates[tuple(key)].add(candidate)
            flagged[tuple(key)] |= {candidate} if flag in ("Yes", "1") else set()
    labels = {key: only(selected) for key, selected in flagged.items()}
    segments = load_segments(large_dir) if by_segment else {}
    win_counts = Counter()
    candidate_counts = Counter()
    for key, label in labels.items():
        if label is not None and not is_held_out(key):
            win_counts[segments.get(key[0]), label] += 1
            candidate_counts.update(
                (segments.get(key[0]), candidate) for candidate in candidates[key]
            )

    def predict_by_win_rate(key):
        pairs = [
            (segments.get(key[0]), candidate) for candidate in sorted(candidates[key])
        ]
        return max(
            pairs, key=lambda pair: win_counts[pair] / max(candidate_counts[pair], 1)
        )[1]

    rows = query(spark, large_dir).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        (*key, is_held_out(key), len(candidates[key]), label)
        for key, label in labels.items()
        if is_held_out(key) or label is None
    )
    predictions = {row[:-4]: row.predicted for row in rows}
    assert all(prediction in candidates[key] for key, prediction in predictions.items())
    holdout_labels = {
        key: label
        for key, label in labels.items()
        if is_held_out(key) and label is not None and len(candidates[key]) > 1
    }
    baseline = {key: predict_by_win_rate(key) for key in holdout_labels}
    assert (
        accuracy(predictions, holdout_labels)
        >= accuracy(baseline, holdout_labels) - 0.01
    )


@pytest.mark.parametrize(
    "propose, flag",
    [
        (flags.propose_receive_by_amount, "amt_rec"),
        (flags.PREFERRED_ACCOUNT.propose, "preferred"),
        (flags.DEFAULT_LEDGER.propose, "dflt"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, messy_dir, propose, flag):
    tables = dict(ParquetTables(spark, messy_dir))
    overwritten_flag = when(flags.is_held_out(), "Yes").otherwise(col(flag))
    modified_df = tables["map_lines"].withColumn(flag, overwritten_flag).repartition(4)
    expected = to_multiset(propose(tables).drop("label"))
    assert expected and expected == to_multiset(
        propose({**tables, "map_lines": modified_df}).drop("label")
    )


def test_drafts_recover_holdout_groups_and_pass_sheet_checks(spark, medium_dir):
    tables = dict(ParquetTables(spark, medium_dir))
    sheet_df = tables["map_lines"]
    drafts = draft_lines(
        {**tables, "map_lines": sheet_df.filter(~flags.is_held_out())}
    ).toArrow()
    connection = connect_duckdb(medium_dir)
    connection.register("drafts", drafts)

    def fetch_first_row(query):
        return connection.sql(query).fetchall()[0]

    assert fetch_first_row("""SELECT count(*) FROM commodity_codes
           ANTI JOIN (SELECT mg FROM map_lines WHERE right(mg, 1) NOT IN ('0', '5')
                      UNION SELECT mg FROM drafts) ON mg = uniquename
           WHERE uniquename IS NOT NULL""") == (0,)
    ledger_recall, account_accuracy, amt_rec_accuracy = fetch_first_row(
        """SELECT avg((d.gl IS NOT NULL)::INT), avg((d.ac = l.ac)::INT),
                  avg((d.amt_rec = l.amt_rec)::INT)
           FROM map_lines l LEFT JOIN drafts d ON d.mg = l.mg AND d.gl = l.gl
           WHERE l.mg IN (SELECT mg FROM drafts)"""
    )
    assert ledger_recall > 0.9 and account_accuracy > 0.55 and amt_rec_accuracy > 0.7

    connection.sql("CREATE OR REPLACE VIEW map_lines AS FROM drafts")
    assert fetch_first_row(f"""SELECT count(*) FROM ({plain_sql("line_outcomes")})
            WHERE c03 || c04 || c05 || c07 || c08 || c09 || c10 || c11 || c12 IS DISTINCT FROM ''
               OR (ledger_from = 'allowed combination' AND c16 <> '')""") == (0,)


def test_unusual_lines_flags_exactly_the_injected_anomalies(spark, tmp_path):
    segment_defaults = {
        "T10": ("Cost Center", "0600000010", "No"),
        "T20": ("Project", "0500000020", "Yes"),
    }
    lines = [
        (f"{segment}-{number}", ac, "Yes", gl, "Yes", amt_rec)
        for segment, (ac, gl, amt_rec) in segment_defaults.items()
        for number in range(30)
    ]
    lines += [
        (mg, ac, "Yes", "0900000010", "No", amt_rec) for mg, ac, *_, amt_rec in lines
    ]
    anomalies = {
        (
            "T10-ledger",
            "Project",
            "Yes",
            "0500000020",
            "Yes",
            "No",
        ): "other kinds of group",
        ("T10-class", "Cost Center", "Yes", "0100000010", "Yes", "No"): "ledger class",
        ("T10-amount", "Cost Center", "Yes", "0600000010", "Yes", "Yes"): "receiving",
    }
    invalid_line = ("T10-invalid", "Project", "Yes", "0500000020", "No", "No")
    tables = make_tables_with_masters([*lines, *anomalies, invalid_line])
    tables["mg_gt"] = tables["mg_pg"] = [(mg, mg[:3]) for mg, _ in tables["mg_gt"]]

    scored_rows = queries.unusual_lines(spark, write_tables(tmp_path, tables)).collect()
    assert to_multiset(row[:6] for row in scored_rows) == to_multiset(
        [*lines, *anomalies]
    )
    flagged = {row[:6]: row.reason for row in scored_rows if row.unusual}
    assert flagged.keys() == anomalies.keys()
    assert all(anomalies[line] in reason for line, reason in flagged.items())


def test_detects_cross_segment_ledgers_injected_into_sample_sheet(spark, medium_dir):
    connection = connect_duckdb(medium_dir)
    connection.sql(f"""CREATE TABLE sound AS
            SELECT DISTINCT mg, ac, preferred, gl, dflt, amt_rec, left(gt_code, 3) AS segment
            FROM ({plain_sql("valid_entries")})
            QUALIFY count(DISTINCT gl) OVER (PARTITION BY mg) < 25""")
    # Pick a frequently used ledger of the same class that no group in the line's segment uses.
    anomalies = connection.sql(
        """SELECT mg, ac, preferred, other.gl, 'No', amt_rec
           FROM sound
           JOIN (SELECT gl, list(segment) AS users FROM sound
                 GROUP BY gl HAVING count(*) > 40) other
               ON left(other.gl, 2) = left(sound.gl, 2) AND NOT list_contains(users, segment)
           QUALIFY row_number() OVER (PARTITION BY other.gl ORDER BY md5(mg || other.gl), ac) = 1"""
    ).fetchall()
    tables = dict(ParquetTables(spark, medium_dir))
    extra_rows = {
        "map_lines": anomalies,
        "allowed_combos": [(f"{line[0]}-{line[3]}",) for line in anomalies],
    }
    for name, rows in extra_rows.items():
        tables[name] = tables[name].union(make_input_df(spark, name, rows))

    is_unusual = {
        row[:6]: row.unusual for row in score_lines(validate(tables)).collect()
    }
    normal_lines = connection.sql("SELECT * EXCLUDE (segment) FROM sound").fetchall()
    assert len(anomalies) > 30
    assert mean(is_unusual[line] for line in anomalies) > 0.8
    assert mean(is_unusual[line] for line in normal_lines) < 0.02
