"""Check accuracy guarantees of sketches, sampling and similarity search against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from ledgergate.analysis import profiling, queries
from ledgergate.sources.tables import LINE_COLUMNS
from tests.support import to_multiset, connect_duckdb, make_input_df


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    lines = connect_duckdb(data_dir).sql("SELECT mg, ac, gl FROM map_lines").fetchall()
    exact_counts = Counter(
        (name, code)
        for line in lines
        for name, code in zip(["mg", "ac", "gl"], line)
        if code is not None
    )
    estimates = {
        row[:2]: row.n_lines
        for row in queries.approx_heavy_codes(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        code for code, n in exact_counts.items() if n >= 0.005 * len(lines)
    }
    for code, estimate in estimates.items():
        assert exact_counts[code] >= 0.004 * len(lines)
        assert abs(estimate - exact_counts[code]) <= 0.001 * len(lines)


def test_size_percentiles_are_within_rank_error(spark, data_dir):
    measures = {
        "lines_per_group": "count(*) FROM map_lines WHERE mg NOT NULL GROUP BY mg",
        "ledgers_per_pair": (
            "count(DISTINCT gl) FROM map_lines WHERE (mg || ac) NOT NULL GROUP BY mg, ac"
        ),
        "groups_per_ledger": "count(DISTINCT mg) FROM map_lines WHERE gl NOT NULL GROUP BY gl",
    }
    rows = queries.approx_group_sizes(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (m, p) for m in measures for p in (50, 90, 99, 100)
    )
    for measure, pct, size, n_units in rows:
        sizes = sorted(
            n
            for (n,) in connect_duckdb(data_dir)
            .sql(f"SELECT {measures[measure]}")
            .fetchall()
        )
        assert n_units == len(sizes) and size in sizes
        assert bisect_left(sizes, size) <= (pct / 100 + 0.001) * n_units
        assert bisect_right(sizes, size) >= (pct / 100 - 0.001) * n_units
        assert pct < 100 or size == sizes[-1]


def test_empty_sheet_has_profile_but_no_heavy_hitters_or_percentiles(spark):
    empty_df = make_input_df(spark, "map_lines", [])
    assert profiling.find_heavy_hitters(empty_df).isEmpty()
    assert profiling.compute_size_percentiles(empty_df).isEmpty()
    empty_stats = (0, 0, 0, 0, 0, None, None, 0)
    assert to_multiset(profiling.profile_columns(empty_df)) == to_multiset(
        (name, *empty_stats) for name in LINE_COLUMNS
    )


def test_similar_groups_returns_exactly_the_groups_with_near_duplicates(
    spark, data_dir
):
    pairs = connect_duckdb(data_dir).sql("""
        WITH items AS (
            SELECT *, count(*) OVER (PARTITION BY mg) AS n
            FROM (SELECT DISTINCT mg, ac, gl FROM map_lines WHERE (mg || ac || gl) NOT NULL))
        SELECT a.mg, a.n, b.mg, count(*) / (a.n + b.n - count(*)) AS similarity
        FROM items a JOIN items b ON a.ac = b.ac AND a.gl = b.gl AND a.mg <> b.mg
        GROUP BY a.mg, a.n, b.mg, b.n
        HAVING similarity >= 0.8
        """)
    expected = set(pairs.fetchall())
    actual = to_multiset(queries.similar_groups(spark, data_dir))
    assert actual.keys() <= expected
    assert sorted(row[0] for row in actual.elements()) == sorted(
        {row[0] for row in expected}
    )
