"""Compare the generic operators with brute-force results on small, skewed inputs."""

import random
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql.functions import desc

from ledgergate.operators import rules
from ledgergate.operators.components import connected_components
from ledgergate.operators.intervals import join_overlapping_ranges, sum_covering_ranges
from ledgergate.operators.ordering import add_row_numbers, running_totals
from ledgergate.operators.repeat import repeat_rows
from ledgergate.operators.similarity import compute_band_keys, find_similar_sets
from ledgergate.operators.spelling import match_within_one_edit
from tests.support import to_multiset, make_df

BOUNDS = [None, "", "0", "00", "01", "1", "10", "1 ", "5", "9", "Z", "a", "ｚ", "😀"]


def test_repeated_rows_are_numbered_without_gaps(spark):
    repeat_counts = {"none": 0, "one": 1, "few": 3, "edge": 1025, "many": 5000}
    repeated_df = repeat_rows(
        make_df(spark, "name string, n long", repeat_counts.items()), "n", ["name"]
    )
    assert to_multiset(repeated_df) == to_multiset(
        (name, n, i) for name, n in repeat_counts.items() for i in range(n)
    )


def test_row_numbers_and_running_totals_span_partitions(spark):
    rng = random.Random(2)
    rows = [(key, rng.choice([None, -3, 1, 8])) for key in range(500)]
    unsorted_df = make_df(spark, "key int, amount int", rng.sample(rows, len(rows)))
    totals = accumulate(amount or 0 for _, amount in rows)
    assert to_multiset(running_totals(unsorted_df, ["key"], ["amount"])) == to_multiset(
        enumerate(totals)
    )
    numbered_df = add_row_numbers(unsorted_df.orderBy(desc("key")), "place").select(
        "key", "place"
    )
    assert to_multiset(numbered_df) == to_multiset((key, 500 - key) for key, _ in rows)
    assert add_row_numbers(unsorted_df.limit(0), "place").isEmpty()


def test_covering_ranges_use_inclusive_bounds(spark):
    ranges = [(low, high, 1) for low, high in product(BOUNDS, BOUNDS)] + [
        ("0", "9", 100)
    ] * 2
    points = [*BOUNDS[1:], "05", "~"]
    totals_df = sum_covering_ranges(
        make_df(spark, "point string", zip(points)),
        "point",
        make_df(spark, "low string, high string, n int", ranges),
        ["n"],
    )
    non_null_ranges = [
        (low, high, n) for low, high, n in ranges if None not in (low, high)
    ]
    assert to_multiset(totals_df) == to_multiset(
        (point, sum(n for low, high, n in non_null_ranges if low <= point <= high))
        for point in points
    )


def test_range_join_returns_each_overlapping_pair_once(spark):
    rng = random.Random(4)
    left, right = (
        [(rng.choice(["k", "l", None]), *rng.choices(BOUNDS, k=2)) for _ in range(200)]
        for _ in range(2)
    )
    expected = {
        (a[0], a[1:], b[1:])
        for a, b in product(left, right)
        if None not in a + b and a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])
    }
    schema = "key string, low string, high string"
    pairs_df = join_overlapping_ranges(
        make_df(spark, schema, left), make_df(spark, schema, right), "key"
    )
    assert to_multiset(pairs_df) == to_multiset(expected)


def test_connected_components_on_long_paths_and_star_graphs(spark):
    sorted_path = list(range(1000))
    random_path = random.Random(3).sample(range(1000, 2000), 1000)
    edges = [*pairwise(sorted_path), *pairwise(random_path)]
    edges += [(2000, leaf) for leaf in range(2001, 3000)] * 2
    edges += [(3999, leaf) for leaf in range(3000, 3999)]
    edges += [(4000, 4000), (4001, None), (None, None)]
    labels_df = connected_components(make_df(spark, "one int, other int", edges))
    assert to_multiset(labels_df) == to_multiset(
        (node, node - node % 1000) for node in range(4000) if node % 1000
    )
    assert connected_components(
        make_df(spark, "one string, other string", [])
    ).isEmpty()


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_finds_every_set_with_a_near_duplicate(spark, threshold):
    rng = random.Random(6)
    sets = {
        f"small{n}": set(rng.sample(range(12), rng.randint(1, 11))) for n in range(120)
    }
    sets |= {f"copy{n}": {50, 51, 52} for n in range(60)}
    sets |= {f"almost{n}": {50, 51, 52, 100 + n} for n in range(30)}
    sets |= {
        "giant": set(range(3000)),
        "twin": set(range(600, 3000)),
        "far": set(range(1400)),
    }
    rows = [
        (name, item)
        for name, items in sets.items()
        for item in [*items, min(items), None]
    ]
    items_df = make_df(spark, "name string, item int", [*rows, (None, 1)])

    def jaccard_similarity(left, right):
        return len(sets[left] & sets[right]) / len(sets[left] | sets[right])

    matches = find_similar_sets(
        items_df, "name", ["item"], threshold, recall=0.9999
    ).collect()
    assert sorted(row.name for row in matches) == sorted(
        a
        for a in sets
        if any(jaccard_similarity(a, b) >= threshold for b in sets.keys() - {a})
    )
    for name, n_items, match_name, similarity in matches:
        assert name != match_name and n_items == len(sets[name])
        assert similarity == jaccard_similarity(name, match_name) >= threshold


def test_recall_is_high_at_exact_similarity_threshold(spark):
    pairs = [(f"{pair}-{size}", pair, size) for pair in range(500) for size in (8, 10)]
    rows = [
        (name, 10 * pair + item) for name, pair, size in pairs for item in range(size)
    ]
    items_df = make_df(spark, "name string, item int", rows)
    assert find_similar_sets(items_df, "name", ["item"], 0.8).count() > 970


def test_candidate_pairs_scale_linearly_with_low_cardinality_items(spark):
    def count_candidate_pairs(n_sets):
        rng = random.Random(5)
        rows = [
            (n, item)
            for n in range(n_sets)
            for item in rng.sample(range(300), 3 + n % 4)
        ]
        bands_df = compute_band_keys(
            make_df(spark, "owner int, item int", rows), ["item"], 0.8, 0.99
        )
        return (
            bands_df.groupBy("band").count().selectExpr("sum(count * count)").first()[0]
        )

    assert count_candidate_pairs(10_000) < 2.1 * count_candidate_pairs(5000)


def test_matches_strings_within_edit_distance_one(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("ab😀", repeat=size)
    ]
    input_texts = texts[::2] + ["a" * 5000]
    reference_texts = texts[::3]

    def generate_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            a + char + b[skip:]
            for a, b in splits
            for char in ["", *"ab😀"]
            for skip in (0, 1)
        }

    reference_rows = [(1, text, text) for text in reference_texts] + [
        (2, "a", "of another kind")
    ]
    matches_df = match_within_one_edit(
        make_df(spark, "kind int, text string", [(1, text) for text in input_texts]),
        make_df(spark, "kind int, text string, id string", reference_rows),
        "kind",
    )
    assert to_multiset(matches_df) == to_multiset(
        (1, text, int(text != match), match)
        for text in input_texts[:-1]
        for match in generate_edits(text).intersection(reference_texts)
    )


def test_declarative_rules_treat_null_keys_as_a_group(spark):
    df = make_df(
        spark,
        "id int, invoice string, item string, unit string",
        [
            (1, "a", "x", "EA"),
            (2, "b", "x", "EA"),
            (3, "b", "x", "KG"),
            (4, None, "y", None),
        ],
    )
    validation_rules = [
        rules.ForeignKeyRule("unknown", ["item"], "items", ["code"]),
        rules.AcceptedValuesRule("unit", "unit", ["EA", "KG"]),
        rules.UniqueKeyRule("twice", ["invoice", "item"]),
        rules.CardinalityRule("pieces", ["invoice"], "unit = 'EA'"),
        rules.SingleValueRule("mixed", ["invoice"], "unit"),
        rules.DistinctValuesRule("repeat", ["invoice"], "item"),
    ]
    items_df = make_df(spark, "code string", [("x",), ("x",), (None,)])
    validated_df = rules.apply_rules(df, validation_rules, {"items": items_df})
    assert to_multiset(
        validated_df.select("id", "error_columns", "n_failed")
    ) == to_multiset(
        [
            (1, "-----", 0),
            (2, "--twice--mixed-repeat", 3),
            (3, "--twice--mixed-repeat", 3),
            (4, "unknown-unit--pieces-mixed-", 4),
        ]
    )
