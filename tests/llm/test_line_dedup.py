"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import tracemalloc
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgergate.llm import edit_distance as distances
from ledgergate.llm import edit_join, line_dedup
from ledgergate.llm.edit_distance import edit_distance
from ledgergate.llm.line_dedup import dedup_lines, line_dedup_report
from ledgergate.llm.packed_texts import PackedTexts
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    documents,
    edge_case_rows,
    plain_words,
    random_words,
    mutate_words,
    brute_force_components,
)
from tests.support import to_multiset, settings


def similar_pairs(lines, max_edit_ratio=Fraction(1, 10)):
    for left, right in combinations(lines, 2):
        max_edits = int(max(len(left), len(right)) * max_edit_ratio)
        if (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        ):
            yield left, right


def apply_random_edits(rng, line, n_edits, alphabet):
    # Simulate typos with random insertions, deletions and substitutions.
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randint(0, len(line)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        line = line[:pos] + rng.choice(alphabet) * n_inserted + line[pos + n_deleted :]
    return line


def groups(lines, max_edit_ratio=Fraction(1, 10)):
    lines = sorted(set(lines), key=lambda line: (len(line), line))
    roots = edit_join.find_component_roots(pa.array(lines), max_edit_ratio, len(lines))
    return brute_force_components(lines, zip(lines, [lines[root] for root in roots]))


def brute_force(rows):
    occurrences = defaultdict(list)
    for doc_id, text in set(rows):
        for line_no, line in enumerate((text or "").split("\n")):
            if doc_id is not None and plain_words(line):
                occurrences[" ".join(plain_words(line))].append((doc_id, line_no))
    edges = [
        (min(occurrences[left]), min(occurrences[right]))
        for left, right in similar_pairs(occurrences)
    ]
    roots = set(brute_force_components(map(min, occurrences.values()), edges).values())
    removed = {
        location for locations in occurrences.values() for location in locations
    } - roots
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        remaining = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in removed
        ]
        yield doc_id, text and "\n".join(remaining), len(lines) - len(remaining)


def test_matches_brute_force_on_edge_cases_and_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_WEIGHT", 16_000)
    rng = random.Random(3)
    cluster_words = random_words(rng, 40)
    long_line_words = random_words(rng, 3000)
    lines = [
        mutate_words(rng, cluster_words, rng.choice([0, 1, 1, 2, 4]))
        for _ in range(300)
    ]
    for words in (random_words(rng, rng.randint(3, 50)) for _ in range(80)):
        lines += [words, mutate_words(rng, words, 1), mutate_words(rng, words, 3)]
    lines = [
        " ".join(words)
        for words in [*lines, long_line_words, mutate_words(rng, long_line_words, 9)]
    ]
    lines += ["", "---", "Home", "HOME!", "home\r"] * 4
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::150])) for doc_id in range(150)]
    rows += (
        edge_case_rows(1000)
        + edge_case_rows(2000)
        + [rows[0], rows[99], (None, rows[0][1])]
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert to_multiset(line_dedup_report(documents(spark, rows))) == to_multiset(
            brute_force(rows)
        )


def test_preserves_columns_and_drops_emptied_documents(spark):
    notice = (
        "Subscribe to our newsletter and never miss another story from the editors. "
        * 3
    )
    rows = [
        (1, f"{notice}\nfirst"),
        (2, f"second\n\n{notice.replace('story', 'stori', 1)}"),
    ]
    rows += [
        (3, "FIRST!\n--"),
        (4, None),
        (5, "--"),
        (6, "own\nfirst"),
        (6, "second\nother"),
    ]
    expected = [
        rows[0],
        (2, "second\n"),
        (4, None),
        (5, "--"),
        (6, "own"),
        (6, "other"),
    ]
    assert to_multiset(dedup_lines(documents(spark, rows))) == to_multiset(
        documents(spark, expected)
    )


def test_links_typo_variants_but_not_unrelated_lines():
    rng = random.Random(4)
    lines = [" ".join(random_words(rng, rng.randint(10, 80))) for _ in range(1000)]
    # Inject one synthetic typo per line.
    mistyped = [
        line[: len(line) // 2] + "z" + line[len(line) // 2 + 1 :] for line in lines
    ]
    assert groups(lines + mistyped) == brute_force_components(
        lines + mistyped, zip(lines, mistyped)
    )


def test_removes_single_duplicate_up_to_edit_limit(spark):
    rng = random.Random(5)
    lines = [
        "".join(rng.choices("abcdefghé", k=length)) for length in range(10, 700, 7)
    ]

    # Space the synthetic edits evenly to keep common substrings as short as possible.
    def substitute_chars(line, replacement):
        return "".join(
            replacement if pos % 10 == 9 else char for pos, char in enumerate(line)
        )

    within_limit = [substitute_chars(line, "y") for line in lines]
    over_limit = ["z" + substitute_chars(line, "z")[1:] for line in lines]
    rows = list(enumerate(map("\n".join, [lines, within_limit, over_limit])))
    report_df = line_dedup_report(documents(spark, rows)).select("doc_id", "n_removed")
    assert dict(report_df.collect()) == {0: 0, 1: len(lines), 2: 0}


@pytest.mark.parametrize("share", [Fraction(1, 50), Fraction(1, 10), Fraction(1, 3)])
@pytest.mark.parametrize(
    "letters", ["ab", "abcdé😀", list(map(chr, range(0x4E00, 0x5200)))]
)
def test_components_match_brute_force(monkeypatch, share, letters):
    for name, value in {
        "INDEX_CHARS": 2000,
        "HITS_AT_ONCE": 200,
        "FEW_PAIRS": 2,
    }.items():
        monkeypatch.setattr(edit_join, name, value)
    rng, lines = random.Random(6), set()
    for length in (3, 10, 19, 30, 50, 60, 100, 110):
        line, max_edits = (
            "".join(rng.choices(letters, k=length)),
            int(2 * length * share) + 1,
        )
        variants = {
            apply_random_edits(rng, line, rng.randint(0, max_edits), letters)
            for _ in range(20)
        } - {""}
        assert groups(variants, share) == brute_force_components(
            variants, similar_pairs(variants, share)
        )
        lines |= variants
    assert groups(lines, share) == brute_force_components(
        lines, similar_pairs(lines, share)
    )


def test_detects_insertions_across_length_boundaries(spark):
    rng = random.Random(7)
    lengths = [*range(9, 520), 1023, 2047]
    lines = ["".join(rng.choices("abcdefgh", k=length)) for length in lengths * 2]
    # Synthetic insertions: a single character, then the maximum number allowed.
    longer_lines = [line[:5] + "z" + line[5:] for line in lines[: len(lengths)]]
    longer_lines += ["z" * (len(line) // 9) + line for line in lines[len(lengths) :]]
    rows = list(enumerate(map("\n".join, [lines, longer_lines])))
    report_df = line_dedup_report(documents(spark, rows)).select("doc_id", "n_removed")
    assert dict(report_df.collect()) == {0: 0, 1: len(lines)}


@pytest.fixture
def waves_of_a_crowd(spark, monkeypatch):
    """Return each shuffle's tile assignments for 2,000 equal-length lines, half with typos."""
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(line_dedup, "BLOCK_WEIGHT", 80_000 // max(n_cores, 4))
    original_links, waves = line_dedup._links, []

    def record_tiles(tiles_df, *args):
        waves.append(
            tiles_df.selectExpr(
                "spark_partition_id() AS task", "range", "tile"
            ).collect()
        )
        return original_links(tiles_df, *args)

    monkeypatch.setattr(line_dedup, "_links", record_tiles)
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefgh", k=50)) for _ in range(1000)]
    # The second document repeats each line with a synthetic typo.
    rows = list(enumerate(map("\n".join, [lines, ["z" + line[1:] for line in lines]])))
    report_df = line_dedup_report(documents(spark, rows)).select("doc_id", "n_removed")
    assert dict(report_df.collect()) == {0: 0, 1: len(lines)}
    return waves


def test_tile_shuffle_size_stays_near_corpus_size(waves_of_a_crowd):
    assert max(map(len, waves_of_a_crowd)) < 1.25 * 2000


def test_each_tile_gets_its_own_partition(waves_of_a_crowd):
    for wave in waves_of_a_crowd:
        assert (
            len(set(wave))
            == len({row.task for row in wave})
            == len({row[1:] for row in wave})
        )


def test_only_same_side_pairs_are_deferred_to_another_tile():
    rng = random.Random(9)
    lines = ["".join(rng.choices("abcdefgh", k=100)) for _ in range(5)]
    # A synthetic leading insertion shifts the offset of every segment.
    texts = pa.array(lines + ["z" + line for line in lines])
    sides = np.int8([0, 0, 1, 1, 1, 0, 1, 0, -1, 1])
    roots = edit_join.find_component_roots(texts, Fraction(1, 10), len(texts), sides)
    assert roots.tolist() == [0, 1, 2, 3, 4, 0, 1, 2, 3, 9]


def test_skips_alignment_for_lines_sharing_only_a_phrase(monkeypatch):
    original_fit = edit_join._fit
    alignment_limits = []

    def record_alignments(texts, pairs, limits):
        alignment_limits.extend(limits)
        return original_fit(texts, pairs, limits)

    monkeypatch.setattr(edit_join, "_fit", record_alignments)
    rng = random.Random(10)
    phrase, *suffixes = (
        "".join(rng.choices("abcdefgh", k=length)) for length in [150] + [450] * 50
    )
    lines = [phrase + suffix for suffix in suffixes]
    # A synthetic insertion creates the only near-duplicate pair.
    lines.append("z" + lines[0])
    assert groups(lines) == brute_force_components(lines, [(lines[0], lines[-1])])
    assert len(alignment_limits) == 1


@pytest.mark.parametrize("share", [Fraction(1, 10), Fraction(1, 4)])
def test_periodic_lines_match_brute_force(monkeypatch, share):
    for name, value in {
        "MANY_EDITS": 1,
        "CROWD": 4,
        "PAIRS_AT_ONCE": 5,
        "FEW_PAIRS": 0,
    }.items():
        monkeypatch.setattr(edit_join, name, value)
    rng = random.Random(11)
    for n_lines in [2] * 300 + [12] * 10:
        line = ("".join(rng.choices("abcé", k=rng.randint(1, 9))) * 200)[
            : rng.randint(40, 200)
        ]
        max_edits = int(len(line) * share)
        variants = {
            apply_random_edits(rng, line, rng.randint(0, max_edits), "abcé")
            for _ in range(n_lines)
        }
        assert groups(variants, share) == brute_force_components(
            variants, similar_pairs(variants, share)
        )


def test_normalization_is_not_recomputed_per_wave(spark, monkeypatch):
    original_links, plans = line_dedup._links, []

    def record_plan(tiles_df, *args):
        plans.append(tiles_df._jdf.queryExecution().executedPlan().toString())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(line_dedup, "_links", record_plan)
    rows = [
        ("a", "one line of text\nHome"),
        ("b", "One line of texts\nhome\nown"),
        ("c", "--"),
    ]
    report_df = line_dedup_report(
        spark.createDataFrame(rows, "doc_id string, text string")
    )
    assert to_multiset(report_df) == to_multiset(
        [(*rows[0], 0), ("b", "own", 2), (*rows[2], 0)]
    )
    assert plans and not any("Arrow" in plan for plan in plans)


def test_shared_phrase_irrelevant_to_alignment_yields_no_candidate(monkeypatch):
    compared_pairs = []
    monkeypatch.setattr(
        edit_join._TextClusterer,
        "_compare",
        lambda _, *pairs: compared_pairs.append(pairs),
    )
    rng = random.Random(12)
    phrase, left, right = (
        "".join(rng.choices("abcd", k=length)) for length in (45, 255, 255)
    )
    groups([phrase + left, right[:10] + phrase + right[10:]])
    assert not compared_pairs


@pytest.mark.parametrize("share", [Fraction(1, 50), Fraction(1, 10), Fraction(1, 4)])
def test_links_lines_at_maximum_alignment_shift(share):
    rng = random.Random(13)
    for _ in range(300):
        line = "".join(rng.choices("abcdefghé", k=rng.randint(20, 300)))
        max_edits = int(len(line) * share)
        width = min(len(line) // (max_edits + 2), 9)
        positions = range(rng.randrange(width), len(line), rng.choice([1, width]))
        positions = rng.choice(
            [
                positions[:max_edits],
                positions[::-1][:max_edits],
                rng.sample(positions, max_edits),
            ]
        )
        # Synthetic edits: all insertions come either before or after all deletions.
        n_insertions, edited_chars = rng.randint(0, max_edits // 2), list(line)
        insertion_flags = sorted(
            (i < n_insertions for i in range(max_edits)), reverse=rng.random() < 0.5
        )
        for pos, is_insertion in zip(sorted(positions), insertion_flags):
            edited_chars[pos] = "z" + edited_chars[pos] if is_insertion else ""
        pair = line, "".join(edited_chars)
        assert groups(pair, share) == brute_force_components(set(pair), [pair])


def test_tile_plan_avoids_buffering_for_a_sort(spark):
    max_edit_ratio = Fraction(1, 10)
    boundaries = line_dedup._compute_length_boundaries(max_edit_ratio)
    lines_df = line_dedup._extract_lines(
        documents(spark, [(1, "one line of text")]), boundaries
    )
    tilings, (wave,) = line_dedup._plan_tiles(lines_df)
    links_df = line_dedup._links(
        line_dedup._assign_tiles(lines_df, tilings, wave), boundaries, max_edit_ratio
    )
    assert "Sort" not in links_df._jdf.queryExecution().executedPlan().toString()


def test_worker_keeps_one_copy_of_tile_in_memory(monkeypatch):
    max_edit_ratio = Fraction(1, 10)
    n_batches = 40
    n_rows = 500
    line_length = 1000
    memory_samples = []

    def get_allocated_bytes():
        return tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()

    def generate_batches():
        rng = random.Random(14)
        for _ in range(n_batches):
            lines = pa.array(
                [rng.randbytes(line_length // 2).hex().encode() for _ in range(n_rows)]
            )
            columns = {"range": [0] * n_rows, "side": [0] * n_rows, "line": lines}
            yield pa.record_batch(columns | {"digest": line_dedup._hash_lines(lines)})

    monkeypatch.setattr(
        edit_join._TextClusterer,
        "link_all",
        lambda *_: memory_samples.append(get_allocated_bytes()),
    )
    tracemalloc.start()
    try:
        baseline_bytes = get_allocated_bytes()
        list(
            line_dedup._find_tile_links(
                generate_batches(), np.array([line_length + 1]), max_edit_ratio
            )
        )
    finally:
        tracemalloc.stop()
    assert max(memory_samples) - baseline_bytes < 1.5 * n_batches * n_rows * line_length


def test_packed_texts_round_trip():
    texts = ["plain", "é", "", "😀 école 中文", "ĩ" * 100_000, "x\x00y"]
    packed = PackedTexts.of([pa.array(texts)[:2], pa.array(texts)[2:]]).take(
        np.arange(6)[::-1]
    )
    assert packed.spelled(np.arange(6)) == texts[::-1]
    assert packed.spelled(np.array([5])) == ["plain"]
    assert packed.sizes.tolist() == list(map(len, texts[::-1]))


def test_skips_alignment_for_lines_sharing_half_their_text(monkeypatch):
    monkeypatch.setattr(edit_join, "_fit", lambda *_: pytest.fail("a pair was aligned"))
    rng = random.Random(15)
    prefix, *suffixes = ("".join(rng.choices("abcdefghijkl", k=250)) for _ in range(30))
    lines = [prefix + suffix for suffix in suffixes]
    assert groups(lines) == brute_force_components(lines, [])


def test_long_lines_use_banded_alignment(monkeypatch):
    original_last_column = distances._last_column
    cell_counts = []

    def count_cells(match_masks, text, n_rows, *column):
        cell_counts.append(len(text) * n_rows)
        return original_last_column(match_masks, text, n_rows, *column)

    monkeypatch.setattr(distances, "_last_column", count_cells)
    line = "".join(random.Random(16).choices("abcdefgh", k=14_000))
    # The synthetic edits are too dense to leave an exact-match anchor.
    edited_line = "".join(
        "z" if pos % 7 == 3 else char for pos, char in enumerate(line)
    )
    assert distances.within_edits(line, edited_line, 2000)
    assert 0 < sum(cell_counts) < len(line) ** 2 / 5
    assert not distances.within_edits(line, edited_line, 1999)


@pytest.mark.parametrize("strip_chars", [1, 5, 256])
def test_banded_check_matches_full_edit_distance(monkeypatch, strip_chars):
    monkeypatch.setattr(distances, "STRIP_CHARS", strip_chars)
    rng = random.Random(17)
    for _ in range(1000):
        left = "".join(rng.choices("abé", k=rng.randint(0, 60)))
        right = apply_random_edits(rng, left, rng.randint(0, 20), "abé")[
            rng.choice([0, 0, 9]) :
        ]
        distance = edit_distance(left, right)
        for pair in (left, right), (right, left):
            for max_edits in range(
                max(abs(len(left) - len(right)), distance - 2), distance + 2
            ):
                assert distances._within_band(*pair, max_edits) == (
                    distance <= max_edits
                )


@pytest.mark.parametrize("max_shifts", [0, edit_join.MAX_SHIFTS])
def test_preserves_links_across_batch_boundaries(monkeypatch, max_shifts):
    overrides = {"KEYS_AT_ONCE": 50, "CHARS_AT_ONCE": 100, "CROWD": 4, "FEW_PAIRS": 0}
    for name, value in (overrides | {"MAX_SHIFTS": max_shifts, "SPAN_BITS": 2}).items():
        monkeypatch.setattr(edit_join, name, value)
    rng = random.Random(18)
    for length in range(20, 220, 10):
        line = "".join(rng.choices("abcé中", k=length))
        variants = {
            apply_random_edits(rng, line, rng.randint(0, length // 7), "abcé中")
            for _ in range(15)
        }
        assert groups(variants) == brute_force_components(
            variants, similar_pairs(variants)
        )


def test_normalizes_lines_to_words():
    texts = [text for _, text in edge_case_rows(0)] + [
        " a,  b \n\n--\n C. ",
        "d ",
        " e",
    ]
    for batch in texts, texts[:1], texts[:4]:
        lines, line_nos, _ = line_dedup._normalize_lines(pa.array(batch, pa.string()))
        assert list(zip(line_nos, lines.to_pylist())) == [
            (line_no, " ".join(plain_words(line)).encode())
            for text in batch
            for line_no, line in enumerate((text or "").split("\n"))
            if plain_words(line)
        ]


def test_length_range_filter_prunes_stored_lines(spark, monkeypatch):
    plan_tiles = line_dedup._plan_tiles
    captured_dfs = []
    monkeypatch.setattr(
        line_dedup, "_plan_tiles", lambda df: captured_dfs.append(df) or plan_tiles(df)
    )
    text = "\n".join(
        [*map(str, range(15_000)), "the only line that is long enough for an edit"]
    )
    line_dedup.repeated_lines(documents(spark, [(1, text)]))
    filtered_df = captured_dfs[0].filter("range > 0")
    assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 3000
