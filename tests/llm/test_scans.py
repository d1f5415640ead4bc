"""Test the license and secret scans. All credentials and addresses are fake test data."""

import hashlib
import random
import re

import pytest

from ledgergate.llm.license_notices import NOTICES
from ledgergate.llm.license_scan import compute_num_bands, scan_licenses
from ledgergate.llm.queries import (
    read_corpus_table,
    document_licenses,
    document_secrets,
)
from ledgergate.llm.secret_scan import scan_secrets
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_words,
    mutate_words,
    shingles,
)
from tests.support import to_multiset

FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp/Key0" * 4


def test_detects_every_notice_with_correct_offsets(spark):
    rng = random.Random(5)
    rows = edge_case_rows(1000) + [(None, "nothing")] * 2
    expected = [(doc_id, ()) for doc_id, _ in rows]
    for name, texts in NOTICES.items():
        for notice in texts:
            prefix = " ".join(random_words(rng, rng.choice([0, 7, 30_000]))) + " 😀\n"
            rows.append(
                (
                    len(rows),
                    f"{prefix}{notice.upper()}. {' '.join(random_words(rng, 3))}",
                )
            )
            expected.append(
                (rows[-1][0], ((name, 1.0, len(prefix), len(prefix + notice)),))
            )
    adjacent_notices = (
        "Licensed under the MIT License.\nLicensed under the Apache License, Version 2"
    )
    rows.append((-1, adjacent_notices))
    expected.append((-1, (("MIT", 1.0, 0, 30), ("Apache-2.0", 6 / 7, 32, 76))))
    actual = scan_licenses(documents(spark, rows)).collect()
    assert to_multiset(
        (doc_id, tuple(map(tuple, matches))) for doc_id, matches in actual
    ) == to_multiset(expected)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_reworded_notices_match_by_exact_containment(spark):
    rng = random.Random(6)
    notices = {
        f"L{n_words}": random_words(rng, n_words)
        for n_words in (12, 17, 18, 33, 34, 90, 300)
    }
    rows, expected = [], []
    for name, words in list(notices.items()) * 30:
        mutated = mutate_words(rng, words, rng.randint(0, len(words) // 6))
        text = (
            random_words(rng, rng.randrange(99), "mnop")
            + mutated
            + random_words(rng, 9, "mnop")
        )
        containment = len(shingles(words, 2) & shingles(text, 2)) / len(
            shingles(words, 2)
        )
        rows.append((len(rows), " ".join(text)))
        expected += [(rows[-1][0], name, containment)] * (containment >= 0.8)
    templates = {name: [" ".join(words)] for name, words in notices.items()}
    result_df = scan_licenses(documents(spark, rows), templates).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert 50 < len(expected) < 200 and to_multiset(
        result_df.drop("start", "end")
    ) == to_multiset(expected)


def test_band_count_is_minimal_and_single_word_notices_are_rejected(spark):
    n_bands = compute_num_bands(0.3, 1e-6)
    assert (1 - 0.3**2) ** n_bands <= 1e-6 < (1 - 0.3**2) ** (n_bands - 1)
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), {"short": ["word"]})


def test_detects_licenses_in_sample_documents(spark, medium_dir):
    licenses_by_doc = dict(
        document_licenses(spark, medium_dir).select("doc_id", "licenses").collect()
    )
    markers = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
        "Proprietary": "All rights reserved",
    }
    for doc_id, text in (
        read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    ):
        assert licenses_by_doc[doc_id] == ",".join(
            name for name, marker in markers.items() if marker in text
        )


def expected_strong_findings(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (match.start(), kind, match.end())
        for kind in matches_by_kind
        for match in matches_by_kind[kind]
    ]
    spans.sort(key=lambda span: span[0])
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_strong_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n\n",
        "😀",
        "AKIA",
    ]
    fragments += [
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        "0123456789ab",
        "f" * 23,
        "abcde",
        "x",
        "=",
        "secret: ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for doc_id in range(300)
    ]
    rows += edge_case_rows(1000) + [
        rows[9],
        (None, FAKE_ACCESS_KEY_ID),
        (2000, f"token={'a' * 30} " * 3000),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = document_secrets(spark, str(tmp_path))
    assert to_multiset(result_df.drop("spans")) == to_multiset(
        (doc_id, *expected_strong_findings(text or "")) for doc_id, text in rows
    )


def test_weak_findings_require_nearby_complementary_match(spark):
    cases = {
        FAKE_SECRET_KEY: "",
        "user=bob at https://example.test": "",
        FAKE_ACCESS_KEY_ID: "access",
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": "access+ key+",
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": "access",
        f"{FAKE_ACCESS_KEY_ID}{' ' * 256}{FAKE_SECRET_KEY}": "access+ key+",
        f"{FAKE_ACCESS_KEY_ID}{' ' * 257}{FAKE_SECRET_KEY}": "access",
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY.lower()}": "access",
        f"https://example.test/?q={FAKE_SECRET_KEY}": "",
        "host: db.example.test login: bob pwd: hunt3r!": "host+ user+ passphrase+",
        "user=bob password=madeup123": "user+ assign+",
    }
    findings = dict(scan_secrets(documents(spark, list(enumerate(cases)))).collect())
    actual = [
        " ".join(finding.kind + "+" * finding.linked for finding in findings[doc_id])
        for doc_id in sorted(findings)
    ]
    assert actual == list(cases.values())
    assert scan_secrets(documents(spark, [])).isEmpty()
