"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from tests.support import make_df

# Null, empty and blank texts, non-ASCII text, control characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!?",
    "É",
    "ÉCOLE école 😀 x",
    "a\x00b\x1fc\r\nd",
    "x" * 70_000,
]
# Column names that the operators use internally, plus two that require quoting in SQL.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "id",
    "size",
    "score",
    "label",
    "found",
    "left",
    "noted_id",
    "a.b",
    "x y",
]
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": True,
    "spark.sql.codegen.wholeStage": True,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, with extra columns to expose name collisions."""
    docs = make_df(spark, schema, rows)
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def edge_case_rows(first_id: int) -> list[tuple]:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 10))) for _ in range(n_words)
    ]


def mutate_words(rng: random.Random, words: list[str], n_changes: int) -> list[str]:
    mutated = list(words)
    for i in rng.sample(range(len(words)), n_changes):
        mutated[i] = random_words(rng, 1, "uvwxyz")[0]
    return mutated


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def shingles(words: list[str], size: int) -> set[tuple]:
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
