"""Detect credentials, including multi-part credentials, using only Spark SQL.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported on their own. Weak patterns, such as a username, an address or a random-looking string,
are reported only when a complementary part occurs nearby in the same paragraph. Each text is
scanned once, and only match positions are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    zip_with,
)

from ledgergate.sources.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BORDER = "border"


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex for one part of a credential. Matches are leftmost and non-overlapping.

    Matches in which the ``check`` regex is not found are dropped. ``marks`` is only a prefilter
    for performance: any text the pattern matches must contain one of these substrings.
    """

    name: str
    role: str
    pattern: str
    weak: bool = False
    check: str = ""
    marks: Sequence[str] = ()


ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        check=r"^[^:=]*[:=].*?[A-Za-z0-9+/_.=-]{6}",
        marks=[":", "="],
    ),
    SecretPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", marks=["AKIA"]),
    SecretPattern("hex", SECRET, r"[0-9a-f]{24,}"),
    SecretPattern(
        "user",
        IDENTIFIER,
        rf"(?i)(user(_?name)?|login|client_?id|account_?(name|sid)){ASSIGNMENT_REGEX}[\w@.+-]{{3,}}",
        weak=True,
        marks=[":", "="],
    ),
    SecretPattern(
        "passphrase",
        SECRET,
        rf"""(?i)(password|passwd|passphrase|pass|pwd){ASSIGNMENT_REGEX}[^\s"',;]{{4,}}""",
        weak=True,
        marks=[":", "="],
    ),
    SecretPattern(
        "key",
        SECRET,
        r"(?<![\w+/-])[\w+/-]{32,}={0,2}",
        weak=True,
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    SecretPattern(
        "url",
        ENDPOINT,
        r"""(https?|s3|s?ftp|ssh|postgres(ql)?|mysql|mongodb(\+srv)?|redis|amqp)://[^\s"'<>]+""",
        weak=True,
        marks=["://"],
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"(?i)(host(name)?|server|endpoint){ASSIGNMENT_REGEX}[\w.-]{{3,}}+(?!://)",
        weak=True,
        marks=[":", "="],
    ),
)
BLANK_LINE = SecretPattern("blank line", BORDER, r"\n[\t\r\x20]*\n")


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    max_gap: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset, then pattern order.

    A finding has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), and a
    ``linked`` flag, set when a secret is paired with an identifier or endpoint, or vice versa.
    Linked matches share a paragraph, do not overlap, and are at most ``max_gap`` characters apart.
    A weak match is reported only if it is linked and overlaps no strong match with the same role.

    Null or empty text has no findings. Rows are scanned independently, regardless of their IDs.
    """
    scanned = materialize(
        _match_patterns(docs, [*patterns, BLANK_LINE]), "secret-parts"
    )
    matches = _link(_locate_matches(scanned), max_gap).filter(
        "NOT weak OR (linked AND NOT covered)"
    )
    findings = matches.groupBy("row").agg(
        expr(
            "sort_array(collect_list(struct(start, kind_no, kind, end, linked))) AS found"
        )
    )
    finding_expr = (
        "struct(f.kind AS kind, f.start AS start, f.end AS end, f.linked AS linked)"
    )
    return scanned.join(findings, "row", "left").selectExpr(
        "doc_id",
        f"coalesce(transform(found, f -> {finding_expr}), array()) AS findings",
    )


def _match_patterns(docs: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Build each row's ``parts`` array: every pattern match, with its length and preceding gap."""
    text = col("text")

    def extract_matches(pattern: SecretPattern) -> Column:
        may_match = reduce(or_, map(text.contains, pattern.marks or [""]))
        matches = regexp_extract_all(text, lit(pattern.pattern), 0)
        return when(may_match, matches).otherwise(array())

    def build_match_structs(pattern_idx: int, pattern: SecretPattern) -> Column:
        def to_struct(match: Column, gap: Column) -> Column:
            return struct(
                lit(pattern_idx).alias("kind_no"),
                lit(pattern.name).alias("kind"),
                lit(pattern.role).alias("role"),
                lit(pattern.weak).alias("weak"),
                length(gap).alias("gap"),
                length(match).alias("length"),
                match.rlike(pattern.check).alias("passes"),
            )

        matches = col(f"found_{pattern_idx}")
        gaps = F.slice(split(text, pattern.pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, to_struct)).otherwise(
            array()
        )

    match_cols = [
        extract_matches(pattern).alias(f"found_{i}")
        for i, pattern in enumerate(patterns)
    ]
    return docs.select("doc_id", "text", *match_cols).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        concat(
            *[build_match_structs(i, pattern) for i, pattern in enumerate(patterns)]
        ).alias("parts"),
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per validated match, with ``start``, ``end`` and paragraph index ``scope``."""
    pattern_window = Window.partitionBy("row", "kind_no").orderBy("at")
    doc_window = Window.partitionBy("row").orderBy("start")
    return (
        scanned.select("row", posexplode("parts").alias("at", "part"))
        .select("row", "at", "part.*")
        .repartition("row")
        .withColumn("end", F.sum(col("gap") + col("length")).over(pattern_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(col("role") == BORDER).over(doc_window))
        .filter(col("passes") & (col("role") != BORDER))
        .select("row", "scope", "kind_no", "kind", "role", "weak", "start", "end")
    )


def _link(matches: DataFrame, max_gap: int) -> DataFrame:
    """Add the ``linked`` and ``covered`` flags using an interval self-join within each paragraph.

    Offsets are grouped into bins of width ``max_gap``, so each match joins only a few neighbors.
    """
    nearby_bins = (
        f"sequence((start - {max_gap}) DIV {max_gap}, (end + {max_gap}) DIV {max_gap})"
    )
    candidates = matches.selectExpr(
        "row",
        "scope",
        f"explode(sequence(start DIV {max_gap}, end DIV {max_gap})) AS bin",
        "struct(role, weak, start, end) AS other",
    )
    gap = "greatest(other.start - end, start - other.end)"
    is_complementary = f"(role = '{SECRET}') <> (other.role = '{SECRET}')"
    return (
        matches.selectExpr("*", f"explode({nearby_bins}) AS bin")
        .join(candidates, ["row", "scope", "bin"])
        .groupBy(*matches.columns)
        .agg(
            expr(
                f"bool_or({is_complementary} AND {gap} BETWEEN 0 AND {max_gap}) AS linked"
            ),
            expr(
                f"bool_or(role = other.role AND NOT other.weak AND {gap} < 0) AS covered"
            ),
        )
    )
