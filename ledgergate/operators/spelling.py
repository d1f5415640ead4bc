"""Fuzzy matching of strings within edit distance 1, using an equi-join.

Two strings are one edit apart if and only if they are equal after deleting the appropriate
character from one or both. Joining on these deletion variants avoids pairwise comparison: a join
key is shared by at most one reference string per character of the alphabet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from ledgergate.operators.partitioning import (
    get_broadcast_threshold,
    estimate_input_bytes,
)
from ledgergate.sources.parallel import map_concurrently
from ledgergate.sources.workspace import materialize

_NO_GAP = 0


def match_within_one_edit(
    input_df: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Match each distinct input ``text`` to reference rows within one edit that share its ``key``.

    ``reference_df`` must have one row per ``key`` and ``text``. Returns ``key``, ``text``, the edit
    ``distance`` (0 or 1) and the remaining columns of ``reference_df``.
    """
    payload_cols = [name for name in reference_df.columns if name not in (key, "text")]
    # Drop strings too long to match anything on the other side; they generate many long variants.
    max_length = min(
        map_concurrently(
            input_df.sparkSession, _max_text_length, [input_df, reference_df]
        )
    )
    input_df, reference_df = (
        df.filter(f"length(text) <= {max_length + 1}")
        for df in (input_df, reference_df)
    )
    deletion_sql = "overlay(text, '', gap, 1)"

    def explode_positions(df: DataFrame, extra_positions: int) -> DataFrame:
        positions = expr(
            f"explode(sequence({_NO_GAP}, length(text) + {extra_positions}))"
        )
        return df.withColumn("gap", positions)

    reference_variants = explode_positions(reference_df, 0).selectExpr(
        key,
        "gap",
        f"if(gap = {_NO_GAP}, text, {deletion_sql}) AS rest",
        "text AS match",
        *payload_cols,
    )
    # Three probes cover an exact match or missing character, a substitution, and an extra character.
    probes = explode_positions(input_df.select(key, "text").distinct(), 1).selectExpr(
        key,
        "text",
        f"stack(3, gap, text, gap, {deletion_sql}, {_NO_GAP}, {deletion_sql}) AS (at, rest)",
        "gap",
    )
    probes = probes.filter(f"rest = text OR gap <> {_NO_GAP}")
    # Spark's size estimates ignore rows added by explode, so choose the join strategy explicitly.
    probes = materialize(probes.selectExpr(key, "text", "at AS gap", "rest"), "probes")
    can_broadcast = estimate_input_bytes(probes) <= get_broadcast_threshold(
        probes.sparkSession
    )
    probes = probes.hint("broadcast" if can_broadcast else "merge")
    return (
        reference_variants.join(probes, [key, "gap", "rest"])
        .select(key, "text", "match", *payload_cols)
        .distinct()
        .selectExpr(key, "text", "int(text <> match) AS distance", *payload_cols)
    )


def _max_text_length(texts: DataFrame) -> int:
    return texts.agg(F.max(length("text"))).first()[0] or 0
