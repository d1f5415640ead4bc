"""Count checks, which cross-check the row-level checks using distinct counts over the whole sheet.

A column combination is counted by its concatenated key: the values joined with hyphens, with nulls
as empty strings. Different values that produce the same key are therefore counted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from ledgergate.functions.codes import normalize_for_comparison, concat_with_hyphens
from ledgergate.functions.flags import FLAG_COLUMNS, flags_as_digits
from ledgergate.operators.lookup import aggregate_after_shuffle
from ledgergate.operators.partitioning import (
    get_broadcast_threshold,
    group_for_sketch_merge,
    estimate_input_bytes,
)
from ledgergate.sources.tables import LINE_COLUMNS

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

# Bit flags for the subsets of lines that a count can cover.
_ALL, _PREFERRED, _DEFAULT, _BOTH = 1, 2, 4, 8
# The two expected values of each flag, after preferred and dflt are converted to digits.
_EXPECTED_FLAG_VALUES = {
    "preferred": ("0", "1"),
    "dflt": ("0", "1"),
    "amt_rec": ("No", "Yes"),
}


@dataclass(frozen=True)
class _CountSpec:
    name: str
    columns: tuple[str, ...]
    subset: int = _ALL
    distinct: bool = True


_COUNT_SPECS = (
    _CountSpec("n_lines", ("mg", "ac"), distinct=False),
    _CountSpec("n_distinct_lines", LINE_COLUMNS),
    _CountSpec("n_mg", ("mg",)),
    _CountSpec("n_mg_ac", ("mg", "ac")),
    _CountSpec("n_mg_ac_preferred", ("mg", "ac", "preferred")),
    _CountSpec("n_mg_ac_gl", ("mg", "ac", "gl")),
    _CountSpec("n_mg_ac_gl_dflt", ("mg", "ac", "gl", "dflt")),
    _CountSpec("n_mg_ac_amt_rec", ("mg", "ac", "amt_rec")),
    _CountSpec("n_pref_mg", ("mg",), _PREFERRED),
    _CountSpec("n_pref_mg_ac", ("mg", "ac"), _PREFERRED),
    _CountSpec("n_dflt_mg_ac", ("mg", "ac"), _DEFAULT),
    _CountSpec("n_dflt_mg_ac_gl", ("mg", "ac", "gl"), _DEFAULT),
    _CountSpec("n_both_lines", ("mg",), _BOTH, distinct=False),
    _CountSpec("n_both_mg", ("mg",), _BOTH),
)
COUNT_NAMES = tuple(spec.name for spec in _COUNT_SPECS)

# The fifteen count checks in report order, with the titles used in the delivered report.
COUNT_CHECKS = {
    "n_lines": "01. All BBS Entries",
    "n_distinct_lines": "02. Distinct BBS Entries",
    "v03": "03. Duplicates in MG_AC_GL_Map?",
    "n_mg": "04. Distinct MGs in BBS",
    "n_mg_ac": "05. Distinct MG-AC Combos in BBS",
    "n_mg_ac_preferred": "06. Distinct MG-AC-Preference Combos in BBS",
    "v07": "07. Contradiction in AC Preference?",
    "n_mg_ac_amt_rec": "08. Distinct MG-AC-ReceiveByAmount Combos in BBS",
    "v09": "09. Contradiction in ReceiveByAmount Preference?",
    "n_pref_mg": "10. Distinct MGs in BBS having Preferred AC(s)",
    "n_pref_mg_ac": "11. Distinct MG-AC combo in BBS having Preferred AC(s)",
    "v12": "12. Presence of MGs with 0 or >1 Preferred AC(s) or Both",
    "v13": "13. Contradiction in GL Default?",
    "n_both_mg": "14. Distinct MGs in BBS having Preferred AC(s) and Default GL(s)",
    "v15": "15. Presence of MG-AC Combos with 0 or >1 Default GL(s) or Both",
}

# The count verdict messages, as worded in the delivered report.
_MESSAGES = {
    "v03": {"surplus": "Yes-Duplicates in MG_AC_GL_Map"},
    "v07": {"surplus": "AC is marked both Yes/No for some MG(s)"},
    "v09": {"surplus": "ReceiveByAmount is marked both Yes/No for some MG-AC Combo(s)"},
    "v12": {
        "contradicts": "AC Preference Contradiction",
        "lacking": "MGs with no Preferred AC exist",
        "both": "MGs with Both >1 and 0 Preferred AC exist",
        "unknown": "Unknown Error",
    },
    "v13": {"surplus": "GL is marked both Yes/No for some MG-AC Combo(s)"},
    "v15": {
        "lacking": "MG-AC Combos with no Default GL exist",
        "surplus": "MG-AC Combos with >1 Default GL exist",
        "both": "MG-AC Combos with Both >1 and 0 Default GL exist",
    },
}
_UNKNOWN_ERROR = "Unknown error"


def compute_exact_counts(
    lines: DataFrame, by: Sequence[str] = (), ignore_case: bool = False
) -> DataFrame:
    """Compute the fourteen counts, as a single row or one row per ``by`` group.

    The twelve distinct counts cover only seven column combinations. Each combination is shuffled
    once, with a bitmask of the line subsets that contain it. The four without a ledger come from
    the much smaller aggregate of flags per pair. A combination with expected flag values needs no
    row of its own: it is encoded as a bit on the row for its codes, using one byte per combination.

    Most keys occur once per input split, so map-side aggregation would hold the whole split in
    memory for little benefit. Large sheets are aggregated after the shuffle instead.
    """
    lines = _with_subset_mask(lines, ignore_case)
    is_large = estimate_input_bytes(lines) > get_broadcast_threshold(lines.sparkSession)
    column_sets = list(dict.fromkeys(spec.columns for spec in _COUNT_SPECS))
    flagged_sets = [
        columns for columns in column_sets if columns != _get_code_columns(columns)
    ]
    base_bits = {columns: 256**index for index, columns in enumerate(flagged_sets, 1)}

    def build_key_struct(columns: tuple[str, ...]) -> Column:
        key = _text(columns, ignore_case)
        bitmask = col("subsets").cast("long")
        if columns in base_bits:
            key = when(_encode_flags(columns, ignore_case).isNull(), key)
        for flagged_set, base_bit in base_bits.items():
            if _get_code_columns(flagged_set) == columns:
                flag_bits = array(
                    *[lit(base_bit << bit).cast("long") for bit in range(8)]
                )
                bitmask += coalesce(
                    get(flag_bits, _encode_flags(flagged_set, ignore_case)), lit(0)
                )
        set_index = lit(column_sets.index(columns))
        return struct(
            set_index.alias("kind"), key.alias("text"), bitmask.alias("subsets")
        )

    def explode_keys(df: DataFrame, *selected_sets: tuple[str, ...]) -> DataFrame:
        exploded = df.select(
            *by, inline(array(*map(build_key_struct, selected_sets))), "count"
        )
        return exploded.filter("text IS NOT NULL")

    def aggregate(
        df: DataFrame,
        group_keys: list[str],
        *aggregates: Column,
        sample_from: DataFrame,
    ) -> DataFrame:
        if is_large:
            return aggregate_after_shuffle(
                df, group_keys, *aggregates, sample_from=sample_from
            )
        return df.groupBy(*group_keys).agg(*aggregates)

    pair_flag_columns = [*by, "mg", "ac", "preferred", "amt_rec", "subsets"]
    flag_counts = aggregate(
        lines, pair_flag_columns, count("*").alias("count"), sample_from=lines
    )
    pair_keys_df = explode_keys(
        flag_counts, *[columns for columns in column_sets if "gl" not in columns]
    )
    lines_with_count = lines.withColumn("count", lit(1))
    ledger_keys_df = explode_keys(
        lines_with_count, *[columns for columns in column_sets if "gl" in columns]
    )
    line_counts = [
        expr(f"sum(count) FILTER (WHERE {_in_subset_sql(spec)}) AS {spec.name}")
        for spec in _COUNT_SPECS
        if not spec.distinct
    ]
    combinations = aggregate(
        pair_keys_df.union(ledger_keys_df),
        [*by, "kind", "text"],
        bit_or("subsets").alias("subsets"),
        *line_counts,
        sample_from=ledger_keys_df,
    )

    def build_final_agg(spec: _CountSpec) -> Column:
        row_count_sql = f"int({_in_subset_sql(spec)})" if spec.distinct else spec.name
        set_index = column_sets.index(spec.columns)
        mask = 255 * base_bits.get(spec.columns, 0) if spec.distinct else 0
        bit_count_sql = f"bit_count(subsets & {mask}L)"
        return expr(
            f"coalesce(sum(if(kind = {set_index}, {row_count_sql}, {bit_count_sql})), 0) AS {spec.name}"
        )

    return combinations.groupBy(*by).agg(*map(build_final_agg, _COUNT_SPECS))


def compute_approx_counts(lines: DataFrame) -> DataFrame:
    """Compute the counts in one scan without shuffling lines; distinct counts are approximate."""

    def build_partial_agg(spec: _CountSpec) -> Column:
        key = _text(spec.columns, ignore_case=False)
        is_counted = expr(_in_subset_sql(spec)) & key.isNotNull()
        if not spec.distinct:
            return count_if(is_counted).alias(spec.name)
        # Sketches ignore empty strings, so hash the key first.
        return hll_sketch_agg(when(is_counted, xxhash64(key)), SKETCH_BITS).alias(
            spec.name
        )

    def build_final_agg(spec: _CountSpec) -> str:
        merge_template = (
            "hll_sketch_estimate(hll_union_agg({}))" if spec.distinct else "sum({})"
        )
        return f"coalesce({merge_template.format(spec.name)}, 0) AS {spec.name}"

    partials = group_for_sketch_merge(_with_subset_mask(lines, ignore_case=False)).agg(
        *map(build_partial_agg, _COUNT_SPECS)
    )
    return partials.selectExpr(*map(build_final_agg, _COUNT_SPECS))


def with_count_verdicts(counts: DataFrame) -> DataFrame:
    """Add the verdicts ``v03``, ``v07``, ``v09``, ``v12``, ``v13`` and ``v15`` to exact counts."""
    return counts.withColumns(
        {
            "v03": _surplus_verdict("v03", "n_lines - n_distinct_lines"),
            "v07": _surplus_verdict("v07", "n_mg_ac_preferred - n_mg_ac"),
            "v09": _surplus_verdict("v09", "n_mg_ac_amt_rec - n_mg_ac"),
            "v12": _preferred_verdict(),
            "v13": _surplus_verdict("v13", "n_mg_ac_gl_dflt - n_mg_ac_gl"),
            "v15": _default_verdict(),
        }
    )


def _surplus_verdict(verdict_name: str, difference_sql: str) -> Column:
    surplus = expr(difference_sql)
    messages = _MESSAGES[verdict_name]
    return (
        when(surplus > 0, messages["surplus"])
        .when(surplus < 0, _UNKNOWN_ERROR)
        .otherwise("")
    )


def _preferred_verdict() -> Column:
    """Evaluate count check 12. Extra preferred accounts are named only if more groups have none."""
    messages = _MESSAGES["v12"]
    n_missing = expr("n_mg - n_pref_mg")
    surplus = expr("n_pref_mg_ac - n_pref_mg")
    return (
        when(expr("n_mg_ac_preferred <> n_mg_ac"), messages["contradicts"])
        .when(surplus == 0, when(n_missing > 0, messages["lacking"]).otherwise(""))
        .when(surplus.between(1, n_missing - 1), messages["both"])
        .otherwise(messages["unknown"])
    )


def _default_verdict() -> Column:
    """Evaluate count check 15.

    Passing also requires exactly one line per group that is both preferred and default, and no
    duplicate ledgers within a pair.
    """
    messages = _MESSAGES["v15"]
    has_missing = expr("n_mg_ac > n_dflt_mg_ac")
    surplus = expr("n_dflt_mg_ac_gl - n_dflt_mg_ac")
    is_consistent = expr(
        "n_both_mg = n_mg AND n_both_lines = n_mg AND n_mg_ac_gl = n_lines"
    )
    return (
        when(
            surplus > 0,
            when(has_missing, messages["both"]).otherwise(messages["surplus"]),
        )
        .when((surplus == 0) & has_missing, messages["lacking"])
        .when((surplus == 0) & is_consistent, "")
        .otherwise(_UNKNOWN_ERROR)
    )


def _with_subset_mask(lines: DataFrame, ignore_case: bool) -> DataFrame:
    if ignore_case:
        lines = lines.withColumns({name: _flag_to_digit(name) for name in FLAG_COLUMNS})
    mask_sql = f"""{_ALL}
        + if(preferred = '1', {_PREFERRED}, 0)
        + if(dflt = '1', {_DEFAULT}, 0)
        + if(preferred = '1' AND dflt = '1', {_BOTH}, 0)"""
    return flags_as_digits(lines).withColumn("subsets", expr(mask_sql))


def _flag_to_digit(name: str) -> Column:
    value = normalize_for_comparison(col(name), ignore_case=True)
    return (
        when(value.isin("yes", "1"), "1")
        .when(value.isin("no", "0"), "0")
        .otherwise(col(name))
    )


def _get_code_columns(columns: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(name for name in columns if name not in _EXPECTED_FLAG_VALUES)


def _encode_flags(columns: tuple[str, ...], ignore_case: bool) -> Column:
    """Encode the flags as an integer below 8 that, with the codes' key, identifies the full key.

    The result is null if a flag has an unexpected value, or if other codes could produce the same
    concatenated key.
    """
    code_columns = _get_code_columns(columns)
    is_unambiguous = ~concat_ws("", *code_columns).contains("-")
    if ignore_case:
        is_unambiguous &= ~coalesce(code_columns[-1], lit("")).endswith(" ")
    encoded = lit(0)
    for name in columns:
        if name in _EXPECTED_FLAG_VALUES:
            no, yes = (
                normalize_for_comparison(lit(expected), ignore_case)
                for expected in _EXPECTED_FLAG_VALUES[name]
            )
            value = normalize_for_comparison(col(name), ignore_case)
            encoded = 2 * encoded + when(value == no, 0).when(value == yes, 1)
    return when(is_unambiguous, encoded)


def _in_subset_sql(spec: _CountSpec) -> str:
    return f"(subsets & {spec.subset}) <> 0"


def _text(columns: tuple[str, ...], ignore_case: bool) -> Column:
    """Build the concatenated key. A single column keeps its nulls so that they are not counted."""
    key = concat_with_hyphens(*columns) if len(columns) > 1 else col(columns[0])
    return normalize_for_comparison(key, ignore_case).alias("text")
