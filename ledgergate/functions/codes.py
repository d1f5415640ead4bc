"""Column expressions for building, parsing and normalizing codes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_replace, rtrim, translate


def remove_spaces(col_name: str) -> Column:
    """Remove all spaces (U+0020). Account names are matched to master data in this form."""
    return expr(f"replace({col_name}, ' ', '')")


def concat_with_hyphens(*col_names: str) -> Column:
    """Concatenate the columns with hyphens, treating nulls as empty strings."""
    concat_args = ", '-', ".join(f"coalesce({name}, '')" for name in col_names)
    return expr(f"concat({concat_args})")


def combo_group(col_name: str) -> Column:
    """Extract the group before the last hyphen of ``group-ledger``; unchanged if no hyphen."""
    return regexp_replace(col_name, r"-[^-]*+\z", "")


def combo_ledger(col_name: str) -> Column:
    """Extract the ledger after the last hyphen of ``group-ledger``; empty if no hyphen."""
    return expr(
        f"if(instr({col_name}, '-') = 0, '', substring_index({col_name}, '-', -1))"
    )


def relation_id() -> Column:
    """Build the ``gl:bukrs`` id of a company's ledger account; null if either part is null."""
    return expr("concat(gl, ':', bukrs)")


def normalize_for_comparison(col: Column, ignore_case: bool) -> Column:
    """Lowercase and trim trailing spaces if ``ignore_case`` is set; otherwise leave unchanged."""
    return lower(rtrim(col)) if ignore_case else col


def ascii_lower(col: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(col, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(col: Column | str) -> Column:
    """Uppercase ASCII letters only."""
    return translate(col, string.ascii_lowercase, string.ascii_uppercase)


def row_hash(seed: int, *col_names: str) -> Column:
    """Compute a 64-bit hash that includes null positions, since plain ``xxhash64`` skips nulls."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in col_names)
    return expr(f"xxhash64({seed:d}L, {hash_args})")
