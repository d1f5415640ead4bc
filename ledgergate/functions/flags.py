"""Helpers for the ``preferred`` and ``dflt`` flags, which may be encoded as Yes/No or 1/0.

``amt_rec`` is excluded: it allows only Yes and No and is never recoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

FLAG_COLUMNS = ["preferred", "dflt"]

# Flag values, formatted for SQL IN clauses.
YES = "('Yes', '1')"
VALID_FLAGS_SQL = "('Yes', 'No', '1', '0')"


def is_yes(flag: str) -> Column:
    """Return whether the flag is set (Yes or 1)."""
    return expr(f"{flag} IN {YES}")


def is_yes_or_no(flag: str) -> Column:
    """Return whether the flag holds one of its four allowed values."""
    return expr(f"{flag} IN {VALID_FLAGS_SQL}")


def flags_as_digits(lines: DataFrame) -> DataFrame:
    """Recode Yes/No to 1/0 in both flags, leaving other values unchanged."""
    return lines.replace({"Yes": "1", "No": "0"}, subset=FLAG_COLUMNS)


def flags_as_words(lines: DataFrame) -> DataFrame:
    """Recode 1/0 to Yes/No (the report format) in both flags, leaving other values unchanged."""
    return lines.replace({"1": "Yes", "0": "No"}, subset=FLAG_COLUMNS)
