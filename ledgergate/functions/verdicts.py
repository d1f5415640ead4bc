"""Row check definitions and the bit field that encodes their verdicts.

The ``verdicts`` column has one octal digit per check: 0 for a pass, otherwise the 1-based index of
the error in the check's ``faults``. Shuffles therefore move eight bytes instead of seventeen
messages, a row is valid if the value is 0, and ``bit_or`` gives the checks failed by any row in a
group. Checks express their verdicts as SQL strings for ``record``; messages are rendered only when
the output is formatted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

VERDICTS_COLUMN = "verdicts"


def _sql_literal(text: str | None) -> str:
    return "NULL" if text is None else f"'{text}'"


@dataclass(frozen=True)
class Check:
    """A row check with its number, report title and error messages.

    A ``None`` message marks a group that could not be evaluated, which counts as a failure.
    """

    number: int
    title: str
    faults: Mapping[str, str | None]
    listed_as: str | None = None

    @property
    def column(self) -> str:
        """The name of this check's outcome column."""
        return f"c{self.number:02}"

    @property
    def label(self) -> str:
        """The label used for this check in error lists."""
        return self.listed_as or self.title

    @property
    def mask(self) -> int:
        """The bitmask that selects this check in ``verdicts``."""
        return 0o7 << self._shift

    @property
    def _shift(self) -> int:
        return 3 * (self.number - 1)

    def fault(self, name: str) -> int:
        """Return the encoded verdict for the named error."""
        return (list(self.faults).index(name) + 1) << self._shift

    def verdict(self, **conditions: str) -> str:
        """Return SQL for the verdict of the first matching error condition, or 0 if none match."""
        when_clauses = " ".join(
            f"WHEN {sql} THEN {self.fault(name)}L" for name, sql in conditions.items()
        )
        return f"CASE {when_clauses} ELSE 0L END"

    def outcome(self) -> Column:
        """Decode this check's verdict to its error message, or an empty string for a pass."""
        messages = ", ".join(map(_sql_literal, ["", *self.faults.values()]))
        return expr(
            f"array({messages})[int(shiftright({VERDICTS_COLUMN}, {self._shift}) & 7)]"
        )


# Check titles and error messages appear verbatim in the output reports.
KNOWN_GROUP = Check(1, "01. Valid MG?", {"missing": "Invalid MG"})
KNOWN_ACCOUNT = Check(
    2, "02. Valid AccountType?", {"missing": "Invalid Account Assignment"}
)
PREFERRED_FLAG = Check(
    3,
    "03. Valid MG Preference?",
    {"invalid": 'Value Other Than Yes/No in "Is Preferred Account Assignment?" column'},
)
DEFAULT_FLAG = Check(
    4,
    "04. Valid GL Defaulting?",
    {"invalid": 'Value Other Than Yes/No in "Is Default GL?" column'},
)
AMOUNT_FLAG = Check(
    5,
    "05. Valid ReceiveByAmount Preference?",
    {
        "invalid": 'Value Other Than Yes/No in "Requires Receive by Amount to be enabled?" column'
    },
    listed_as="05. Valid ReceiveByAmount Preference",
)
UNIQUE_LINE = Check(6, "06. Duplicate Row(s) exist?", {"repeated": "Duplicate Row"})
SINGLE_PREFERRED = Check(
    7,
    "07. Preferred AC >1 for any MG(s)?",
    {
        "several": "More than one Preferred Account Assignment",
        "unknown": "Unknown Error",
        "unjudged": None,
    },
)
SOME_PREFERRED = Check(
    8,
    "08. No Preferred AC for any MG(s)?",
    {"none": "No Preferred Account Assignment", "unjudged": None},
)
CONSISTENT_PREFERENCE = Check(
    9,
    "09. Contradicting AC Preference for any MG(s)?",
    {
        "contradicts": "Contradictory AccountAssignment Preference",
        "unknown": "Unknown Error",
        "unjudged": None,
    },
)
CONSISTENT_AMOUNT = Check(
    10,
    "10. Contradicting Amt_Rec Preference for any MG(s)?",
    {
        "contradicts": "Contradictory ReceiveByAmount Preference",
        "unknown": "Unknown Error",
        "unjudged": None,
    },
)
SINGLE_DEFAULT = Check(
    11,
    "11. Default GL<>1 for any MG-AC combo(s)?",
    {
        "none": "No Default GL Chosen",
        "several": "More than 1 Default GL Chosen",
        "unjudged": None,
    },
)
UNIQUE_LEDGER = Check(
    12,
    "12. Duplicate GL in any MG-AC Combo(s)?",
    {"repeated": "Yes-Duplicate GL in the MG-AC Combo", "unjudged": None},
)
HAS_PURCHASE_GROUP = Check(
    13, "13. Valid PG Mapping Present for MG?", {"missing": "No Valid PG Mapping"}
)
HAS_TAXONOMY = Check(
    14,
    "14. Valid GTCode Mapping Present for MG?",
    {"missing": "No Valid GTCode Mapping"},
)
POSTING_RULE = Check(
    15,
    "15. Valid GAR-entry?",
    {
        "no_projects": "No WBS Types Are Allowed",
        "no_payables": "AP Entry Not Allowed",
        "neither": "BOTH AP Entry And WBS Types Are Not Allowed",
        "is_range": "GL value Mismatch between FROM and TO Columns",
        "missing": "GL is Not Present in GAR",
        "unknown": "Unknown Error",
    },
)
ALLOWED_COMBO = Check(
    16, "16. Valid MGGL Combo as per MGGL FMD?", {"missing": "Invalid MGGL(FMD)"}
)
OPEN_LEDGER = Check(17, "17. Valid CC-GL combo?", {"missing": "Invalid CC-GL"})

CHECKS = (
    KNOWN_GROUP,
    KNOWN_ACCOUNT,
    PREFERRED_FLAG,
    DEFAULT_FLAG,
    AMOUNT_FLAG,
    UNIQUE_LINE,
    SINGLE_PREFERRED,
    SOME_PREFERRED,
    CONSISTENT_PREFERENCE,
    CONSISTENT_AMOUNT,
    SINGLE_DEFAULT,
    UNIQUE_LEDGER,
    HAS_PURCHASE_GROUP,
    HAS_TAXONOMY,
    POSTING_RULE,
    ALLOWED_COMBO,
    OPEN_LEDGER,
)


def combine_verdicts(*verdicts: str) -> str:
    """Return SQL that combines the verdicts of different checks with bitwise OR."""
    return " | ".join(f"({verdict})" for verdict in verdicts)


def record(df: DataFrame, *verdicts: str) -> DataFrame:
    """Merge verdicts into the ``verdicts`` column, creating it if needed."""
    existing_verdicts = [VERDICTS_COLUMN] if VERDICTS_COLUMN in df.columns else []
    return df.withColumn(
        VERDICTS_COLUMN, expr(combine_verdicts(*existing_verdicts, *verdicts))
    )


def get_bitmask(checks: Iterable[Check]) -> int:
    """Return the combined ``verdicts`` bitmask for the given checks."""
    return sum(check.mask for check in checks)


def is_valid() -> Column:
    """Return whether the row passes every check applied so far."""
    return expr(f"{VERDICTS_COLUMN} = 0")


def fails_any(*checks: Check) -> Column:
    """Return whether the row fails any of the given checks."""
    return expr(_fails_any_sql(*checks))


def outcome_columns(*checks: Check) -> list[Column]:
    """Return the outcome columns (``c01``, ``c02``, ...) for the given checks."""
    return [check.outcome().alias(check.column) for check in checks]


def error_list() -> Column:
    """Build a hyphen-delimited string with one field per check: its label if failed, else empty."""
    labels_sql = ", ".join(
        f"if({_fails_any_sql(check)}, {_sql_literal(check.label)}, '')"
        for check in CHECKS
    )
    empty_error_list = "-" * (len(CHECKS) - 1)
    return expr(
        f"if({VERDICTS_COLUMN} = 0, '{empty_error_list}', concat_ws('-', {labels_sql}))"
    )


def failed_checks() -> Column:
    """Format the failed checks as ascending two-digit numbers, such as ``06,17``; empty if none."""
    check_numbers_sql = ", ".join(
        f"if({_fails_any_sql(check)}, '{check.number:02}', NULL)" for check in CHECKS
    )
    return expr(f"if({VERDICTS_COLUMN} = 0, '', concat_ws(',', {check_numbers_sql}))")


def explode_failed_checks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per failed check, with the check's number in ``check_no``."""
    check_numbers_sql = ", ".join(
        f"if({_fails_any_sql(check)}, {check.number}, NULL)" for check in CHECKS
    )
    exploded_df = df.filter(~is_valid()).withColumn(
        "check_no", expr(f"explode(array({check_numbers_sql}))")
    )
    return exploded_df.filter("check_no IS NOT NULL")


def _fails_any_sql(*checks: Check) -> str:
    return f"({VERDICTS_COLUMN} & {get_bitmask(checks)}L) <> 0"
