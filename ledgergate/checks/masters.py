"""Master table lookups for sheet lines: checks 01, 02, 06, 13, 14 and 16.

Master tables have no enforced keys, and a line is reported once per matching row. To avoid join
fan-out, every master table is first aggregated to counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from ledgergate.checks.sheet import Sheet
from ledgergate.functions import verdicts
from ledgergate.functions.codes import normalize_for_comparison, remove_spaces
from ledgergate.functions.flags import flags_as_words
from ledgergate.functions.verdicts import Check
from ledgergate.operators.partitioning import SOURCE_PARTITION_COLUMN
from ledgergate.operators.repeat import repeat_rows
from ledgergate.sources.tables import LINE_COLUMNS, Tables
from ledgergate.sources.workspace import materialize

DEFAULT_FIRM = "F1"


@dataclass(frozen=True)
class MasterLookup:
    """The specification of a join from sheet lines to one master table.

    The table's ``code`` column is joined to the line's ``key``. ``gives`` lists the columns selected
    from a matching row, and ``check`` is the check that fails when there is no match.
    """

    table: str
    code: str
    key: str
    gives: tuple[str, ...] = ()
    check: Check | None = None

    @property
    def n_matches(self) -> str:
        """Name of the column that counts a line's matches in this table; null if unmatched."""
        return f"n_{self.table}"

    @property
    def n_alike(self) -> str:
        """Name of the column that counts the matches with identical ``gives`` values."""
        return f"n_alike_{self.table}"


COMMODITIES = MasterLookup(
    "commodity_codes", "uniquename", "mg", check=verdicts.KNOWN_GROUP
)
PURCHASE_GROUPS = MasterLookup(
    "mg_pg", "mg", "mg", ("pg",), verdicts.HAS_PURCHASE_GROUP
)
TAXONOMY = MasterLookup("mg_gt", "mg", "mg", ("gt_code",), verdicts.HAS_TAXONOMY)
ACCOUNT_TYPES = MasterLookup(
    "account_types",
    "name",
    "account_key",
    ("uniquename AS account_type",),
    verdicts.KNOWN_ACCOUNT,
)
ACCOUNT_CATEGORIES = MasterLookup(
    "account_categories", "knttx", "account_key", ("knttp AS account_category",)
)
ALLOWED_COMBOS = MasterLookup(
    "allowed_combos", "uniquename", "combo", check=verdicts.ALLOWED_COMBO
)
POSTING_RULES = MasterLookup(
    "posting_rules", "gl_from", "gl", ("gl_from", "gl_to", "ap", "proj")
)

# A line is reported once per matching row in these masters; the others are existence checks.
# The small account masters are joined last so that their columns are not shuffled.
_BY_CODE = (COMMODITIES, PURCHASE_GROUPS, POSTING_RULES)
_BY_ACCOUNT = (ACCOUNT_TYPES, ACCOUNT_CATEGORIES)
FANOUT_LOOKUPS = (*_BY_ACCOUNT, *_BY_CODE)


@dataclass(frozen=True)
class MasterData:
    """The master tables, scoped to one member firm."""

    tables: Tables
    firm: str = DEFAULT_FIRM
    ignore_case: bool = False

    def rules(self) -> DataFrame:
        """Return the firm's posting rules, including those with null bounds."""
        rules = self.tables[POSTING_RULES.table]
        rules = rules.filter(self._text(col("firm")) == self._text(lit(self.firm)))
        if not self.ignore_case:
            return rules
        return rules.withColumns(
            {
                "gl_from": self._text(col("gl_from")),
                "gl_to": self._text(col("gl_to")),
                "ap": when(self._text(col("ap")) == "x", "X").otherwise(col("ap")),
            }
        )

    def keyed(self, lookup: MasterLookup) -> DataFrame:
        """Return master rows with a non-null code, adding that code as the line's join key."""
        df = self.rules() if lookup is POSTING_RULES else self.tables[lookup.table]
        code = (
            remove_spaces(lookup.code)
            if lookup.key == "account_key"
            else col(lookup.code)
        )
        return df.filter(f"{lookup.code} IS NOT NULL").withColumn(
            lookup.key, self._text(code)
        )

    def match_counts(
        self, *lookups: MasterLookup, beside: Sheet | None = None
    ) -> DataFrame:
        """Return one row per code with its row count in each master; lookups must share a join key.

        If a sheet is passed as ``beside``, combinations are co-partitioned with its lines first.
        """
        join_key = lookups[0].key
        key_dfs = [
            self.keyed(lookup).selectExpr(join_key, f"{index} AS master_no")
            for index, lookup in enumerate(lookups)
        ]
        counts = [
            expr(f"sum(if(master_no = {index}, 1, NULL)) AS {lookup.n_matches}")
            for index, lookup in enumerate(lookups)
        ]
        df = reduce(DataFrame.union, key_dfs)
        if beside is not None and join_key == ALLOWED_COMBOS.key:
            df = beside.beside_lines(df)
        return df.groupBy(join_key).agg(*counts)

    def with_matches(
        self, sheet: Sheet, lines: DataFrame, *lookups: MasterLookup
    ) -> DataFrame:
        """Add each lookup's ``n_matches``; consecutive lookups on the same key share one join."""
        for join_key, same_key_lookups in groupby(lookups, lambda lookup: lookup.key):
            lines = sheet.lookups.join(
                lines, self.match_counts(*same_key_lookups, beside=sheet), [join_key]
            )
        return lines

    def with_merged_matches(
        self, sheet: Sheet, df: DataFrame, *group_lookups: MasterLookup
    ) -> DataFrame:
        """Add ``n_matches`` for these lookups and the account masters to ``check_merged_lines`` rows.

        The rows are already partitioned by group and are not reshuffled.
        """
        df = sheet.lookups.join(
            df, self.match_counts(*group_lookups), ["mg"], spread=False
        )
        df = df.withColumn("account_key", sheet.account_key())
        return self.with_matches(sheet, df, *_BY_ACCOUNT)

    def with_values(
        self, sheet: Sheet, lines: DataFrame, *lookups: MasterLookup
    ) -> DataFrame:
        """Join each lookup's ``gives`` columns: one row per distinct result, counted in ``n_alike``.

        ``n_matches`` is derived from the same aggregate and costs nothing unless it is used.
        """
        for lookup in lookups:
            values = self.keyed(lookup).selectExpr(lookup.key, *lookup.gives)
            value_counts = values.groupBy(*values.columns).agg(
                count("*").alias(lookup.n_alike)
            )
            total_matches = F.sum(lookup.n_alike).over(Window.partitionBy(lookup.key))
            value_counts = value_counts.withColumn(lookup.n_matches, total_matches)
            lines = sheet.lookups.join(lines, value_counts, [lookup.key])
        return lines

    def with_taxonomy_code(self, sheet: Sheet, lines: DataFrame) -> DataFrame:
        """Add the taxonomy's ``n_matches`` and ``gt_code``, taking the minimum for determinism."""
        codes = self.keyed(TAXONOMY).groupBy("mg")
        codes = codes.agg(
            F.min("gt_code").alias("gt_code"), count("*").alias(TAXONOMY.n_matches)
        )
        return sheet.lookups.join(lines, codes, ["mg"])

    def _text(self, column: Column) -> Column:
        return normalize_for_comparison(column, self.ignore_case)


def lookup_verdicts_sql(*lookups: MasterLookup) -> str:
    """Build SQL for the lookups' check verdicts, for lines that have their ``n_matches``."""
    return verdicts.combine_verdicts(
        *[
            lookup.check.verdict(missing=f"{lookup.n_matches} IS NULL")
            for lookup in lookups
        ]
    )


def join_fanout_sql(*count_columns: str) -> str:
    """Build SQL for the left join fan-out of these match counts; no match still yields one row."""
    return " * ".join(f"greatest({name}, 1L)" for name in count_columns)


def duplicate_verdict_sql(*count_columns: str) -> str:
    """Build SQL for check 06, based only on the given sheet row or match counts."""
    return verdicts.UNIQUE_LINE.verdict(
        repeated=" OR ".join(f"{name} > 1" for name in count_columns)
    )


def deduplicate_with_weights(sheet: Sheet, masters: MasterData) -> DataFrame:
    """Return the distinct lines with check 06 and ``weight``, their row count after the lookups."""
    match_columns = [lookup.n_matches for lookup in FANOUT_LOOKUPS]
    lines = masters.with_matches(sheet, sheet.distinct_lines(), *_BY_CODE)
    lines = masters.with_matches(sheet, sheet.as_compared(lines), *_BY_ACCOUNT)
    lines = lines.withColumn("weight", expr(join_fanout_sql("n_lines", *match_columns)))
    return verdicts.record(lines, duplicate_verdict_sql("n_equal", *match_columns))


def enrich_lines(sheet: Sheet, masters: MasterData) -> DataFrame:
    """Join each line to every combination of matching master rows, with nulls where unmatched."""
    lines = masters.with_taxonomy_code(sheet, flags_as_words(sheet.lines))
    lines = masters.with_values(sheet, lines, *_BY_CODE)
    lines = lines.withColumn("account_key", sheet.account_key())
    lines = masters.with_values(sheet, lines, *_BY_ACCOUNT).selectExpr(
        *LINE_COLUMNS,
        "pg",
        "account_type",
        "account_category",
        f"{COMMODITIES.n_alike} IS NOT NULL AS known_mg",
        *POSTING_RULES.gives,
        "gt_code",
        SOURCE_PARTITION_COLUMN,
        f"{join_fanout_sql(*[lookup.n_alike for lookup in FANOUT_LOOKUPS])} AS copies",
    )
    # repeat_rows reads its input twice, so materialize it to avoid running every join twice.
    repeated = repeat_rows(materialize(lines, "enriched-lines"), "copies", LINE_COLUMNS)
    return repeated.drop(SOURCE_PARTITION_COLUMN, "copies", "copy_no")
