"""The companies in scope for a run, and check 17: the line's ledger is open in each company.

A report contains every line once per company. That expansion happens last and within each task:
unexpanded lines are joined to a short array of their ledger's row counts per company. Up to
``BLOCK_SIZE`` companies are embedded in the query plan as a literal. A larger scope is hashed into
blocks of about that size and kept as a DataFrame, and each line is replicated once per block.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    lit,
    lpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ledgergate.functions.codes import normalize_for_comparison
from ledgergate.functions.verdicts import OPEN_LEDGER, fails_any, is_valid, record
from ledgergate.operators.lookup import SkewSafeJoiner, skew_safe_join
from ledgergate.operators.ordering import add_row_numbers
from ledgergate.operators.repeat import expand_slices, slice_rows, subdivide_slices
from ledgergate.sources.tables import LINE_COLUMNS, Tables
from ledgergate.sources.workspace import materialize

BLOCK_SIZE = 64
# Per-row counts of the entries that pass and fail check 17, respectively.
ENTRY_COUNT_COLUMNS = ("n_open_entries", "n_closed_entries")
_TOTAL_COPIES_SQL = "weight * n_copies"


class CompanyTotals(NamedTuple):
    """Company count, total company master rows, and maximum master rows per company."""

    n_companies: int
    n_rows: int
    most_rows: int


def get_companies_in_scope(
    tables: Tables,
    scope: DataFrame,
    ignore_case: bool = False,
    block_size: int = BLOCK_SIZE,
) -> CompanyScope:
    """Return the companies in the company master whose code appears in the scope's ``bukrs``."""
    company_key = normalize_for_comparison(col("bukrs"), ignore_case).alias(
        "company_key"
    )
    companies = (
        tables["company_codes"]
        .groupBy("bukrs")
        .agg(count("*").alias("n_company_rows"))
        .select("*", company_key)
        .join(scope.select(company_key), "company_key", "left_semi")
    )
    ledgers = tables["ledger_accounts"].filter("saknr IS NOT NULL")
    ledgers = ledgers.select(
        "*",
        company_key,
        normalize_for_comparison(col("saknr"), ignore_case).alias("gl"),
    )
    head_rows = companies.take(block_size + 1)
    if len(head_rows) <= block_size:
        return _SingleBlockScope(companies, ledgers, head_rows)
    return _MultiBlockScope(materialize(companies, "companies"), ledgers, block_size)


def unpivot_by_ledger_verdict(df: DataFrame) -> DataFrame:
    """Unpivot the positive ``ENTRY_COUNT_COLUMNS`` into ``n_entries`` and record check 17."""
    stack_sql = "stack(2, true, n_open_entries, false, n_closed_entries) AS (is_open, n_entries)"
    unpivoted = df.selectExpr("*", stack_sql).filter("n_entries > 0")
    return record(unpivoted, OPEN_LEDGER.verdict(missing="NOT is_open"))


def matched_ledger_columns() -> dict[str, Column]:
    """Return the ledger master codes that check 17 matched exactly, or nulls if unmatched."""
    is_matched = ~fails_any(OPEN_LEDGER)
    return {
        "ledger_bukrs": when(is_matched, col("bukrs")),
        "ledger_saknr": when(is_matched, col("gl")),
    }


def master_ledger_columns() -> dict[str, Column]:
    """Return ``matched_ledger_columns`` with the spelling used in the ledger master.

    Requires entries prepared by ``with_ledger_spellings``. Copies of an entry are assigned
    round-robin to the matching ledger master rows.
    """

    def is_assigned(spelling: Column) -> Column:
        in_range = (col("copy_no") % spelling.n).between(
            spelling.upto - spelling["count"], spelling.upto - 1
        )
        return in_range & (
            spelling.company_key
            == normalize_for_comparison(col("bukrs"), ignore_case=True)
        )

    assigned = get(F.filter("ledger_spellings", is_assigned), 0)
    defaults = matched_ledger_columns()
    defaults["ledger_saknr"] = normalize_for_comparison(
        defaults["ledger_saknr"], ignore_case=True
    )
    return {name: coalesce(assigned[name], code) for name, code in defaults.items()}


class CompanyScope(ABC):
    """The companies of a run and their ledger master; created by ``get_companies_in_scope``."""

    _block: Column | None = None

    def __init__(self, companies: DataFrame, ledgers: DataFrame, totals: CompanyTotals):
        self._table = companies
        self._ledgers = ledgers
        self._most_copies = (
            f"weight * greatest(array_max(ledger_rows), 1L) * {totals.most_rows}"
        )
        self.totals = totals

    def codes(self) -> DataFrame:
        """Return the distinct company codes (``bukrs``)."""
        return self._table.select("bukrs")

    def per_company(self, df: DataFrame, joiner: SkewSafeJoiner) -> DataFrame:
        """Replicate each row once per company, adding ``bukrs`` and the check 17 verdict.

        ``n_copies`` is the entry's fan-out from duplicate rows in the company and ledger masters.
        ``company_rank`` is a short fixed-width string that sorts like the normalized codes.
        """
        return self.split_blocks(self.per_block(df, joiner))

    def split_blocks(self, df: DataFrame) -> DataFrame:
        """Explode ``per_block`` rows into ``per_company`` rows."""
        explode_sql = "posexplode(members) AS (position, member)"
        return self._in_company(self._with_members(df).selectExpr("*", explode_sql))

    def slices(self, blocks: DataFrame) -> DataFrame:
        """Slice ``per_block`` lines, each representing ``weight`` rows, as input to ``entries``."""
        return slice_rows(blocks, self._most_copies, LINE_COLUMNS)

    def entries(self, slices: DataFrame, order_by: Sequence[Column] = ()) -> DataFrame:
        """Expand ``slices`` to one row per entry: like ``per_company``, but including every copy.

        If ``order_by`` is given, entries are sorted by company and then by those line columns, the
        first of which must be an ascending string column.
        """
        if order_by:
            return self._sorted_entries(slices, order_by)
        return expand_slices(self.split_blocks(slices), _TOTAL_COPIES_SQL)

    def failing_entries(
        self, slices: DataFrame, order_by: Sequence[Column] = ()
    ) -> DataFrame:
        """Return the ``entries`` that fail a check. Lines valid in all companies are not expanded."""
        closed_in_any_company = expr("coalesce(array_min(ledger_rows), 0) = 0")
        return self.entries(
            slices.filter(~is_valid() | closed_in_any_company), order_by
        ).filter(~is_valid())

    def valid_entries(self, slices: DataFrame) -> DataFrame:
        """Return the ``entries`` that pass every check. Failing lines are not expanded."""
        return self.entries(slices.filter(is_valid())).filter(is_valid())

    def with_ledger_spellings(
        self, blocks: DataFrame, joiner: SkewSafeJoiner
    ) -> DataFrame:
        """Add the spellings for ``master_ledger_columns`` to case-insensitive ``per_block`` lines.

        Only spellings that differ from the company's own code or the normalized ledger are listed.
        """
        ledger_key = ["company_key", "gl"]
        spellings = skew_safe_join(
            self._ledgers, self._table, ["company_key"], "left_semi"
        ).groupBy(
            *ledger_key,
            col("bukrs").alias("ledger_bukrs"),
            col("saknr").alias("ledger_saknr"),
        )
        ledger_window = Window.partitionBy(*ledger_key)
        row_count = F.sum("count")
        running_count = row_count.over(ledger_window.orderBy(*matched_ledger_columns()))
        spellings = spellings.count().select(
            "*", running_count.alias("upto"), row_count.over(ledger_window).alias("n")
        )
        unambiguous_codes = self._table.groupBy("company_key").agg(
            expr("if(count(*) = 1, min(bukrs), NULL) AS sole_bukrs")
        )
        variants = skew_safe_join(
            spellings, unambiguous_codes, ["company_key"], sample_from=self._ledgers
        ).filter("NOT ledger_bukrs <=> sole_bukrs OR ledger_saknr <> gl")
        block_columns = {} if self._block is None else {"block": self._block}
        spellings_agg = collect_list(struct(*spellings.drop("gl").columns)).alias(
            "ledger_spellings"
        )
        lookup_df = (
            materialize(variants, "ledger-spellings")
            .groupBy("gl", *block_columns.values())
            .agg(spellings_agg)
        )
        return joiner.join(blocks, lookup_df, ["gl"], also_on=list(block_columns))

    def tally(self, lines: DataFrame, joiner: SkewSafeJoiner) -> DataFrame:
        """Count the entries of weighted lines without expanding them.

        Each line yields one row for the companies that pass check 17 and one for those that fail
        it, both with ``n_companies`` and ``n_entries``. Rows with no entries are omitted.
        """
        entry_counts = unpivot_by_ledger_verdict(self.with_entry_counts(lines, joiner))
        n_closed_sql = f"{self.totals.n_companies} - coalesce(n_open, 0)"
        return entry_counts.withColumn(
            "n_companies", expr(f"if(is_open, n_open, {n_closed_sql})")
        )

    def with_entry_counts(self, lines: DataFrame, joiner: SkewSafeJoiner) -> DataFrame:
        """Add ``ENTRY_COUNT_COLUMNS`` and the ledger's company count ``n_open`` to weighted lines."""
        open_counts = (
            self._with_members(self._open_ledgers())
            .selectExpr("gl", "inline(arrays_zip(members, ledger_rows))")
            .filter("ledger_rows > 0")
            .groupBy("gl")
            .agg(
                count("*").alias("n_open"),
                F.sum("members.n_company_rows").alias("n_open_rows"),
                expr("sum(members.n_company_rows * ledger_rows)").alias(
                    "n_open_copies"
                ),
            )
        )
        return joiner.join(lines, open_counts, ["gl"]).selectExpr(
            "*",
            "weight * coalesce(n_open_copies, 0) AS n_open_entries",
            f"weight * ({self.totals.n_rows} - coalesce(n_open_rows, 0)) AS n_closed_entries",
        )

    @abstractmethod
    def _with_members(self, df: DataFrame) -> DataFrame:
        """Add ``members``: the companies in the row's block, in a deterministic order."""

    @abstractmethod
    def _open_ledgers(self) -> DataFrame:
        """Return ``ledger_rows`` per ledger and block: each member's ledger master row count."""

    @abstractmethod
    def per_block(self, df: DataFrame, joiner: SkewSafeJoiner) -> DataFrame:
        """Replicate each row once per block, adding its ledger's ``ledger_rows`` or null."""

    def _sorted_entries(
        self, slices: DataFrame, order_by: Sequence[Column]
    ) -> DataFrame:
        """Sort the entries, using two extra sort keys that affect performance but not the order.

        Spark compares a prefix of the first sort key, so two keys are packed into one. ``copy_no``
        lets a long run of equal entries be split across several partitions.
        """
        packed_key = concat("company_rank", coalesce(order_by[0], lit("")))
        entries = self.entries(slices).withColumn("packed", packed_key)
        return entries.orderBy("packed", *order_by, "copy_no")

    def _in_company(self, df: DataFrame) -> DataFrame:
        """Evaluate check 17 on rows that carry one block ``member`` and its ``position``."""
        entries = df.selectExpr(
            "*",
            "member.bukrs",
            "member.company_rank",
            "member.n_company_rows * greatest(ledger_rows[position], 1) AS n_copies",
        )
        is_closed_sql = "coalesce(ledger_rows[position], 0) = 0"
        entries = record(entries, OPEN_LEDGER.verdict(missing=is_closed_sql))
        return entries.drop("block", "members", "ledger_rows", "position", "member")


class _SingleBlockScope(CompanyScope):
    """A small scope whose companies are embedded in the query plan as literals."""

    def __init__(
        self, companies: DataFrame, ledgers: DataFrame, members: Sequence[Row]
    ):
        row_counts = [member.n_company_rows for member in members]
        super().__init__(
            companies,
            ledgers,
            CompanyTotals(len(row_counts), sum(row_counts), max(row_counts, default=0)),
        )
        company_keys = sorted({member.company_key for member in members})
        self._members = [
            member.asDict()
            | {"company_rank": chr(1 + company_keys.index(member.company_key))}
            for member in sorted(members)
        ]

    def _with_members(self, df: DataFrame) -> DataFrame:
        member_schema = StructType([*self._table.schema]).add("company_rank", "string")
        members = from_json(lit(json.dumps(self._members)), ArrayType(member_schema))
        return df.withColumn("members", members)

    def _sorted_entries(
        self, slices: DataFrame, order_by: Sequence[Column]
    ) -> DataFrame:
        """Sort the unexpanded lines once and reuse the shuffle output for each company."""
        lines = self._with_members(
            subdivide_slices(slices, self._most_copies).orderBy(*order_by, "_slice")
        )
        positions_by_rank = defaultdict(list)
        for position, member in enumerate(self._members):
            positions_by_rank[member["company_rank"]].append(position)
        company_dfs = [
            lines.withColumn("position", explode(lit(positions_by_rank[rank])))
            for rank in sorted(positions_by_rank)
        ]
        if not company_dfs:
            return self.entries(slices)
        company_lines = reduce(DataFrame.union, company_dfs).withColumn(
            "member", expr("members[position]")
        )
        return expand_slices(self._in_company(company_lines), _TOTAL_COPIES_SQL)

    def _open_ledgers(self) -> DataFrame:
        key_column = col("company_key")
        company_keys = [member["company_key"] for member in self._members]
        counts = array(*[count_if(key_column == key) for key in company_keys]).cast(
            "array<bigint>"
        )
        return (
            self._ledgers.filter(key_column.isin(company_keys))
            .groupBy("gl")
            .agg(counts.alias("ledger_rows"))
        )

    def per_block(self, df: DataFrame, joiner: SkewSafeJoiner) -> DataFrame:
        return joiner.join(df, self._open_ledgers(), ["gl"])


class _MultiBlockScope(CompanyScope):
    """A scope of any size whose companies are kept in a DataFrame and hashed into blocks."""

    def __init__(self, companies: DataFrame, ledgers: DataFrame, block_size: int):
        count_column = "n_company_rows"
        totals = CompanyTotals(
            *companies.agg(
                count(count_column), F.sum(count_column), F.max(count_column)
            ).first()
        )
        numbered_keys = add_row_numbers(
            companies.select("company_key").distinct().orderBy("company_key"), "place"
        )
        rank = lpad(F.hex("place"), len(f"{totals.n_companies:X}"), "0").alias(
            "company_rank"
        )
        ranked = companies.join(
            numbered_keys.select("company_key", rank), "company_key"
        )
        super().__init__(materialize(ranked, "companies"), ledgers, totals)
        self._n_blocks = math.ceil(totals.n_companies / block_size)
        self._block = expr(f"pmod(hash(company_key), {self._n_blocks}) AS block")

    def _with_members(self, df: DataFrame) -> DataFrame:
        members = sort_array(collect_list(struct(*self._table.columns)))
        blocks = self._table.groupBy(self._block).agg(members.alias("members"))
        return skew_safe_join(df, blocks, ["block"], "inner")

    def _open_ledgers(self) -> DataFrame:
        counts_by_company = (
            skew_safe_join(self._ledgers, self._table, ["company_key"], "left_semi")
            .groupBy("gl", "company_key")
            .count()
            .groupBy("gl", self._block)
            .agg(
                expr(
                    "map_from_entries(collect_list(struct(company_key, count))) AS counts"
                )
            )
        )
        member_counts_sql = (
            "transform(members, member -> coalesce(counts[member.company_key], 0))"
        )
        with_members = self._with_members(counts_by_company)
        return with_members.selectExpr(
            "gl", "block", f"{member_counts_sql} AS ledger_rows"
        )

    def per_block(self, df: DataFrame, joiner: SkewSafeJoiner) -> DataFrame:
        df = df.withColumn("block", expr(f"explode(sequence(0, {self._n_blocks - 1}))"))
        return joiner.join(df, self._open_ledgers(), ["gl"], also_on=["block"])
