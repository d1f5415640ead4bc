"""Mapping sheet preparation, and row checks that need no lookups or aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when, xxhash64

from ledgergate.functions.codes import (
    normalize_for_comparison,
    concat_with_hyphens,
    remove_spaces,
)
from ledgergate.functions.flags import FLAG_COLUMNS, VALID_FLAGS_SQL, flags_as_words
from ledgergate.functions.verdicts import (
    AMOUNT_FLAG,
    DEFAULT_FLAG,
    PREFERRED_FLAG,
    combine_verdicts,
)
from ledgergate.operators.lookup import SkewSafeJoiner, skew_safe_join
from ledgergate.operators.partitioning import (
    get_broadcast_threshold,
    repartition_by_input_size,
    estimate_input_bytes,
    estimate_partition_count,
    shuffle_partitions,
    with_source_partition,
)
from ledgergate.sources.tables import LINE_COLUMNS

_JOIN_KEYS = (["mg"], ["pair"], ["gl"], ["account_key"], ["combo"])


class Sheet:
    """A mapping sheet's lines and their master data join keys, compared by exact match.

    ``lines`` has one row per source line. ``lookups`` provides skew-safe joins for any DataFrame
    derived from it, spreading hot keys (catch-all groups and ledgers) across tasks. Each distinct
    combination of the ``by`` columns, which must not be null, is validated as a separate sheet.
    """

    ignore_case = False

    def __init__(self, stored: DataFrame, by: Sequence[str] = ()):
        self.by = tuple(by)
        self.stored = stored.select(*by, *LINE_COLUMNS)
        self.lines = self._prepare(with_source_partition(self.stored))
        self.lookups = SkewSafeJoiner(
            self._with_pair(self.lines), _JOIN_KEYS, self.stored.columns
        )

    @property
    def carried(self) -> tuple[str, ...]:
        """Pass-through columns that must be kept in addition to the six line columns."""
        return self.by

    def join_pairs(self, lines: DataFrame, pairs: DataFrame) -> DataFrame:
        """Join ``pairs`` to the lines on the group-account pair, using null-safe equality."""
        lookup_df = self._with_pair(pairs).drop(*self.by, "mg", "ac")
        return self.lookups.join(self._with_pair(lines), lookup_df, ["pair"])

    def account_key(self) -> Column:
        """Return ``ac`` normalized as the join key for the account master tables."""
        return normalize_for_comparison(remove_spaces("ac"), self.ignore_case)

    def distinct_lines(self) -> DataFrame:
        """Deduplicate lines by the values displayed in reports.

        ``n_lines`` counts the source rows with the same display values, and ``n_equal`` counts
        those that compare equal to the line.
        """
        count_exprs = expr("count(*) AS n_lines"), expr("count(*) AS n_equal")
        display_df = flags_as_words(self.stored)
        if not self._is_large_and_varied():
            return self._prepare(
                display_df.groupBy(*self.by, *LINE_COLUMNS).agg(*count_exprs)
            )
        # Partition by combo so the join with the allowed combinations needs no extra shuffle.
        # Each task holds several hash tables, so fix the partition count to prevent coalescing.
        combo = concat_with_hyphens("mg", "gl")
        partitioned_df = display_df.repartition(self._n_tasks(), combo).withColumn(
            "combo", combo
        )
        lines = partitioned_df.groupBy(*self.by, *LINE_COLUMNS, "combo").agg(
            *count_exprs
        )
        return lines.withColumn("account_key", self.account_key())

    def beside_lines(self, combos: DataFrame) -> DataFrame:
        """Co-partition a table with the distinct lines on ``combo`` when that avoids a shuffle."""
        exceeds_default_partitions = self._n_tasks() > shuffle_partitions(
            combos.sparkSession
        )
        if not (exceeds_default_partitions and self._is_large_and_varied()):
            return combos
        is_skewed = SkewSafeJoiner(combos, [["combo"]], combos.columns).hot_keys
        return combos if is_skewed else combos.repartition(self._n_tasks(), "combo")

    def as_shown(self, df: DataFrame) -> DataFrame:
        """Restore the six line columns' display values on rows derived from ``distinct_lines``."""
        return df

    def showing_only(self, df: DataFrame, *col_names: str) -> DataFrame:
        """Prune the display values to those ``as_shown`` needs for the given line columns."""
        return df

    def as_compared(self, df: DataFrame) -> DataFrame:
        """Recompute the comparison values and join keys, so they do not have to be shuffled."""
        return self._prepare(self.as_shown(df))

    def _n_tasks(self) -> int:
        return max(
            shuffle_partitions(self.stored.sparkSession),
            estimate_partition_count(self.stored),
        )

    def _is_large_and_varied(self) -> bool:
        """Return whether to repartition before deduplicating: a large input with no combo skew."""
        is_large = estimate_input_bytes(self.stored) > get_broadcast_threshold(
            self.stored.sparkSession
        )
        return is_large and ("combo",) not in self.lookups.hot_keys

    def _with_pair(self, df: DataFrame) -> DataFrame:
        return df.withColumn("pair", struct(*self.by, "mg", "ac"))

    def _prepare(self, lines: DataFrame) -> DataFrame:
        return lines.withColumns(
            {
                "account_key": self.account_key(),
                "combo": normalize_for_comparison(
                    concat_with_hyphens("mg", "gl"), self.ignore_case
                ),
            }
        )


class CaseInsensitiveSheet(Sheet):
    """A sheet whose comparisons ignore case and trailing spaces.

    Checks run on normalized values. Each line's display values are preserved in the ``spelling``
    struct and restored at the end.
    """

    ignore_case = True

    @property
    def carried(self) -> tuple[str, ...]:
        return (*self.by, "spelling")

    def distinct_lines(self) -> DataFrame:
        display_df = self.stored.withColumns(
            {name: _flag_to_word(name, otherwise=col(name)) for name in FLAG_COLUMNS}
        )
        if self._is_large_and_varied():
            return self._counted_together(display_df)
        line_key = struct(*self.by, *LINE_COLUMNS).alias("line")
        distinct_df = display_df.groupBy(*self.by, *LINE_COLUMNS).agg(
            count("*").alias("n_lines")
        )
        distinct_df = self._prepare(distinct_df).select("*", line_key)
        normalized_keys = self.lines.select(line_key)
        duplicate_counts = (
            normalized_keys.groupBy("line")
            .agg(count("*").alias("n_equal"))
            .filter("n_equal > 1")
        )
        joined_df = skew_safe_join(
            distinct_df, duplicate_counts, ["line"], sample_from=normalized_keys
        )
        return joined_df.fillna({"n_equal": 1}).drop("line")

    def as_shown(self, df: DataFrame) -> DataFrame:
        col_names = df.schema["spelling"].dataType.names
        return df.withColumns({name: col("spelling")[name] for name in col_names}).drop(
            "spelling"
        )

    def showing_only(self, df: DataFrame, *col_names: str) -> DataFrame:
        selected_fields = [col("spelling")[name].alias(name) for name in col_names]
        return df.withColumn("spelling", struct(*selected_fields))

    def _counted_together(self, display_df: DataFrame) -> DataFrame:
        """Compute ``distinct_lines`` in one shuffle, partitioning by the normalized line's hash."""
        line_hash = xxhash64(*self.by, *_normalised_columns().values())
        partitioned_df = repartition_by_input_size(display_df, line_hash).withColumn(
            "hashed", line_hash
        )
        distinct_df = partitioned_df.groupBy("hashed", *self.by, *LINE_COLUMNS).agg(
            count("*").alias("n_lines")
        )
        n_equal = F.sum("n_lines").over(
            Window.partitionBy("hashed", *self.by, *LINE_COLUMNS)
        )
        return self._prepare(distinct_df).withColumn("n_equal", n_equal).drop("hashed")

    def _prepare(self, lines: DataFrame) -> DataFrame:
        return (
            super()
            ._prepare(lines)
            .withColumns({**_normalised_columns(), "spelling": struct(*LINE_COLUMNS)})
        )


def flag_verdicts_sql() -> str:
    """Return SQL for checks 03 to 05: each of the three flags must hold an allowed value."""
    return combine_verdicts(
        PREFERRED_FLAG.verdict(
            invalid=f"preferred IS NULL OR preferred NOT IN {VALID_FLAGS_SQL}"
        ),
        DEFAULT_FLAG.verdict(invalid=f"dflt IS NULL OR dflt NOT IN {VALID_FLAGS_SQL}"),
        AMOUNT_FLAG.verdict(invalid="amt_rec IS NULL OR amt_rec NOT IN ('Yes', 'No')"),
    )


def _normalised_columns() -> dict[str, Column]:
    """Return the six line columns normalized for case-insensitive comparison."""
    columns = {
        name: normalize_for_comparison(col(name), ignore_case=True)
        for name in LINE_COLUMNS
    }
    for name in (*FLAG_COLUMNS, "amt_rec"):
        columns[name] = _flag_to_word(name, otherwise=columns[name])
    return columns


def _flag_to_word(col_name: str, otherwise: Column) -> Column:
    """Map a flag's allowed values to Yes or No, ignoring case; use ``otherwise`` for the rest."""
    value = normalize_for_comparison(col(col_name), ignore_case=True)
    yes_values, no_values = (
        (["yes", "1"], ["no", "0"]) if col_name in FLAG_COLUMNS else (["yes"], ["no"])
    )
    return (
        when(value.isin(yes_values), "Yes")
        .when(value.isin(no_values), "No")
        .otherwise(otherwise)
    )
