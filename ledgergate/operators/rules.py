"""Declarative validation rules that generalize the mapping sheet checks to any table.

::

    apply_rules(lines, [
        ForeignKeyRule("unknown_item", ["item"], "items", ["id"]),
        AcceptedValuesRule("bad_unit", "unit", ["EA", "KG"]),
        SingleValueRule("mixed_currency", ["invoice"], "currency"),
    ], {"items": items})

Key comparisons are null-safe. Cross-row rules reduce the input to the keys that violate them, and
rules with the same key share one skew-safe join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from ledgergate.operators.lookup import SkewSafeJoiner
from ledgergate.operators.partitioning import with_source_partition


@dataclass(frozen=True)
class AcceptedValuesRule:
    """Require ``column`` to be one of ``values``. Nulls fail."""

    label: str
    column: str
    values: Sequence[Any]

    def broken(self) -> Column:
        """Return a boolean column that is true for rows that violate the rule."""
        return ~col(self.column).isin(*self.values).eqNullSafe(True)


@dataclass(frozen=True)
class KeyRule(ABC):
    """Base class for rules where all rows with the same ``key`` pass or fail together."""

    label: str
    key: Sequence[str]

    @abstractmethod
    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return at least one row for each key that violates the rule."""


@dataclass(frozen=True)
class ForeignKeyRule(KeyRule):
    """Require the key to exist in ``columns`` of ``table``. Keys containing a null fail."""

    table: str
    columns: Sequence[str]

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        valid_keys = tables[self.table].select(*self.columns).toDF(*self.key).distinct()
        return (
            df.select(*self.key)
            .distinct()
            .join(valid_keys, list(self.key), "left_anti")
        )


@dataclass(frozen=True)
class UniqueKeyRule(KeyRule):
    """Require the key to be unique."""

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        return df.groupBy(*self.key).agg(count("*").alias("_n")).filter("_n > 1")


@dataclass(frozen=True)
class CardinalityRule(KeyRule):
    """Require exactly ``expected`` rows per key to satisfy the SQL ``condition``."""

    condition: str
    expected: int = 1

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        counts = df.groupBy(*self.key).agg(count_if(expr(self.condition)).alias("_n"))
        return counts.filter(col("_n") != self.expected)


@dataclass(frozen=True)
class SingleValueRule(KeyRule):
    """Require exactly one distinct non-null value of ``column`` per key."""

    column: str

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        counts = df.groupBy(*self.key).agg(count_distinct(self.column).alias("_n"))
        return counts.filter("_n <> 1")


@dataclass(frozen=True)
class DistinctValuesRule(KeyRule):
    """Require the non-null values of ``column`` to be unique within each key."""

    column: str

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        non_null = df.filter(col(self.column).isNotNull())
        return UniqueKeyRule(self.label, [*self.key, self.column]).offenders(
            non_null, tables
        )


def apply_rules(
    df: DataFrame,
    rules: Sequence[AcceptedValuesRule | KeyRule],
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate ``df`` against ``rules``, adding ``error_columns`` and ``n_failed`` to every row.

    ``error_columns`` has one hyphen-separated entry per rule: its label if the row violates it,
    otherwise empty. ``tables`` holds the tables referenced by ``ForeignKeyRule`` rules.
    """
    violations = {}
    rule_ids_by_key = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        if isinstance(rule, AcceptedValuesRule):
            violations[rule_id] = rule.broken()
        else:
            violations[rule_id] = col(f"_broken_{rule_id}").eqNullSafe(True)
            rule_ids_by_key[tuple(rule.key)].append(rule_id)

    # Wrap keys in structs: unlike plain join keys, struct fields use null-safe equality.
    struct_keys = {
        key: f"_key_{position}" for position, key in enumerate(rule_ids_by_key)
    }
    flagged = with_source_partition(df).withColumns(
        {name: struct(*key) for key, name in struct_keys.items()}
    )
    joiner = SkewSafeJoiner(
        flagged, [[name] for name in struct_keys.values()], list(struct_keys.values())
    )
    for key, rule_ids in rule_ids_by_key.items():
        violating_keys = [
            rules[rule_id]
            .offenders(df, tables or {})
            .select(*key, lit(rule_id).alias("_rule_no"))
            for rule_id in rule_ids
        ]
        flags = [
            expr(f"any(_rule_no = {rule_id}) AS _broken_{rule_id}")
            for rule_id in rule_ids
        ]
        key_flags = reduce(DataFrame.union, violating_keys).groupBy(*key).agg(*flags)
        key_flags = key_flags.withColumn(struct_keys[key], struct(*key)).drop(*key)
        flagged = joiner.join(flagged, key_flags, [struct_keys[key]])

    labels = [
        when(violations[rule_id], rule.label).otherwise("")
        for rule_id, rule in enumerate(rules)
    ]
    n_failed = sum(
        (flag.cast("long") for flag in violations.values()), lit(0).cast("long")
    )
    return flagged.select(
        *df.columns,
        concat_ws("-", *labels).alias("error_columns"),
        n_failed.alias("n_failed"),
    )
