"""Features used to compare material groups: taxonomy segment and purchase group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from ledgergate.operators.lookup import skew_safe_join
from ledgergate.sources.tables import Tables

FEATURE_COLUMNS = ["segment", "pg"]
SEGMENT_LENGTH = 3
LEDGER_CLASS_LENGTH = 2
MISSING_FEATURE = "(none)"


def with_features(
    df: DataFrame, tables: Tables, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``segment`` and ``pg`` for each row's ``mg``, taking the minimum if there are several."""
    codes = tables["mg_gt"].unionByName(tables["mg_pg"], allowMissingColumns=True)
    features = codes.groupBy("mg").agg(
        substring(F.min("gt_code"), 1, SEGMENT_LENGTH).alias("segment"),
        F.min("pg").alias("pg"),
    )
    return skew_safe_join(df, features, ["mg"], sample_from=sample_from).fillna(
        MISSING_FEATURE, FEATURE_COLUMNS
    )


def ledger_class() -> Column:
    """Return the ledger's account class, given by the leading digits of ``gl``."""
    return substring("gl", 1, LEDGER_CLASS_LENGTH)
