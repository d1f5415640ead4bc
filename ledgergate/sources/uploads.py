"""Ingest customer sheets from a CSV file or from the ``body`` column of upload rows.

Spark's CSV reader makes a best-effort repair of stray quotes and wrong field counts. Such records
must be quarantined instead, so records and fields are split with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)

from ledgergate.sources.csv_records import read_records, with_values
from ledgergate.sources.tables import LINE_COLUMNS
from ledgergate.sources.versions import VersionedFolder

# Maximum length of each sheet column, in code points.
MAX_COLUMN_LENGTHS = {
    "mg": 10,
    "ac": 50,
    "preferred": 10,
    "gl": 15,
    "dflt": 10,
    "amt_rec": 10,
}

HEADER = "header"
LOADED = "loaded"
MALFORMED = "malformed"
TOO_LONG = "too_long"

_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?+)++'


def deduplicate_uploads(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``upload_id``. Supports batch and streaming DataFrames."""
    return deliveries.dropDuplicates(["upload_id"])


def sent_day() -> Column:
    """Return the UTC date of ``sent_at``, using epoch seconds to ignore the session time zone."""
    return expr("date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))")


def parse_records(uploads: DataFrame) -> DataFrame:
    """Explode each body into one row per non-empty record, keeping the other upload columns.

    ``status`` is ``HEADER``, ``LOADED``, ``MALFORMED`` or ``TOO_LONG``. Every upload has exactly
    one header row, even without a body, so aggregations include every upload. ``record_no`` numbers
    the records after the header, and ``record`` holds their raw text.
    """
    metadata_columns = [name for name in uploads.columns if name != "body"]
    # Prepend a space so the header matches as a record even if the first line is empty.
    body = expr("concat(' ', coalesce(body, ''))")
    records = posexplode(regexp_extract_all(body, lit(_RECORD_PATTERN), 0))
    records = uploads.select(*metadata_columns, records.alias("record_no", "record"))
    return _with_status(records, is_header=col("record_no") == 0)


def has_status(*statuses: str) -> Column:
    """Return a predicate matching parsed records with any of the given statuses."""
    return col("status").isin(*statuses)


def uploaded_lines(deliveries: DataFrame) -> DataFrame:
    """Return the valid lines of all uploads, with ``upload_id``, ``sent_at`` and ``sender``."""
    records = parse_records(deduplicate_uploads(deliveries))
    return records.filter(has_status(LOADED)).select(
        "upload_id", "sent_at", "sender", *LINE_COLUMNS
    )


def load_uploads(deliveries: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the valid lines and quarantine the rest, in one pass and one commit.

    A rerun replaces both. Returns the lines table and the quarantine table, which holds each
    rejected record's ``upload_id``, ``record_no``, ``reason`` and raw text.
    """
    records = parse_records(deduplicate_uploads(deliveries))
    lines, quarantine = _store(records, ["upload_id", "record_no"], output_dir)
    return lines.drop("record_no"), quarantine


def load_sheet(
    spark: SparkSession, path: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load a full sheet from a CSV file of any size, mapping columns by position, not by header.

    As in ``load_uploads``, a rerun replaces the output. Returns the lines table and the quarantine
    table, which holds each rejected record's ``reason`` and raw text.
    """
    return _store(
        _with_status(read_records(spark, path), col("is_header")), [], output_dir
    )


def audit_uploads(deliveries: DataFrame) -> DataFrame:
    """Return each upload's delivery count, loaded and rejected record counts, and status."""
    group_columns = ["upload_id", "sent_at", "sender"]
    uploads = deliveries.groupBy(*group_columns).agg(
        count("*").alias("n_deliveries"), any_value("body").alias("body")
    )
    counts = [
        count_if(has_status(status)).alias(f"n_{status}")
        for status in (LOADED, MALFORMED, TOO_LONG)
    ]
    status = """CASE WHEN n_malformed + n_too_long = 0 THEN if(n_loaded = 0, 'empty', 'loaded')
                     ELSE if(n_loaded = 0, 'rejected', 'partial') END"""
    records = parse_records(uploads)
    return (
        records.groupBy(*group_columns, "n_deliveries")
        .agg(*counts)
        .withColumn("status", expr(status))
    )


def _with_status(records: DataFrame, is_header: Column) -> DataFrame:
    too_long = " OR ".join(
        f"length({name}) > {max_length}"
        for name, max_length in MAX_COLUMN_LENGTHS.items()
    )
    status = (
        when(is_header, HEADER)
        .when(~col("is_well_formed"), MALFORMED)
        .when(expr(too_long), TOO_LONG)
        .otherwise(LOADED)
    )
    return (
        with_values(records, LINE_COLUMNS)
        .withColumn("status", status)
        .drop("is_well_formed")
    )


def _store(
    records: DataFrame, metadata_columns: list[str], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    spark = records.sparkSession
    is_valid = has_status(LOADED)
    records = records.filter(~has_status(HEADER)).select(
        *metadata_columns,
        *LINE_COLUMNS,
        when(~is_valid, col("status")).alias("reason"),
        when(~is_valid, col("record")).alias("record"),
        when(is_valid, "lines").otherwise("quarantine").alias("table"),
    )
    with VersionedFolder(spark, output_dir).publish() as version:
        records.write.partitionBy("table").parquet(version.path)
    stored_df = spark.read.schema(records.schema).parquet(version.path)
    return (
        stored_df.filter("table = 'lines'").select(*metadata_columns, *LINE_COLUMNS),
        stored_df.filter("table = 'quarantine'").select(
            *metadata_columns, "reason", "record"
        ),
    )
