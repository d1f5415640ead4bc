"""Streaming jobs for sheet uploads that handle late, out-of-order and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgergate.revisions.merging import (
    Corrections,
    extract_correction_lines,
    stored_sheet,
)
from ledgergate.sources import uploads
from ledgergate.sources.stored_tables import KeyedTable
from ledgergate.sources.uploads import deduplicate_uploads, has_status, parse_records
from ledgergate.streaming.runner import advance_state, held, start_stream

_DAILY_TOTALS_SCHEMA = (
    "sent_day date, sender string, n_uploads bigint, n_loaded bigint, n_rejected bigint"
)


class LatestGroupsSink:
    """Maintains the lines from each material group's latest upload in the ``sheet`` table."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.table = stored_sheet(spark, f"{job_dir}/sheet")
        self._job_dir = job_dir

    def start(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query; ``trigger_interval`` is passed to ``start_stream``."""
        return start_stream(deliveries, self._store, self._job_dir, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current lines with their ``upload_id`` and ``sent_at``."""
        return self.table.read()

    def _store(self, deliveries: DataFrame, batch_id: int) -> None:
        with held(extract_correction_lines(deliveries)) as lines:
            Corrections(lines).merge_into(self.table, batch_id)


class UploadActivitySink:
    """Maintains upload and record counts per UTC day and sender in the ``totals`` table."""

    def __init__(self, spark: SparkSession, job_dir: str):
        schema = StructType.fromDDL(_DAILY_TOTALS_SCHEMA)
        self.table = KeyedTable(
            spark, f"{job_dir}/totals", schema, ["sent_day", "sender"]
        )
        self._job_dir = job_dir

    def start(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query; ``trigger_interval`` is passed to ``start_stream``."""
        sender = expr("coalesce(sender, '(unknown)') AS sender")
        totals = (
            parse_records(deduplicate_uploads(deliveries))
            .groupBy(uploads.sent_day().alias("sent_day"), sender)
            .agg(
                count_if(has_status(uploads.HEADER)).alias("n_uploads"),
                count_if(has_status(uploads.LOADED)).alias("n_loaded"),
                count_if(has_status(uploads.MALFORMED, uploads.TOO_LONG)).alias(
                    "n_rejected"
                ),
            )
        )
        return start_stream(totals, self._store, self._job_dir, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read()

    def _store(self, updated_totals: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            advance_state(updated_totals)
        else:
            self.table.upsert(updated_totals, batch_id=batch_id)
