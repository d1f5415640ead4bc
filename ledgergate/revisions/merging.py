"""Merge uploads into a sheet. Each material group is replaced in full by its latest upload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from ledgergate.functions.flags import flags_as_words
from ledgergate.operators.lookup import skew_safe_join
from ledgergate.sources.parallel import run_concurrently
from ledgergate.sources.stored_tables import KeyedTable
from ledgergate.sources.tables import LINE_COLUMNS, SCHEMAS
from ledgergate.sources.uploads import uploaded_lines
from ledgergate.sources.workspace import materialize

_UPLOAD_SCHEMA = SCHEMAS["sheet_uploads"]
STORED_SHEET_SCHEMA = StructType(
    [*SCHEMAS["map_lines"], _UPLOAD_SCHEMA["upload_id"], _UPLOAD_SCHEMA["sent_at"]]
)


def extract_correction_lines(raw_uploads: DataFrame) -> DataFrame:
    """Return the accepted upload lines that have a group, with ``upload_id`` and ``sent_at``."""
    return (
        uploaded_lines(raw_uploads)
        .filter("mg IS NOT NULL")
        .select(*STORED_SHEET_SCHEMA.names)
    )


class Corrections:
    """Uploaded corrections to material groups, built from ``extract_correction_lines`` output."""

    def __init__(self, correction_lines: DataFrame):
        self._uploaded = correction_lines

    @classmethod
    def parse(cls, raw_uploads: DataFrame) -> Corrections:
        """Parse raw uploads eagerly and materialize the result so they are parsed only once."""
        return cls(materialize(extract_correction_lines(raw_uploads), "uploaded-lines"))

    def winners(self) -> DataFrame:
        """Return the ``sent_at`` and ``upload_id`` of the latest upload for each corrected ``mg``."""
        return _latest_uploads(self._uploaded).select("mg", "latest.*")

    def lines(self) -> DataFrame:
        """Return the latest lines of each corrected group, with ``upload_id`` and ``sent_at``."""
        return self._lines_of(self.winners())

    def restated(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the corrected groups and add the latest ``upload_id`` of each ``mg``."""
        return skew_safe_join(df, self.winners().drop("sent_at"), ["mg"], "inner")

    def merge_into(self, table: KeyedTable, batch_id: int | None = None) -> None:
        """Upsert the groups in one commit, skipping any already stored from the same or a later upload."""
        if table.has_batch(batch_id):
            return
        latest_uploads = self.winners()
        stored_uploads = _latest_uploads(
            table.read_keys(self._uploaded).filter("upload_id IS NOT NULL")
        )
        newer_uploads = latest_uploads.join(stored_uploads, "mg", "left").filter(
            isnull("latest") | (_recency_key() > col("latest"))
        )
        table.upsert(self._lines_of(newer_uploads), batch_id=batch_id)

    def _lines_of(self, uploads: DataFrame) -> DataFrame:
        join_keys = ["mg", "upload_id"]
        lines = skew_safe_join(
            self._uploaded, uploads.select(*join_keys), join_keys, "left_semi"
        )
        return lines.select(*STORED_SHEET_SCHEMA.names)


def stored_sheet(spark: SparkSession, path: str) -> KeyedTable:
    """Return the stored sheet table. Uploaded lines include their ``upload_id`` and ``sent_at``."""
    return KeyedTable(spark, path, STORED_SHEET_SCHEMA, key=["mg"])


def merge_sheet(sheet: DataFrame, raw_uploads: DataFrame, table_dir: str) -> DataFrame:
    """Initialize the table from ``sheet`` if it is missing, merge the uploads and return its rows."""
    table = stored_sheet(sheet.sparkSession, table_dir)
    _, corrections = run_concurrently(
        sheet.sparkSession,
        lambda: table.start_from(
            lambda: sheet.select(*LINE_COLUMNS).to(STORED_SHEET_SCHEMA)
        ),
        lambda: Corrections.parse(raw_uploads),
    )
    corrections.merge_into(table)
    return table.read()


def diff_lines(sheet: DataFrame, corrections: Corrections) -> DataFrame:
    """Return the (group, account, ledger) triples added, removed, or changed in value or count."""
    diff_cols = [*LINE_COLUMNS, "upload_id"]
    before = corrections.restated(sheet).select(
        *diff_cols, lit(True).alias("is_before")
    )
    after = corrections.lines().select(*diff_cols, lit(False))
    change_sql = """CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed'
                     WHEN same_lines THEN 'recounted' ELSE 'changed' END AS change"""
    return (
        flags_as_words(before.union(after))
        .groupBy(*diff_cols)
        .agg(expr("count_if(is_before) AS old"), expr("count_if(NOT is_before) AS new"))
        .groupBy("mg", "ac", "gl", "upload_id")
        .agg(
            F.sum("old").alias("n_before"),
            F.sum("new").alias("n_after"),
            expr("every(old > 0 AND new > 0) AS same_lines"),
            expr("every(old = new) AS same_counts"),
        )
        .filter("NOT same_counts")
        .selectExpr("mg", "ac", "gl", change_sql, "n_before", "n_after", "upload_id")
    )


def _recency_key() -> Column:
    return struct("sent_at", "upload_id")


def _latest_uploads(lines: DataFrame) -> DataFrame:
    uploads = lines.select("mg", "sent_at", "upload_id").distinct()
    return uploads.groupBy("mg").agg(F.max(_recency_key()).alias("latest"))
