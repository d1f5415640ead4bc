"""Write a copy of a sheet with 1/0 flags for tools that sum them, then restore Yes/No.

The input is never modified. This library's checks accept both encodings and do not need this job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgergate.functions.flags import FLAG_COLUMNS, flags_as_digits, flags_as_words
from ledgergate.sources.tables import LINE_COLUMNS, text_schema
from ledgergate.sources.versions import VersionedFolder

RECODED, RESTORED = "recoded", "restored"
_CODE_COLUMNS = {f"{flag}_code": flag for flag in FLAG_COLUMNS}


def write_recoded(
    sheet: DataFrame, output_folder: VersionedFolder, run_id: str | None = None
) -> None:
    """Publish a new version of the sheet with Yes/No flags recoded to 1/0."""
    with output_folder.publish(flags=RECODED, run_id=run_id) as version:
        flags_as_digits(sheet.select(*LINE_COLUMNS)).write.parquet(version.path)


def write_restored(output_folder: VersionedFolder) -> DataFrame:
    """Publish and return a version with Yes/No restored, keeping the digits in ``<flag>_code``."""
    reader = output_folder.spark.read
    recoded_df = reader.schema(text_schema(LINE_COLUMNS)).parquet(
        output_folder.current().path
    )
    code_cols = {code_col: col(flag) for code_col, flag in _CODE_COLUMNS.items()}
    with output_folder.publish(flags=RESTORED) as version:
        flags_as_words(recoded_df.withColumns(code_cols)).write.parquet(version.path)
    return reader.schema(text_schema([*LINE_COLUMNS, *code_cols])).parquet(version.path)


def recode_and_restore(
    sheet: DataFrame, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Run the recode and restore steps and return the restored copy.

    If ``run_id`` identifies a run that was interrupted after recoding, only the restore step runs.
    """
    output_folder = VersionedFolder(sheet.sparkSession, output_dir)
    if not output_folder.finished_by(run_id):
        write_recoded(sheet, output_folder, run_id)
    return write_restored(output_folder)
