"""Input schemas and readers for the mapping sheet, nine master tables, scope and uploads."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]

# Sheet line columns: material group, account category, flag for the group's preferred account,
# ledger account, flag for the account's default ledger, and received-by-amount flag.
LINE_COLUMNS = ("mg", "ac", "preferred", "gl", "dflt", "amt_rec")

MASTER_COLUMNS = {
    "mg_pg": ("mg", "pg"),
    "account_types": ("uniquename", "name"),
    "account_categories": ("knttp", "knttx"),
    "commodity_codes": ("uniquename",),
    "posting_rules": ("gl_from", "gl_to", "ap", "proj", "firm"),
    "mg_gt": ("mg", "gt_code"),
    "allowed_combos": ("uniquename",),
    "company_codes": ("bukrs", "fstva"),
    "ledger_accounts": ("bukrs", "saknr"),
}


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns. Codes are strings to preserve leading zeros."""
    return StructType([StructField(name, StringType()) for name in columns])


SCHEMAS = {
    "map_lines": text_schema(LINE_COLUMNS),
    **{name: text_schema(columns) for name, columns in MASTER_COLUMNS.items()},
    "scope_codes": text_schema(["bukrs"]),
    "sheet_uploads": StructType(
        [
            StructField("upload_id", LongType()),
            StructField("sent_at", TimestampType()),
            *text_schema(["sender", "body"]),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class ParquetTables(Tables):
    """Lazily loaded input tables of a data directory. Only accessed tables need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
