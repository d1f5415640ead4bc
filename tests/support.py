"""Helpers for building small test inputs and comparing results. All data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgergate.plain_sql import plain_sql
from ledgergate.sources.tables import SCHEMAS
from ledgergate.sources.versions import VersionedFolder

HEADER = "MG,AC,Preferred,GL,Default,Amt_Rec"
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)

ARROW_SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()},
    "orders": pa.schema({"o_orderkey": pa.int64()}),
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_partkey": pa.int64(),
            "l_suppkey": pa.int64(),
            "l_linenumber": pa.int32(),
            "l_returnflag": pa.string(),
            "l_linestatus": pa.string(),
        }
    ),
}


def arrow_table(schema: pa.Schema, rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(to_arrow_schema(StructType.fromDDL(ddl)), rows)
    )


def make_input_df(spark, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(ARROW_SCHEMAS[table_name], rows))


def write_tables(data_dir: Path, rows_by_table: dict[str, list], part: int = 0) -> str:
    """Write one Parquet part file per table under ``data_dir``."""
    for name, rows in rows_by_table.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(ARROW_SCHEMAS[name], rows), table_dir / f"{part}.parquet"
        )
    return str(data_dir)


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the result has exactly the columns and rows of a ``plain_sql`` statement."""
    assert_matches_query(result_df, data_dir, plain_sql(statement))


def assert_matches_query(result_df: DataFrame, data_dir: str, query: str) -> None:
    connection = connect_duckdb(data_dir)
    connection.register("actual", result_df.toArrow())
    connection.sql(f"CREATE TABLE expected AS {query}")
    assert result_df.columns == connection.table("expected").columns
    extra_rows = connection.sql(
        "FROM actual EXCEPT ALL FROM expected LIMIT 5"
    ).fetchall()
    missing_rows = connection.sql(
        "FROM expected EXCEPT ALL FROM actual LIMIT 5"
    ).fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {extra_rows}, lacking: {missing_rows}"


@contextmanager
def settings(spark, changes: dict[str, object]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def crashing(after_commit: bool, folder_ending: str = ""):
    """Fail the next write to a path ending in ``folder_ending`` just before or after commit."""
    original_publish = VersionedFolder.publish

    @contextmanager
    def publish_and_crash(folder, **metadata):
        should_crash = folder.path.endswith(folder_ending)
        with original_publish(folder, **metadata) as version:
            yield version
            if should_crash and not after_commit:
                raise OSError("made-up crash")
        if should_crash:
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", publish_and_crash)
        with pytest.raises((OSError, StreamingQueryException), match="made-up crash"):
            yield


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_tables_with_masters(lines) -> dict[str, list]:
    """Build the mapping sheet and master tables, with one row per code and one company in scope."""
    groups, accounts, gl_accounts = (
        sorted({line[i] for line in lines} - {None}) for i in (0, 1, 3)
    )
    accounts = sorted({account.replace(" ", "") for account in accounts})
    return {
        "map_lines": list(lines),
        "commodity_codes": [(mg,) for mg in groups],
        "mg_pg": [(mg, "001") for mg in groups],
        "mg_gt": [(mg, "T10") for mg in groups],
        "account_types": [(f"AT-{name}", name) for name in accounts],
        "account_categories": [("K", name) for name in accounts],
        "allowed_combos": sorted({(f"{line[0]}-{line[3]}",) for line in lines}),
        "posting_rules": [(gl, gl, "X", "CL", "F1") for gl in gl_accounts],
        "ledger_accounts": [("0110", gl) for gl in gl_accounts],
        "company_codes": [("0110", "V001")],
        "scope_codes": [("0110",)],
    }


def csv_record(values) -> str:
    def escape_field(value):
        if value and any(char in value for char in ',"\n'):
            return '"' + value.replace('"', '""') + '"'
        return value or ""

    return ",".join(map(escape_field, values))


def make_upload(upload_id: int, hour: int, lines, sender: str | None = "team") -> tuple:
    body = "\n".join([HEADER, *map(csv_record, lines)]) + "\n"
    return (upload_id, NEW_YEAR + timedelta(hours=hour), sender, body)


def make_dirty_tables(seed: int, n_groups: int = 90) -> dict[str, list]:
    """Generate valid data for all input tables, then inject errors into every column."""
    rng = random.Random(seed)
    accounts = [
        "Cost Center",
        "Dépôt Stock",
        "Lease, Long Term",
        'Recharge "Group"',
        "B-C",
        "C",
    ]
    gl_accounts = [f"0{kind}0000000{number}" for kind in "156" for number in range(8)]
    groups = ["A", "A-B", "😀", "ｚ", *(f"G{number:03}" for number in range(n_groups))]
    companies = [("0110", "V001"), ("0120", "V001"), ("0120", "V002"), ("B310", "V003")]

    def make_group_lines(mg):
        lines = []
        for position, ac in enumerate(rng.sample(accounts, rng.randint(1, 2))):
            preferred = ["No", "0"] if position else ["Yes", "1"]
            amt_rec = rng.choice(["Yes", "No"])
            for rank, gl in enumerate(rng.sample(gl_accounts, rng.randint(1, 4))):
                default_flag = rng.choice(["No", "0"] if rank else ["Yes", "1"])
                lines.append((mg, ac, rng.choice(preferred), gl, default_flag, amt_rec))
        return lines

    def corrupt_value(value):
        text = value or ""
        typos = [
            text + " ",
            " " + text,
            text.swapcase(),
            text[1:],
            text + "\t",
            text + "\u00a0",
        ]
        return rng.choice(
            [None, None, None, "", " ", "-", "Yes", "No", "a\nb", "\\", *typos]
        )

    def corrupt_rows(rows, rate=0.025):
        rows = [
            tuple(corrupt_value(v) if rng.random() < rate else v for v in row)
            for row in rows
        ]
        rows += [*rng.sample(rows, 1 + len(rows) // 40), (None,) * len(rows[0])]
        return rng.sample(rows, len(rows))

    revisions = {
        mg: [make_group_lines(mg), make_group_lines(mg)]
        for mg in [*groups[:20], "NEW1", "NEW2"]
    }
    sheet_lines = [
        line
        for mg in groups
        for line in (revisions.get(mg) or [make_group_lines(mg)])[0]
    ]
    uploaded_lines = [
        line for versions in revisions.values() for lines in versions for line in lines
    ]
    tables = make_tables_with_masters(sheet_lines + uploaded_lines)
    tables["map_lines"] = sheet_lines
    tables["mg_pg"] = [
        (mg, f"00{rng.randrange(4)}") for mg in [*groups, *groups[:3], "NEW1"]
    ]
    tables["mg_gt"] = [(mg, f"T1{rng.randrange(99)}") for mg in [*groups, *revisions]]
    tables["company_codes"] = companies + [("E510", "V005"), ("7000", None)]
    tables["scope_codes"] = [("0110",), ("0120",), ("b310",), ("0990",)]
    tables["ledger_accounts"] = [
        (bukrs, gl)
        for bukrs in ("0110", "0120", "B310")
        for gl in gl_accounts
        if rng.random() < 0.85
    ]
    tables["posting_rules"] = [
        (gl, gl if rng.random() < 0.9 else rng.choice(gl_accounts), "X", "CL", firm)
        for firm in ("F1", "F2", "F3")
        for gl in [*gl_accounts, *gl_accounts[:2]]
    ]
    tables = {name: corrupt_rows(rows) for name, rows in tables.items()}

    uploads = []
    for upload_id in range(40):
        selected_revisions = [
            rng.choice(revisions[mg]) for mg in rng.sample(sorted(revisions), 3)
        ]
        lines = [line for lines in selected_revisions for line in lines]
        lines = corrupt_rows(lines) if rng.random() < 0.4 else lines
        *metadata, body = make_upload(
            upload_id, 9 * rng.randrange(8), lines, rng.choice(["a", "b", None])
        )
        dirty_bodies = [
            None,
            "",
            body.replace("\n", "\r\n"),
            body[:90] + '"',
            "\n" + body,
            body[:-1],
        ]
        uploads.append(
            (*metadata, rng.choice(dirty_bodies) if rng.random() < 0.3 else body)
        )
    tables["sheet_uploads"] = uploads + uploads[:5]

    tables["orders"] = [(key,) for key in range(25)]
    column_choices = (
        [1, 2, 3, 4, None],
        [1],
        [1, 2, 3, None],
        [*"ANRa", None],
        [*"OOOF", None],
    )
    tables["lineitem"] = [
        (rng.randrange(30), *map(rng.choice, column_choices)) for _ in range(70)
    ]
    return tables
