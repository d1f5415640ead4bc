"""Check that applying corrections to stored tables is order-independent and idempotent."""

import pytest
from pyspark.sql.functions import lit

from ledgergate import ParquetTables, validate
from ledgergate.functions.codes import row_hash
from ledgergate.plain_sql import plain_sql
from ledgergate.revisions import follow_up
from ledgergate.revisions.history import version_history
from ledgergate.revisions.merging import Corrections, merge_sheet
from ledgergate.revisions.readiness import daily_readiness
from ledgergate.sources.tables import read_table
from ledgergate.sources.uploads import uploaded_lines
from ledgergate.sources.versions import VersionedFolder
from tests.support import (
    assert_matches_query,
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    make_tables_with_masters,
    settings,
    make_upload,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, messy_dir):
    return ParquetTables(spark, messy_dir)


def on_merged_sheet(query):
    merged_sql = f"SELECT * EXCLUDE (upload_id) FROM ({plain_sql('merge_uploads')})"
    return f"WITH merged AS ({merged_sql}) FROM (WITH map_lines AS (FROM merged) FROM ({query}))"


def test_merge_handles_out_of_order_and_replayed_batches(tables, messy_dir, tmp_path):
    for predicate in ("upload_id >= 20", "upload_id < 25", "upload_id < 9"):
        batch_df = tables["sheet_uploads"].filter(predicate)
        merged_df = merge_sheet(tables["map_lines"], batch_df, str(tmp_path))
    assert_matches_sql(merged_df.drop("sent_at"), messy_dir, "merge_uploads")


def test_updated_scorecard_matches_full_recompute(spark, tables, messy_dir, tmp_path):
    validation = validate(tables)
    corrections = Corrections.parse(tables["sheet_uploads"])
    follow_up.update_scorecard(validation, corrections, str(tmp_path))
    comparison_df = follow_up.update_scorecard(validation, corrections, str(tmp_path))

    assert_matches_sql(comparison_df, messy_dir, "revalidate_after_merge")
    stored_df = follow_up.stored_scorecard(spark, str(tmp_path)).read()
    assert_matches_query(
        stored_df, messy_dir, on_merged_sheet(plain_sql("group_scorecard"))
    )


def test_published_relations_match_full_recompute(spark, tables, messy_dir, tmp_path):
    validation = validate(tables)
    corrections = Corrections.parse(tables["sheet_uploads"])
    delta_df = follow_up.publish_delta(validation, corrections, str(tmp_path))
    assert {row.action for row in delta_df.collect()} == {"add", "delete"}

    published_table = follow_up.published_relations(spark, str(tmp_path))
    follow_up.apply_delta(
        published_table, VersionedFolder(spark, f"{tmp_path}/delta").current().path
    )
    relations_sql = f"SELECT DISTINCT bukrs, mg, gl FROM ({plain_sql('valid_entries')})"
    assert_matches_query(
        published_table.read(), messy_dir, on_merged_sheet(relations_sql)
    )


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    """Return a synthetic sheet's validation and corrections that remap, fix, break and add groups."""

    def make_line(mg, gl, dflt="Yes"):
        return (mg, "A", "Yes", gl, dflt, "No")

    sheet = [
        make_line("moved", "G1"),
        make_line("fixed", "G1", "No"),
        make_line("broke", "G1"),
    ]
    sheet.append(make_line("as is", "G1"))
    updates = [
        make_line("moved", "G2"),
        make_line("fixed", "G1"),
        make_line("broke", "G1", "No"),
        make_line("new", "G1"),
    ]
    rows = make_tables_with_masters(sheet + updates) | {
        "map_lines": sheet,
        "sheet_uploads": [make_upload(1, 0, updates)],
    }
    tables = ParquetTables(
        spark, write_tables(tmp_path_factory.mktemp("corrected"), rows)
    )
    return validate(tables), Corrections.parse(tables["sheet_uploads"])


def test_scorecard_comparison_is_unchanged_after_compaction(spark, corrected, tmp_path):
    expected = [
        ("moved", 1, "", "", 1, 1, "clean"),
        ("fixed", 1, "11", "", 0, 1, "fixed"),
        ("broke", 1, "", "11", 1, 0, "broken"),
        ("new", 1, None, "", None, 1, "new"),
    ]
    for _ in ("first run", "rerun"):
        assert to_multiset(
            follow_up.update_scorecard(*corrected, str(tmp_path))
        ) == to_multiset(expected)
        follow_up.stored_scorecard(spark, str(tmp_path)).compact()


def test_daily_readiness_matches_full_recompute_as_of_each_day(tables, messy_dir):
    status_counts_sql = ", ".join(
        f"count_if(status = '{status}')" for status in ("ready", "partial", "blocked")
    )
    scorecard_sql = on_merged_sheet(plain_sql("group_scorecard"))
    daily_rows = daily_readiness(validate(tables), tables["sheet_uploads"]).collect()
    assert len(daily_rows) == 3
    for row in daily_rows:
        uploads_sql = (
            f"FROM sheet_uploads WHERE timezone('UTC', sent_at)::DATE <= '{row.as_of}'"
        )
        query = f"SELECT {status_counts_sql}, sum(n_entries), sum(n_valid) FROM ({scorecard_sql})"
        expected = (
            connect_duckdb(messy_dir)
            .sql(f"WITH sheet_uploads AS ({uploads_sql}) {query}")
            .fetchall()
        )
        assert [row[1:6]] == expected


def test_history_distinguishes_uploads_despite_hash_collisions(
    tables, messy_dir, monkeypatch
):
    def hash_with_first_seed_collision(seed, *columns):
        return lit(0) if seed == 1 else row_hash(seed, *columns)

    monkeypatch.setattr(
        "ledgergate.revisions.history.row_hash", hash_with_first_seed_collision
    )
    history_df = version_history(uploaded_lines(tables["sheet_uploads"]))
    assert_matches_sql(history_df, messy_dir, "group_version_history")


def test_history_handles_group_spanning_many_partitions(spark, tmp_path):
    ledgers = "a" * 30 + "abababab" + "b" * 25 + "c" + "a" * 20 + "bcbc" + "c" * 15
    uploads = [
        make_upload(
            upload_id,
            upload_id // 3,
            [("M", "A", "Yes" if upload_id % 2 else "1", gl, "Yes", "No")],
        )
        for upload_id, gl in enumerate(ledgers)
    ]
    data_dir = write_tables(tmp_path, {"sheet_uploads": uploads[::-1]})
    with settings(spark, {"spark.sql.shuffle.partitions": 17}):
        history_df = version_history(
            uploaded_lines(read_table(spark, data_dir, "sheet_uploads"))
        )
        assert_matches_sql(history_df, data_dir, "group_version_history")
