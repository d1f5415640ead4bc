"""End-to-end CLI and API tests covering files, ordering and restarts."""

import csv
from pathlib import Path

import pytest

from ledgergate import cli
from ledgergate.jobs import flag_recoding
from ledgergate.sources.tables import LINE_COLUMNS, read_table
from ledgergate.sources.versions import VersionedFolder
from tests.support import assert_matches_sql, to_multiset


class SimulatedJobKill(Exception):
    """Raised to simulate the job being killed."""


def part_files(path):
    return sorted(Path(path).glob("part-*.csv"))


def test_cli_exits_without_output_when_exports_are_missing(spark, tmp_path):
    command = [
        "run",
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--firm",
        "F1",
    ]
    with pytest.raises(SystemExit, match="map_lines.csv is missing"):
        cli.main([*command, "--variants", "V001"])
    assert not (tmp_path / "out").exists()


def test_flags_are_restored_after_interruption_between_steps(
    spark, messy_dir, tmp_path
):
    sheet_df = read_table(spark, messy_dir, "map_lines")
    folder = VersionedFolder(spark, str(tmp_path))
    flag_recoding.write_recoded(sheet_df, folder, "monday")
    assert (
        spark.read.parquet(folder.current().path)
        .filter("'Yes' IN (preferred, dflt)")
        .isEmpty()
    )

    restored_df = flag_recoding.recode_and_restore(sheet_df, folder.path, "monday")
    assert folder.current().number == 2
    assert_matches_sql(restored_df, messy_dir, "recode_and_restore_flags")
    assert to_multiset(
        flag_recoding.recode_and_restore(restored_df.select(*LINE_COLUMNS), folder.path)
    ) == to_multiset(restored_df)


@pytest.mark.parametrize("run_id", [None, "tuesday"])
def test_new_run_does_not_reuse_output_of_interrupted_run(
    spark, messy_dir, tmp_path, run_id
):
    sheet_df = read_table(spark, messy_dir, "map_lines")
    flag_recoding.write_recoded(
        sheet_df.limit(5), VersionedFolder(spark, str(tmp_path)), "monday"
    )
    assert (
        flag_recoding.recode_and_restore(sheet_df, str(tmp_path), run_id).count()
        == sheet_df.count()
    )
