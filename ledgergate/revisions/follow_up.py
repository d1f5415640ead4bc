"""Incrementally update stored results after corrections.

No check depends on lines outside a material group, so only the corrected groups are revalidated.
Uploads identify groups by exact code, so the validation must use exact string comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from ledgergate.analysis.summaries import score_groups
from ledgergate.functions.codes import relation_id
from ledgergate.functions.verdicts import is_valid
from ledgergate.plans.layouts import RELATION_ENTRIES, relation_entry_rows
from ledgergate.plans.validation import Validation
from ledgergate.revisions.merging import Corrections
from ledgergate.sources.parallel import map_concurrently, run_concurrently
from ledgergate.sources.stored_tables import KeyedTable
from ledgergate.sources.tables import LINE_COLUMNS, text_schema
from ledgergate.sources.versions import VersionedFolder
from ledgergate.sources.workspace import materialize

RELATION_KEY = ["bukrs", "mg", "gl"]
ACTIONS = ("add", "delete")
_SCORECARD_SCHEMA = """mg string, n_lines bigint, n_entries bigint, n_valid bigint,
                failed_checks string, status string"""


def stored_scorecard(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the scorecard table, keyed by material group."""
    return KeyedTable(
        spark, table_dir, StructType.fromDDL(_SCORECARD_SCHEMA), key=["mg"]
    )


def update_scorecard(
    baseline: Validation, corrections: Corrections, table_dir: str
) -> DataFrame:
    """Upsert the corrected groups into the stored scorecard and compare them with the baseline.

    The full baseline sheet is scored and stored only if the table does not exist yet. The
    comparison never reads the table, so reruns return the same result.
    """
    table = stored_scorecard(baseline.sheet.stored.sparkSession, table_dir)
    scores = _derive_before_and_after(score_groups, baseline, corrections, table)
    after = scores.filter("is_after")
    table.upsert(after)

    before = scores.filter("NOT is_after").selectExpr(
        "mg", "failed_checks AS failed_before", "n_valid AS n_valid_before"
    )
    change_sql = """CASE WHEN failed_before IS NULL THEN 'new'
                     WHEN failed_checks = '' THEN if(failed_before = '', 'clean', 'fixed')
                     ELSE if(failed_before = '', 'broken', 'failing') END AS change"""
    return (
        corrections.restated(after)
        .join(before, "mg", "left")
        .selectExpr(
            "mg",
            "upload_id",
            "failed_before",
            "failed_checks AS failed_after",
            "n_valid_before",
            "n_valid AS n_valid_after",
            change_sql,
        )
    )


def published_relations(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of relations published to the downstream system."""
    return KeyedTable(
        spark, f"{output_dir}/published", text_schema(RELATION_KEY), key=RELATION_KEY
    )


def valid_relations(validation: Validation) -> DataFrame:
    """Return the distinct (company, group, ledger) triples of the valid entries."""
    return _expand_to_valid_relations(validation, _distinct_clean_combos(validation))


def publish_delta(
    baseline: Validation, corrections: Corrections, output_dir: str
) -> DataFrame:
    """Write the relation entries to add and delete, and apply both to the published table.

    The table is initialized from the baseline sheet if it does not exist yet. The files are written
    to ``<output_dir>/delta`` and hold the diff from the baseline to the corrected sheet, regardless
    of the table's current contents. Reruns are therefore idempotent: they write the same files and
    leave the table unchanged. For subsequent corrections, use the merged sheet as the baseline.
    Returns the triples written to the files.
    """
    spark = baseline.sheet.stored.sparkSession
    published = published_relations(spark, output_dir)
    action = expr("if(balance > 0, 'add', 'delete') AS action")
    to_valid_relations = partial(_expand_to_valid_relations, baseline)
    delta = materialize(
        to_valid_relations(
            _derive_before_and_after(
                _distinct_clean_combos,
                baseline,
                corrections,
                published,
                to_valid_relations,
            )
        )
        .groupBy(*RELATION_KEY)
        .agg(expr("sum(if(is_after, 1, -1)) AS balance"))
        .filter("balance <> 0")
        .select(*RELATION_KEY, relation_id().alias("right_id"), action),
        "relation-delta",
    )
    with VersionedFolder(spark, f"{output_dir}/delta").publish() as version:

        def write_file(action: str) -> None:
            entries = relation_entry_rows(delta.filter(col("action") == action))
            RELATION_ENTRIES.write_csv(entries, f"{version.path}/{action}")

        map_concurrently(spark, write_file, ACTIONS)
    apply_delta(published, version.path)
    return delta


def apply_delta(published: KeyedTable, delta_dir: str) -> None:
    """Apply the add and delete files in a single commit. This operation is idempotent."""
    spark = published.folder.spark
    added, deleted = (
        RELATION_ENTRIES.read_csv(spark, f"{delta_dir}/{action}").selectExpr(
            "left_key2 AS bukrs", "right_key1 AS mg", "left_key1 AS gl"
        )
        for action in ACTIONS
    )
    published.upsert(added, deleted)


def _distinct_clean_combos(validation: Validation) -> DataFrame:
    return validation.clean_blocks(*validation.sheet.by, "mg", "gl").distinct()


def _expand_to_valid_relations(validation: Validation, combos: DataFrame) -> DataFrame:
    sheet_key_cols = combos.columns[: combos.columns.index("mg")]
    return (
        validation.companies.split_blocks(combos)
        .filter(is_valid())
        .select(*sheet_key_cols, *RELATION_KEY)
    )


def _derive_before_and_after(
    derive: Callable[[Validation], DataFrame],
    baseline: Validation,
    corrections: Corrections,
    table: KeyedTable,
    to_table_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Derive results from the corrected groups' old and new lines, flagged by ``is_after``.

    If the table does not exist yet, the full baseline is validated in the same pass over the master
    data, and its results are converted with ``to_table_rows`` to initialize the table.
    """

    def materialize_results(lines: DataFrame) -> DataFrame:
        return materialize(
            derive(baseline.for_sheet(lines, by=["is_after"])), "results"
        )

    before = baseline.sheet.stored.selectExpr(*LINE_COLUMNS, "false AS is_after")
    after = corrections.lines().selectExpr(*LINE_COLUMNS, "true AS is_after")
    if table.folder.current() is not None:
        before = corrections.restated(before).select(*after.columns)
        return materialize_results(materialize(before.union(after), "restated-lines"))
    results = materialize_results(before.union(materialize(after, "restated-lines")))
    table.start_from(lambda: to_table_rows(results.filter("NOT is_after")))
    return materialize(
        corrections.restated(results).select(*results.columns), "restated-results"
    )
