"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Original setting and reference count for each session inside a ``freeing_shuffles`` block.
_shuffle_cleanup_state: dict[SparkSession, tuple[str, int]] = {}
_shuffle_cleanup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    If none is configured, creates a temporary directory in local mode and raises on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgergate-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, by: Sequence[str] = (), **options
) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table also has
    accurate size statistics for broadcast decisions and supports column pruning.
    The output is partitioned by the ``by`` columns, so filters on them get partition pruning.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_folder(spark, prefix)
    df.write.options(**options).parquet(path, partitionBy=list(by) or None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it finishes, not at the next garbage collection.

    Blocks may overlap across threads; the last one to exit restores the original setting.
    """
    with _shuffle_cleanup_lock:
        original_value, ref_count = _shuffle_cleanup_state.get(
            spark, (spark.conf.get(SHUFFLE_CLEANUP), 0)
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        _shuffle_cleanup_state[spark] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _, ref_count = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = original_value, ref_count - 1
            else:
                spark.conf.set(SHUFFLE_CLEANUP, original_value)
