"""Test that per-task memory usage stays bounded."""

import pyarrow as pa

from ledgergate.llm.tasks import (
    ARROW_BATCH_BYTES_SETTING,
    MAX_PARTITIONS_PER_TASK,
    limit_arrow_batch_size,
    materialize_and_free_shuffle,
)
from tests.support import settings


def test_small_result_is_coalesced_up_to_max_partitions_per_task(spark):
    n_tasks = spark.sparkContext.defaultParallelism + 2
    with settings(
        spark, {"spark.sql.shuffle.partitions": n_tasks * MAX_PARTITIONS_PER_TASK}
    ):
        materialized_df = materialize_and_free_shuffle(
            spark.range(10_000).repartition("id"), "numbers"
        )
    assert (
        len(materialized_df.inputFiles()) == n_tasks
        and materialized_df.count() == 10_000
    )


def test_limits_arrow_batch_size_unless_session_overrides_it(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(0, 300, 1, 1).selectExpr(
        "rpad(string(id), 100000) AS text"
    )
    batch_sizes = [
        n_bytes
        for (n_bytes,) in texts_df.mapInArrow(get_batch_sizes, "n_bytes long").collect()
    ]
    assert max(batch_sizes) < 9 * 2**20 and sum(batch_sizes) >= 30_000_000

    session.conf.set(ARROW_BATCH_BYTES_SETTING, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING) == "1000"
