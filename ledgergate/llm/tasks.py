"""Running array code on Spark's rows, in pieces of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgergate.llm.arrays import (
    to_byte_buffers,
    offsets_to_segment_ids,
    run_offsets,
    iter_batch_slices,
)
from ledgergate.operators.partitioning import (
    get_broadcast_threshold,
    coalesce_by_input_size,
    estimate_input_bytes,
    shuffle_partitions,
)
from ledgergate.sources.workspace import freeing_shuffles, materialize

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Arrays of a number per byte of text still fit the processor's cache at this size.
CHUNK_BYTES = 128 * 1024
# What a row counts besides its text, so that a piece of very short texts has bounded rows too.
ROW_BYTES = 16
# A task keeps the hash tables and the row queues of all its partitions until it ends.
MAX_PARTITIONS_PER_TASK = 5
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have texts reach Python 8 MiB at a time, unless the session sets a limit of its own.

    A batch is held several times over outside the heap, by the executor and by its worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, 8 * 2**20)


def release_memory() -> None:
    """Hand freed memory back. Workers are reused, and would keep the peak of any earlier task."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def make_text_udf(
    compute: Callable[..., Columns], fields: str, piece_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A Spark function of a text column, and any further columns, that returns a struct.

    ``compute`` gets Arrow arrays of whole texts, about ``piece_bytes`` at a time, and returns the
    values of each of ``fields`` for them.
    """
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def on_texts(texts, *others):
        offsets = to_byte_buffers(texts)[1] + ROW_BYTES * np.arange(len(texts) + 1)
        results = [
            _to_record_batch(
                compute(texts[piece], *[other[piece] for other in others]), schema
            )
            for piece in iter_batch_slices(offsets, piece_bytes)
        ]
        release_memory()
        return pa.concat_batches(results).to_struct_array()

    on_texts.__name__ = compute.__name__
    return arrow_udf(on_texts, struct)


def map_groups(
    rows: DataFrame,
    key: Column,
    compute: Callable[[pa.RecordBatch, np.ndarray], Columns],
    fields: str,
    order: str,
) -> DataFrame:
    """Apply ``compute`` to batches of whole groups, each sorted by ``order``, and their offsets.

    This suits very many small groups, which would cost a Python call each in ``applyInArrow``.
    ``key`` is an integer that is never null, and the caller must bound the size of a group.
    """
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def on_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        # Spark sorts by a single number several times faster than by two, so the second is here.
        in_order = np.lexsort(
            [batch[order].to_numpy(), offsets_to_segment_ids(offsets)]
        )
        return _to_record_batch(compute(batch.take(in_order), offsets), schema)

    def on_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            offsets = run_offsets(batch["_group"].to_numpy())[:-1]
            unfinished = [batch[offsets[-1] :]]
            if offsets[-1]:
                yield on_batch(batch[: offsets[-1]], offsets)
        for batch in unfinished:
            yield on_batch(batch, np.array([0, len(batch)]))

    on_groups.__name__ = compute.__name__
    grouped = rows.repartition(key).sortWithinPartitions(key)
    return grouped.withColumn("_group", key).mapInArrow(on_groups, fields)


def materialize_and_free_shuffle(rows: DataFrame, purpose: str, **options) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, freeing their shuffle files at once.

    Spark would otherwise keep a shuffled copy of the corpus until the next garbage collection.
    A small result is written by few tasks, so that it does not become many tiny files.
    ``options`` go to the Parquet writer.
    """
    spark = rows.sparkSession
    fewest = math.ceil(shuffle_partitions(spark) / MAX_PARTITIONS_PER_TASK)
    rows = coalesce_by_input_size(
        rows, at_least=max(fewest, spark.sparkContext.defaultParallelism)
    )
    with freeing_shuffles(spark):
        return materialize(rows, purpose, **options)


def join_annotations(
    docs: DataFrame, notes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``docs`` with the narrow ``notes`` whose ``noted_id`` is theirs, without sorting text.

    A null id matches a null id. Callers pick their columns through ``docs`` and ``notes``, so the
    two may have names in common.
    """
    same_id = docs["doc_id"].eqNullSafe(notes["noted_id"])
    if estimate_input_bytes(notes) <= get_broadcast_threshold(docs.sparkSession):
        return docs.join(notes.hint("broadcast"), same_id, how)
    return docs.join(notes.hint("shuffle_hash"), same_id, how)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
