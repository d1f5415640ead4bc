"""SparkSession builder with recommended settings for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.app.name": "ledgergate",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression is a major cost when building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single validation run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE use a shuffled hash join for small lookup partitions, which avoids sorting the sheet.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen emits for wide reports.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reuse cached generated code even when stages finish in a different order.
    "spark.sql.codegen.useIdInClassName": "false",
    # The plan description is rebuilt after every stage, and verbose modes are slow on wide plans.
    "spark.sql.ui.explainMode": "simple",
    # Streaming state has one key per distinct line, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a SparkSession, or return the active one.

    Recommended settings apply only when not already set in ``settings`` or the cluster
    configuration. The library's results do not depend on these settings.
    """
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = builder.getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
