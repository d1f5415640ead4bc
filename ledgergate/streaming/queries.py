"""Entry points that run the streaming jobs on all data available in a data directory.

Each returns its output table. A rerun with the same ``output_dir`` processes only new data.
Without an ``output_dir``, the job starts from scratch under the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgergate.checks.masters import DEFAULT_FIRM, MasterData
from ledgergate.sources.tables import ParquetTables
from ledgergate.sources.workspace import new_folder
from ledgergate.streaming.uploads import LatestGroupsSink, UploadActivitySink
