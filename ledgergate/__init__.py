"""Validate procurement mapping sheets against master data and generate upload files with Spark."""

from ledgergate.plans.validation import Validation, validate
from ledgergate.session import build_session
from ledgergate.sources.tables import ParquetTables

__all__ = [
    "ParquetTables",
    "Validation",
    "build_session",
    "validate",
]
