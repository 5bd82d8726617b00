"""Retail star-schema loading, validation and reporting on Apache Spark."""

from sparkmart.session import build_session
from sparkmart.sources.publishing import Snapshot
from sparkmart.warehouse import Warehouse, open_warehouse

__all__ = [
    "Snapshot",
    "Warehouse",
    "build_session",
    "open_warehouse",
]
