"""Exceptions raised by sparkmart jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


class SparkmartError(Exception):
    """Base class for errors that the CLI reports with a message and a non-zero exit status."""


class InputValidationError(SparkmartError):
    """An input does not match its expected schema or row count, or changed during a run."""


class DataQualityError(SparkmartError):
    """A required data quality check failed. ``report`` holds the details, if available."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


class PublishConflictError(SparkmartError):
    """A concurrent writer published to the same target first."""


class StepFailedError(SparkmartError):
    """A named step of a multi-step job failed; the original exception is chained."""
