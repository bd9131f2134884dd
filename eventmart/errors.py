"""Exceptions raised when stored data is invalid or incomplete."""

from pyspark.sql import DataFrame


class CheckFailed(RuntimeError):
    """A data quality check failed. `report`, if given, holds the rows that explain the failure."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


class UnfinishedChange(RuntimeError):
    """A table has an unfinished write, so its files may contain only some of its rows."""
