"""Exceptions that jobs raise before modifying any data."""

from __future__ import annotations

from pyspark.sql import DataFrame


class TillrollError(Exception):
    """Base class for errors that prevent a job from running."""


class ConfigurationError(TillrollError):
    """A required setting is missing."""


class TargetInUseError(TillrollError):
    """The target already contains conflicting tables or rows."""


class NotPublishedError(TillrollError):
    """The requested dataset has not been published to the directory."""


class SchemaMismatchError(TillrollError):
    """The input columns don't match the declared schema."""


class IntegrityError(TillrollError):
    """Input rows violate schema constraints; ``bad_rows`` holds them with their ``reasons``."""

    def __init__(self, message: str, bad_rows: DataFrame) -> None:
        super().__init__(message)
        self.bad_rows = bad_rows
