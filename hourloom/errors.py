"""Exceptions that fail a job with an operator-facing message."""


class JobError(Exception):
    """A non-retryable job failure."""


class MissingInputError(JobError):
    """A required input path does not exist."""


class ColumnError(JobError):
    """An input is missing required columns or has columns that are not in the target schema."""


class KeyViolationError(JobError):
    """A load would leave a keyed table with a null or duplicate key."""
