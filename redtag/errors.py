"""Exceptions reported to the user as error messages rather than stack traces."""


class TriageError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(TriageError):
    """Raised when a required table, file or model does not exist."""


class InvalidInputError(TriageError):
    """Raised when an input exists but its schema or contents are invalid."""


class DataQualityError(TriageError):
    """Raised when data fails a quality check that the caller chose to enforce."""
