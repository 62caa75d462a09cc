"""Exceptions for expected job failures, with user-facing messages."""


class ReelforgeError(Exception):
    """Base class for reelforge exceptions."""


class SourceError(ReelforgeError):
    """An input is missing, unreadable or lacks its declared columns."""


class TargetError(ReelforgeError):
    """An output directory or database is unreachable or not writable."""


class ValidationError(ReelforgeError):
    """The data violates a validation rule enabled for the job."""


def summarise_error(error: Exception) -> str:
    """Return the first line of a Spark error message, without the Java stack trace."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
