"""Exceptions for expected job failures, as distinct from Spark errors."""


class DeckwrightError(Exception):
    """Base class of every error raised by this library."""


class ConfigurationError(DeckwrightError, ValueError):
    """A parameter or session setting is missing or invalid."""


class MissingTableError(DeckwrightError):
    """The requested table does not exist or was never fully written."""


class MissingColumnError(DeckwrightError):
    """A required column is missing; continuing would silently produce incorrect results."""


class WriteConflictError(DeckwrightError):
    """A table was modified after the writer last read it."""


class NoDownloadError(DeckwrightError):
    """No fetched manifest references a card download."""


class FailedChecksError(DeckwrightError):
    """The source tables failed one or more data quality checks."""


class IncompleteEnrichmentError(DeckwrightError):
    """Strict enrichment found commanders with missing lookups."""
