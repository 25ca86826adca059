"""Errors raised by the library."""


class FootfallError(Exception):
    """Base class for all library errors."""


class SettingsError(FootfallError):
    """A job was started with missing or conflicting settings."""


class TableError(FootfallError):
    """A table is missing, or a concurrent writer made a conflicting change."""


class ReconciliationError(FootfallError):
    """Two sets of totals failed to reconcile."""


class LimitError(FootfallError):
    """A size limit was exceeded, or an iterative algorithm did not converge."""
