"""Exceptions that abort a job."""


class InputError(ValueError):
    """Raised when an input is missing, is unreadable or lacks a required column."""


class RejectedRowsError(RuntimeError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class ConvergenceError(RuntimeError):
    """Raised when a model fit does not converge within its iteration limit."""
