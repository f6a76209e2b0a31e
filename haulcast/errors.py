"""Exceptions for errors that a user can act on."""


class HaulcastError(Exception):
    """Base class for job errors with a user-facing message."""


class InputError(HaulcastError):
    """Raised when a required table, column or setting is missing or invalid."""


class ValidationError(HaulcastError):
    """Raised when a forecast cannot be scored. ``code`` identifies the first check that failed."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


class ConvergenceError(HaulcastError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
