"""Exceptions for expected job failures, with user-facing messages."""


class InputError(ValueError):
    """Raised when a required table, model, column or parameter is missing or invalid."""
