"""Exceptions for expected job failures, with user-facing messages."""


class ParcelClockError(Exception):
    """Base class for all parcelclock exceptions."""


class InputError(ParcelClockError):
    """Raised when an input or column is missing, or a value is invalid in strict mode."""


class SettingsError(ParcelClockError):
    """Raised when an argument or setting has an invalid value."""


class SheetTooLargeError(ParcelClockError):
    """Raised when a report exceeds the worksheet row limit."""
