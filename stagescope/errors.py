"""Exceptions raised explicitly by Stagescope jobs, as opposed to those raised by Spark."""


class StagescopeError(Exception):
    """Base exception that lets a scheduler distinguish data errors from crashes."""


class MissingColumnsError(StagescopeError, ValueError):
    """Raised when an input table is missing required columns."""


class BadLogError(StagescopeError):
    """Raised in strict mode when an event log is corrupt or unreadable."""


class NoStagesError(StagescopeError):
    """Raised when the event logs contain no stages to report on."""


class ResultMismatchError(StagescopeError):
    """Raised when a stored result does not match the expected rows."""
