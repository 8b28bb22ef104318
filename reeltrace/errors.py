"""Errors that a caller is expected to handle."""


class ReeltraceError(Exception):
    """Base error for a job that could not start or finish. Previously published tables are unchanged."""


class MissingInputError(ReeltraceError):
    """A required input is missing or empty."""


class ConfigurationError(ReeltraceError):
    """A required setting is missing from the session or the job arguments."""


class ConcurrentWriteError(ReeltraceError):
    """Publishing was aborted because a concurrent run published to the same output first."""


class UnwritableOutputError(ReeltraceError):
    """A file could not be written to its target path, e.g. because another process has locked the existing file."""
