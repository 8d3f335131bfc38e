"""Exception types that callers may want to handle separately."""


class MalformedInputError(ValueError):
    """Raised when a load encounters malformed input and is configured to fail on it."""


class IncompleteStagingError(RuntimeError):
    """Raised when a staging directory was never completed or is missing files."""


class ConcurrentRewriteError(RuntimeError):
    """Raised when another job rewrote the table during this job's rewrite."""


class VerificationError(RuntimeError):
    """Raised when a replica or backup doesn't contain the expected data."""
