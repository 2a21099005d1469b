"""Exceptions for expected job failures."""


class TillstarError(Exception):
    """Base class that lets a scheduler distinguish expected failures from crashes."""


class InputError(TillstarError, ValueError):
    """An input, argument or setting is invalid."""


class NotEnoughData(InputError):
    """There are too few customers or months to fit a model."""


class VerificationError(TillstarError):
    """The written data does not match the expected output."""


class KeyViolation(VerificationError):
    """A change would violate a primary or foreign key constraint in the warehouse."""


class ModelFailure(TillstarError):
    """A model failed for a reason other than insufficient data; the others were published."""


class ConcurrentWrite(TillstarError):
    """Another writer published first; the job must be retried against the new version."""


class StatementError(TillstarError):
    """A user-supplied SQL statement cannot be executed."""


class DatabaseError(TillstarError):
    """A relational database rejected a connection or a statement."""
