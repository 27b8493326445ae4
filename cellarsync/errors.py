"""Exceptions that callers can handle."""


class CellarSyncError(Exception):
    """Base class for all errors that this library raises explicitly."""


class NotFoundError(CellarSyncError):
    """A table, an index or a part of one has not been written yet."""


class SchemaMismatchError(CellarSyncError):
    """Incoming rows are missing a table column or have a mismatched column type."""


class CommitConflict(CellarSyncError):
    """A concurrent writer committed first, so the write must be retried on top of its commit."""


class MissingBookmark(CellarSyncError):
    """The table has no bookmark: the index must be built before it can be synced."""


class EncoderMismatch(CellarSyncError):
    """The index was built with a different encoder, so the vectors are not comparable."""


class TrainingError(CellarSyncError):
    """Cell training for an approximate index did not converge."""


class VerificationFailed(CellarSyncError):
    """The data read back does not match what should have been written."""
