"""Custom exceptions raised by the library."""

from pyspark.sql import DataFrame


class ShopMirrorError(Exception):
    """Base class for all exceptions in this module."""


class ConfigurationError(ShopMirrorError):
    """The Spark session is missing a setting or connector required by the job."""


class SourceError(ShopMirrorError):
    """A source table cannot be read."""


class SnapshotExistsError(ShopMirrorError):
    """The target path already contains unrelated files or the snapshot being created."""


class SnapshotNotFoundError(ShopMirrorError):
    """No complete version of the snapshot exists."""


class ConcurrentWriteError(ShopMirrorError):
    """Another writer published a version first."""


class MergeValidationError(ShopMirrorError):
    """Two tables failed validation for a comparison or merge."""


class SchemaMismatchError(MergeValidationError):
    """The tables' columns differ in name or type, or cannot be compared."""


class DuplicateKeyError(MergeValidationError):
    """A merge key is not unique. ``faults`` contains all duplicate keys."""

    def __init__(self, message: str, faults: DataFrame):
        super().__init__(message)
        self.faults = faults
