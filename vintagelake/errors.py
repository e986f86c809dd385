"""Custom exceptions raised by vintagelake jobs."""


class DataError(ValueError):
    """The input data is invalid. Raised before anything is committed."""


class SchemaError(DataError):
    """Columns are missing or have invalid names."""


class InvalidKeysError(DataError):
    """A unique key is null or duplicated."""


class SnapshotError(DataError):
    """A snapshot is empty, incomplete, or older than the history it should extend."""


class ConfigError(ValueError):
    """A dataset, rule or source has an invalid configuration."""


class MissingTableError(LookupError):
    """The requested table has not been written yet."""


class WriteConflictError(RuntimeError):
    """A concurrent job committed to the table during this write. Retry the failed job."""
