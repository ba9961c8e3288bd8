"""Custom exceptions raised by the jobs."""


class ShelfmarkError(Exception):
    """Base class for all shelfmark exceptions."""


class EmptySourceError(ShelfmarkError):
    """Raised when a snapshot or one of its entities has no data to convert."""


class CorruptRecordsError(ShelfmarkError):
    """Raised when a conversion configured to fail on corrupt records encounters one."""


class TooManyFieldsError(ShelfmarkError):
    """Raised when records contain an object with dynamic keys that was not declared as a map."""


class QueryError(ShelfmarkError):
    """Raised when an application's SQL statement fails or its result exceeds the caller's limit."""
