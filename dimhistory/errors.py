"""Exceptions that abort a job. All are raised before the target is modified."""


class DimensionError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatch(DimensionError):
    """A table's schema is incompatible with the dimension or its stored history."""


class RejectedRows(DimensionError):
    """The input contains invalid rows and no quarantine is configured."""


class DamagedHistory(DimensionError):
    """The stored history violates an invariant. Audit and repair it before loading."""


class StaleLoad(DimensionError):
    """A load would modify the history at or before the last load time."""


class TooManyDeletes(DimensionError):
    """A snapshot is missing so many open keys that it is probably truncated."""

    def __init__(self, absent: int, open_keys: int):
        super().__init__(f"the snapshot lacks {absent} of {open_keys} open keys")
        self.absent = absent
        self.open_keys = open_keys
