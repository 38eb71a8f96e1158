"""Type 2 slowly changing dimensions on Spark: load, store, validate and query history tables."""

from dimhistory.errors import (
    DamagedHistory,
    DimensionError,
    RejectedRows,
    SchemaMismatch,
    StaleLoad,
    TooManyDeletes,
)
from dimhistory.jobs.load import Loader, load_dimension
from dimhistory.operators.merge import initial_load, merge_snapshot, plan_merge
from dimhistory.operators.versions import state_as_of
from dimhistory.runtime import build_session
from dimhistory.sources.folder import FolderTable
from dimhistory.sources.histories import FolderHistory, TableHistory
from dimhistory.spec import DimensionSpec, FactSpec, FeedSpec

__all__ = [
    "DamagedHistory",
    "DimensionError",
    "DimensionSpec",
    "FactSpec",
    "FeedSpec",
    "FolderHistory",
    "FolderTable",
    "Loader",
    "RejectedRows",
    "SchemaMismatch",
    "StaleLoad",
    "TableHistory",
    "TooManyDeletes",
    "build_session",
    "initial_load",
    "load_dimension",
    "merge_snapshot",
    "plan_merge",
    "state_as_of",
]
