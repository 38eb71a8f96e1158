"""Python worker utilities for distributing this library to executors and batching by size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from dimhistory.files import Folder
from dimhistory.runtime import create_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_LIBRARY_ZIP_NAME = f"{_PACKAGE_DIR.name}-library.zip"
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    This is a no-op if the package was loaded from an archive passed to ``--py-files``.
    """
    sc = spark.sparkContext
    with _distribution_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_LIBRARY_ZIP_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, create_scratch_dir(spark, "library"))
        folder.write_bytes(_LIBRARY_ZIP_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{_LIBRARY_ZIP_NAME}")


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into consecutive batches, each exceeding ``limit`` by at most its last item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
