"""Utilities for passing full texts to Python workers in Arrow blocks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimhistory.llm.workers import batch_by_size, distribute_library

_BLOCK_SIZE = 1 << 21
_RUN_SIZE = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def map_blocks(
    df: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to the last column (texts or lists) and replace it with the output columns.

    ``func`` receives about two million bytes or elements at a time. Values are never split, so its
    memory is bounded by the block size and the longest value. It must return one array or list per
    column of ``schema``.
    """
    distribute_library(df.sparkSession)
    output_schema = StructType([*df.schema[:-1], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(batch.columns[-1]):
                *extra_columns, values = batch[block_slice].columns
                yield pa.record_batch(
                    [*extra_columns, *func(values)], schema=arrow_schema
                )

    return df.mapInArrow(process_batches, output_schema)


def iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices that split an array of texts or lists into blocks of bounded size."""
    return batch_by_size(np.diff(get_offsets(values)), _BLOCK_SIZE)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return each text's or list's start offset in its Arrow buffer, plus the final end offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the offsets of their boundaries."""
    offsets = get_offsets(texts)
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``get_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Lowercase A-Z, split on ASCII whitespace and yield the words in batches of bounded size."""
    start = 0
    while separator := _WHITE_SPACE.search(text, start + _RUN_SIZE):
        yield text[start : separator.start()].lower().split()
        start = separator.end()
    yield text[start:].lower().split()
