"""Shuffle-free BPE encoding and decoding of DataFrames. See ``merge_table`` for the algorithm."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import column
from dimhistory.llm.documents import select_ids_and_texts
from dimhistory.llm.texts import map_blocks
from dimhistory.llm.vocabulary import Vocabulary


class BpeTokenizer:
    """A byte-level BPE tokenizer that loads a ``tokenizer.json`` file and broadcasts it once.

    Every method returns one row per input row, so null and duplicate ids are preserved and empty
    input gives an empty result. Null texts and null arrays are treated as empty. Texts are never
    truncated. Other columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Path,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.from_file(path))
        self._id_column = id_column
        self._text_column = text_column

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the documents, returning ``doc_id`` and ``token_ids``."""
        return self._apply(self._texts(docs), _encode, "token_ids array<int>")

    def decode(self, encoded: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Decode token ids, returning ``doc_id`` and ``text``.

        Unknown ids are skipped, and malformed UTF-8 is replaced with U+FFFD.
        """
        ids = F.coalesce(column(ids_column), F.array())
        df = encoded.select(column(self._id_column).alias("doc_id"), ids)
        return self._apply(df, _decode, "text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning ``doc_id``, ``token_ids`` and decoded ``text``."""
        return self._apply(
            self._texts(docs), _round_trip, "token_ids array<int>, text string"
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``n_tokens``. The token ids stay in the Python worker."""
        return self._apply(self._texts(docs), _count, "n_tokens long")

    def _texts(self, docs: DataFrame) -> DataFrame:
        return select_ids_and_texts(docs, self._id_column, self._text_column)

    def _apply(
        self,
        df: DataFrame,
        func: Callable[[Vocabulary, pa.Array], Sequence],
        schema: str,
    ) -> DataFrame:
        vocabulary = self._vocabulary
        return map_blocks(df, lambda values: func(vocabulary.value, values), schema)


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    return [vocabulary.encode(texts)]


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> list[pa.Array]:
    return [vocabulary.decode(ids)]


def _round_trip(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    ids = vocabulary.encode(texts)
    return [ids, vocabulary.decode(ids)]


def _count(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    return [vocabulary.encode(texts).value_lengths()]
