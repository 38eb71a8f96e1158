"""A byte-level BPE vocabulary, read from a ``tokenizer.json`` file and applied to Arrow arrays."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimhistory.llm.merge_table import NO_TOKEN, MergeTable
from dimhistory.llm.texts import (
    iter_block_slices,
    get_bytes_and_offsets,
    get_offsets,
    split_bytes,
)
from dimhistory.llm.word_split import find_word_offsets

# Tokenizer files map printable Latin-1 bytes to themselves, and the rest in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)

# A space after a visible character always starts a word, so long texts can safely be split there.
_SAFE_SPLIT_PATTERN = re.compile(rb"[!-~](?= )")
_CHUNK_SIZE = 1 << 20


class Vocabulary:
    """Encodes and decodes blocks of texts. Its size depends on the tokenizer file, not the corpus.

    Added tokens found in a text are encoded with their own ids. No tokens are inserted, and there
    is no truncation or padding. Unsupported settings that affect the output raise ``ValueError``.
    """

    def __init__(self, config: dict):
        _check_supported(config)
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        tokens = [b""] * (max(*vocab.values(), *added_tokens.values()) + 1)
        for token_text, token_id in [*vocab.items(), *added_tokens.items()]:
            tokens[token_id] = _token_to_bytes(token_text)

        byte_to_char = {
            byte: chr(code_point) for code_point, byte in _CODE_POINT_TO_BYTE.items()
        }
        byte_tokens = [
            vocab.get(byte_to_char.get(byte, chr(byte))) for byte in range(0x100)
        ]
        if None in byte_tokens:
            raise ValueError("the vocabulary lacks a token for some bytes")
        raw_merges = config["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        self.merges = MergeTable(tokens, byte_tokens, merges)
        self._tokens = pa.array([*tokens, b""], pa.large_binary())
        self._added = {
            content.encode(): token_id for content, token_id in added_tokens.items()
        }
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_pattern = (
            re.compile("|".join(longest_first)) if added_tokens else None
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer file on the driver. Executors do not need access to it."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Long texts are processed in chunks to bound memory use."""
        content, text_offsets = get_bytes_and_offsets(texts)
        offsets = np.sort(np.append(text_offsets, self._cuts(content)))
        chunks = split_bytes(content, offsets)
        encoded = pa.concat_arrays(
            [
                self._encode_block(chunks[block_slice])
                for block_slice in iter_block_slices(chunks)
            ]
        )
        return _concat_list_groups(encoded, np.searchsorted(offsets, text_offsets))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list to text, skipping unknown and null ids and replacing malformed UTF-8."""
        empty_token_id = len(self._tokens) - 1
        flat_ids = token_ids.flatten().fill_null(empty_token_id).to_numpy()
        valid_ids = np.where(
            (flat_ids < 0) | (flat_ids > empty_token_id), empty_token_id, flat_ids
        )
        content, offsets = get_bytes_and_offsets(self._tokens.take(valid_ids))
        list_offsets = get_offsets(token_ids)
        texts = split_bytes(content, offsets[list_offsets - list_offsets[0]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _cuts(self, content: np.ndarray) -> list[int]:
        split_offsets = [0]
        if not any(b" " in token for token in self._added):
            while match := _SAFE_SPLIT_PATTERN.search(
                content.data, split_offsets[-1] + _CHUNK_SIZE
            ):
                split_offsets.append(match.end())
        return split_offsets

    def _encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into words, and encode each distinct word once."""
        content, text_offsets = get_bytes_and_offsets(texts)
        offsets = find_word_offsets(content, text_offsets, self._added_pattern)
        words = split_bytes(content, offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return _concat_list_groups(encoded, np.searchsorted(offsets, text_offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        content, offsets = get_bytes_and_offsets(words)
        token_ids = self.merges.encode(content, offsets)
        for word_index in np.flatnonzero(
            pc.is_in(words, pa.array(self._added.keys(), words.type))
        ):
            token_ids[offsets[word_index] : offsets[word_index + 1]] = NO_TOKEN
            token_ids[offsets[word_index]] = self._added[words[word_index].as_py()]
        is_token_start = token_ids != NO_TOKEN
        token_offsets = np.append(0, np.cumsum(is_token_start))[offsets]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), token_ids[is_token_start].astype(np.int32)
        )


def _concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _token_to_bytes(token_text: str) -> bytes:
    try:
        return token_text.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    except UnicodeEncodeError:
        return token_text.encode()


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        raise ValueError("only byte-level BPE vocabularies are supported")
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    options = [
        (config, ["normalizer"]),
        (pre_tokenizer, ["add_prefix_space"]),
        (model, model_options),
    ]
    for token in config.get("added_tokens", []):
        options.append((token, ["single_word", "lstrip", "rstrip"]))
    unsupported = {
        name for section, names in options for name in names if section.get(name)
    }
    if not pre_tokenizer.get("use_regex", True):
        unsupported.add("use_regex")
    if unsupported:
        raise ValueError(
            f"these tokenizer settings are not supported: {sorted(unsupported)}"
        )
