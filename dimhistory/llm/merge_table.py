"""Vectorized byte pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every token and every adjacent pair
encodes to itself (Berglund and van der Merwe, 2023). Greedy longest matching proposes tokens, all
pairs are verified in one batch, and only words with an invalid pair fall back to iterative merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from dimhistory.llm.workers import concat_ranges

NO_TOKEN = -1

_NO_MERGE_RANK = 2**31 - 1
# Vectorized loops run once per byte of the longest word. Words over this length are tokenized in
# chunks, which is safe because the result is verified, and fall back to heap-based merging.
_SHORT_WORD_LENGTH = 96


class MergeTable:
    """A vocabulary's BPE merge rules, indexed for vectorized lookups.

    Args:
        tokens: Token bytes, indexed by token id.
        byte_tokens: The token id for each of the 256 byte values.
        merges: The (left, right, merged) token ids of each merge, in rank order.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        byte_tokens: Sequence[int],
        merges: Sequence[tuple[int, int, int]],
    ):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._byte_tokens = np.array(byte_tokens, np.int64)
        self._lengths = np.array([len(token) for token in tokens], np.int64)

        merged_ids, first_ranks = np.unique(self._merged, return_index=True)
        self._made_at, self._left, self._right = np.full((3, len(tokens)), -1)
        self._made_at[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            first_ranks,
            left[first_ranks],
            right[first_ranks],
        )
        self._build_trie(
            (token, tokens[token])
            for token in self._self_encoding(np.sort(first_ranks))
        )

    def encode(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token id starting at each byte of the concatenated words, or ``NO_TOKEN``."""
        token_at = self.propose(content, offsets)
        invalid_words = self.failing_words(token_at, offsets)
        starts = offsets[invalid_words]
        stops = offsets[invalid_words + 1]
        is_short = stops - starts <= _SHORT_WORD_LENGTH
        self._merge_together(content, starts[is_short], stops[is_short], token_at)
        for start, stop in zip(starts[~is_short], stops[~is_short], strict=True):
            token_at[start:stop] = self._merge_one(content[start:stop])
        return token_at

    def propose(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match, returning the same format as ``encode``."""
        chunk_counts = -(-np.diff(offsets) // _SHORT_WORD_LENGTH)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        positions = (
            np.repeat(offsets[:-1], chunk_counts) + chunk_indices * _SHORT_WORD_LENGTH
        )
        stops = np.minimum(
            positions + _SHORT_WORD_LENGTH, np.repeat(offsets[1:], chunk_counts)
        )
        token_at = np.full(len(content), NO_TOKEN)
        while len(positions):
            token_at[positions] = matched_tokens = self._longest_match(
                content, positions, stops
            )
            positions = positions + self._lengths[matched_tokens]
            unfinished = positions < stops
            positions = positions[unfinished]
            stops = stops[unfinished]
        return token_at

    def failing_words(self, token_at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        positions = np.flatnonzero(token_at != NO_TOKEN)
        tokens = token_at[positions]
        word_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[
            positions
        ]
        pair_indices = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        return np.unique(
            word_indices[
                pair_indices[
                    ~self.compatible(tokens[pair_indices], tokens[pair_indices + 1])
                ]
            ]
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of pairs whose boundary no merge ranked below ``rank_limit`` would cross.

        Merges on either side of the boundary are undone in reverse rank order. At each step, the
        newly adjacent tokens must not have a merge that takes priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[rows[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            # Equal ranks merge left to right, so a boundary merge only wins ties against the right.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            rows = rows[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _self_encoding(self, ranks: np.ndarray) -> set[int]:
        """Return all byte tokens plus the tokens created at ``ranks`` that encode to themselves."""
        tokens = self._merged[ranks]
        valid_tokens = set(self._byte_tokens.tolist())
        for token in tokens[
            self.compatible(self._left[tokens], self._right[tokens], ranks)
        ]:
            if self._left[token] in valid_tokens and self._right[token] in valid_tokens:
                valid_tokens.add(int(token))
        return valid_tokens

    def _build_trie(self, tokens: Iterable[tuple[int, bytes]]) -> None:
        """Build the token trie. Nodes 0-255 represent first bytes; edge n leads to node 256 + n."""
        edges: dict[int, int] = {}
        token_by_node = {}
        for token, (node, *suffix) in tokens:
            for byte in suffix:
                node = edges.setdefault(node << 8 | byte, 256 + len(edges))
            token_by_node[node] = token
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._node_tokens = np.full(256 + len(edges), NO_TOKEN)
        self._node_tokens[list(token_by_node)] = list(token_by_node.values())

    def _longest_match(
        self, content: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        nodes = content[starts].astype(np.int64)
        matched_tokens = self._node_tokens[nodes]
        rows = np.arange(len(starts))
        max_lengths = stops - starts
        depth = 1
        while len(rows):
            in_bounds = max_lengths[rows] > depth
            rows = rows[in_bounds]
            edges = self._edges.get_indexer(
                nodes[in_bounds] << 8 | content[starts[rows] + depth]
            )
            rows = rows[edges >= 0]
            nodes = edges[edges >= 0] + 256
            tokens = self._node_tokens[nodes]
            matched_tokens[rows] = np.where(
                tokens == NO_TOKEN, matched_tokens[rows], tokens
            )
            depth += 1
        return matched_tokens

    def _merge_together(
        self,
        content: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Write exact BPE to ``token_at``, applying each word's lowest-rank merge per iteration."""
        positions = concat_ranges(starts, stops)
        token_at[positions] = tokens = self._byte_tokens[content[positions]]
        token_counts = stops - starts
        ranks = self._rank(tokens, np.roll(tokens, -1))
        while len(token_counts):
            word_ends = np.cumsum(token_counts)
            ranks[word_ends - 1] = _NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), word_ends - token_counts
            )
            has_merge = best_merges >> 32 != _NO_MERGE_RANK
            merge_indices = best_merges[has_merge] & 0xFFFFFFFF
            token_at[positions[merge_indices]] = merged = self._merged[
                ranks[merge_indices]
            ]
            token_at[positions[merge_indices + 1]] = NO_TOKEN
            ranks[merge_indices - 1] = self._rank(
                token_at[positions[merge_indices - 1]], merged
            )
            ranks[merge_indices] = self._rank(
                merged, token_at[positions.take(merge_indices + 2, mode="wrap")]
            )
            is_active = np.repeat(has_merge, token_counts)
            is_active[merge_indices + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            token_counts = token_counts[has_merge] - 1

    @cached_property
    def _merge_by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), enumerate(self._merged.tolist()), strict=True)
        )

    def _merge_one(self, word: np.ndarray) -> np.ndarray:
        """Return the exact BPE encoding of one long word in O(n log n) time, using a heap."""
        size, merges = len(word), self._merge_by_pair
        token_at = np.append(self._byte_tokens[word], NO_TOKEN)
        ranks = self._rank(token_at[:-1], token_at[1:])
        heap = np.sort(
            (ranks << 32 | np.arange(size))[ranks != _NO_MERGE_RANK]
        ).tolist()
        tokens = token_at.data
        prev_pos = np.arange(-1, size).data
        next_pos = np.arange(1, size + 2).data
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            current_rank, merged = merges.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], (_NO_MERGE_RANK, NO_TOKEN)
            )
            if current_rank != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = merged, NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if merge := merges.get(tokens[left] << 32 | tokens[right]):
                    heapq.heappush(heap, merge[0] << 32 | left)
        return token_at[:-1]
