"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match produces candidate tokens for each word. A token sequence is the word's BPE encoding if and
only if every adjacent pair is *compatible*, meaning that encoding just the pair's symbols yields the same two tokens.
All adjacent pairs are checked at once, and only the words that fail fall back to applying the merge rules.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from farehouse.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Words of up to this many symbols are merged in a vectorized loop, one merge per step. Longer words use a heap.
_MAX_SHORT_WORD_LENGTH = 64


class _PairTable:
    """Vectorized lookup table that maps integer pairs to integers."""

    def __init__(self, values: Mapping[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            [left << 32 | right for left, right in values], dtype=np.int64
        )
        self._values = np.array([*values.values(), default], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(left << 32 | right)]


class Merges:
    """BPE merge rules ``(left, right, result)``, in rank order, for a vocabulary of ``size`` token ids.

    Each merged token must come from exactly one rule, ranked after the rules that produce its parts, as in any
    trained vocabulary.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]], size: int):
        left_ids, right_ids, self._results = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(rules))
        self._rank, self._left, self._right = np.full((3, size), -1)
        (
            self._rank[self._results],
            self._left[self._results],
            self._right[self._results],
        ) = (ranks, left_ids, right_ids)
        if (self._rank[self._results] != ranks).any() or (
            np.maximum(*self._rank[[left_ids, right_ids]]) >= ranks
        ).any():
            raise ValueError(
                "every token must result from one merge, after those of its parts"
            )
        self._rank_of_rule = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._rank_of = _PairTable(self._rank_of_rule, _NO_MERGE_RANK)
        self._build_trie(rules, self._compatible(left_ids, right_ids, ranks))

    def encode(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token offsets and ids for ``symbols``, split into words at ``offsets``. Words must be non-empty."""
        word_ids = offsets_to_row_indices(offsets)
        starts, tokens = self._longest_matches(offsets, symbols, word_ids)
        token_word_ids = word_ids[starts]
        pair_starts = np.flatnonzero(token_word_ids[:-1] == token_word_ids[1:])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            token_word_ids[
                pair_starts[
                    ~self._compatible(
                        tokens[pair_starts],
                        tokens[pair_starts + 1],
                        np.full(len(pair_starts), _NO_MERGE_RANK),
                    )
                ]
            ]
        ] = True

        verified = ~failed[token_word_ids]
        failed_short = (failed & (np.diff(offsets) <= _MAX_SHORT_WORD_LENGTH))[word_ids]
        chunks = [
            (token_word_ids[verified], tokens[verified]),
            *self._merge_side_by_side(word_ids[failed_short], symbols[failed_short]),
        ]
        for word_id in np.flatnonzero(
            failed & (np.diff(offsets) > _MAX_SHORT_WORD_LENGTH)
        ):
            merged = self._merge_from_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            chunks.append((np.full(len(merged), word_id), np.array(merged)))
        token_word_ids, tokens = map(np.concatenate, zip(*chunks))
        return (
            counts_to_offsets(np.bincount(token_word_ids)),
            tokens[np.argsort(token_word_ids, kind="stable")],
        )

    def _build_trie(
        self, rules: Sequence[tuple[int, int, int]], reachable_mask: np.ndarray
    ) -> None:
        """Build a trie of the tokens that encode to themselves. First-level nodes use the base symbol ids."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        children = {}
        node_tokens = list(range(len(self._rank)))
        for (left, right, result), is_reachable in zip(rules, reachable_mask):
            if is_reachable and left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[result] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    node = children.setdefault((node, symbol), len(node_tokens))
                    node_tokens += [-1] * (node == len(node_tokens))
                node_tokens[node] = result
        self._child, self._token_at = _PairTable(children, -1), np.array(node_tokens)

    def _longest_matches(
        self, offsets: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ):
        """Return the start positions and ids of the greedy tokens, traversing the trie from all positions at once."""
        tokens = symbols.copy()
        match_ends = np.arange(1, len(symbols) + 1)
        word_ends = offsets[word_ids + 1]
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            active = (nodes >= 0) & (starts + depth < word_ends[starts])
            starts = starts[active]
            nodes = self._child(nodes[active], symbols[starts + depth])
            depth = depth + 1
            matched = (nodes >= 0) & (self._token_at[nodes] >= 0)
            tokens[starts[matched]], match_ends[starts[matched]] = (
                self._token_at[nodes[matched]],
                starts[matched] + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        cursors = offsets[:-1]
        while len(cursors):
            is_token_start[cursors] = True
            cursors = match_ends[cursors][match_ends[cursors] < word_ends[cursors]]
        return np.flatnonzero(is_token_start), tokens[is_token_start]

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no rule ranked below its limit would merge across the token boundary.

        The tokens' merges are undone in reverse order. At each step, a rule for the two parts at the boundary must
        not take priority over the merge that was just undone. Merges of equal rank apply left to right.
        """
        compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._rank_of(left, right) < rank_limits
            compatible[pair_indices[crosses_boundary]] = False
            active = ~crosses_boundary & (
                (self._rank[left] >= 0) | (self._rank[right] >= 0)
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            left_is_later = self._rank[left] > self._rank[right]
            rank_limits = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return compatible

    def _merge_side_by_side(
        self, word_ids: np.ndarray, tokens: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply each word's lowest-rank merge, leftmost first, until none is left. Return (word ids, tokens) chunks."""
        finished = []
        ranks = np.full(len(word_ids), _NO_MERGE_RANK, np.int64)
        changed = np.arange(len(word_ids))
        while len(word_ids):
            changed = changed[(changed >= 0) & (changed < len(word_ids) - 1)]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            ranks[changed] = self._rank_of(tokens[changed], tokens[changed + 1])
            word_starts = np.flatnonzero(run_start_mask(word_ids))
            best_ranks, positions = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(word_ids)), word_starts
                ),
                1 << 32,
            )
            active = np.repeat(
                best_ranks < _NO_MERGE_RANK, np.diff(word_starts, append=len(word_ids))
            )
            finished.append((word_ids[~active], tokens[~active]))

            positions = positions[best_ranks < _NO_MERGE_RANK]
            tokens[positions] = self._results[ranks[positions]]
            ranks[positions], active[positions + 1] = _NO_MERGE_RANK, False
            positions = np.cumsum(active)[positions] - 1
            word_ids = word_ids[active]
            tokens = tokens[active]
            ranks = ranks[active]
            changed = np.append(positions - 1, positions)
        return finished

    def _merge_from_heap(self, tokens: list[int | None]) -> list[int]:
        """Apply the merges to one word in O(n log n) using a heap. None marks removed symbols and the word's end."""
        tokens.append(None)
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int:
            return (
                self._rank_of_rule.get(
                    (tokens[pos], tokens[next_pos[pos]]), _NO_MERGE_RANK
                )
                if pos >= 0
                else _NO_MERGE_RANK
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(tokens) - 1))
        while heap[0][0] < _NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._results[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(neighbour), neighbour))
        return [token for token in tokens if token is not None]
