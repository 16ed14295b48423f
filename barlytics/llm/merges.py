"""Vectorised byte-pair encoding (BPE) of many pieces, using greedy matching and verification.

A token sequence is the BPE encoding if and only if no merge would have crossed the boundary
between adjacent tokens (Berglund and van der Merwe, 2023). A cheap candidate tokenization can
therefore be verified pair by pair, and only pieces with an invalid pair need the full algorithm.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from barlytics.llm.words import sizes_to_offsets, mark_run_starts

# Vectorised merging is quadratic in the piece length, so longer pieces use a heap instead.
_LONGEST_IN_STEP = 256


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << 32) | right


class MergeTable:
    """BPE merge rules in rank order, given as rows of ``(left, right, merged)`` token ids.

    Ids that no merge produces are the base symbols that make up the input pieces.
    """

    def __init__(self, merges: np.ndarray, vocabulary_size: int):
        left, right, self._merged = merges.T
        self._never = len(merges)
        ranks = np.arange(len(merges))
        self._pairs = pd.Index(_encode_pair_keys(left, right))
        self._born = np.full(vocabulary_size, -1)
        self._born[self._merged] = ranks
        in_order = np.maximum(self._born[left], self._born[right]) < ranks
        if not (in_order & (self._born[self._merged] == ranks)).all():
            raise ValueError(
                "each token must be made by one merge, of tokens made before it"
            )
        self._left, self._right = np.zeros((2, vocabulary_size), np.int64)
        self._left[self._merged], self._right[self._merged] = left, right
        self._plant_trie(merges[self.stay_apart(left, right, until=ranks)])

    def _plant_trie(self, merges: np.ndarray) -> None:
        """Build a trie of the tokens that BPE can produce. A base symbol's id is its node id."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        token_to_node = {symbol: symbol for symbol in token_symbols}
        edges: dict[int, int] = {}
        for left, right, merged in merges.tolist():
            if left in token_symbols and right in token_symbols:
                node = token_to_node[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault(
                        node << 32 | symbol, len(self._born) + len(edges)
                    )
                token_symbols[merged], token_to_node[merged] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_at = np.full(len(self._born) + len(edges), -1)
        self._token_at[list(token_to_node.values())] = list(token_to_node)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_encode_pair_keys(left, right))
        return np.where(ranks < 0, self._never, ranks)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty pieces delimited by ``offsets`` into tokens and token offsets."""
        num_pieces = len(offsets) - 1
        piece_ids = np.repeat(np.arange(num_pieces), np.diff(offsets))
        greedy_tokens, greedy_piece_ids = self.longest_matches(
            symbols, piece_ids, offsets
        )
        pair_starts = np.flatnonzero(greedy_piece_ids[1:] == greedy_piece_ids[:-1])
        failed = np.zeros(num_pieces, bool)
        failed[
            greedy_piece_ids[
                pair_starts[
                    ~self.stay_apart(
                        greedy_tokens[pair_starts], greedy_tokens[pair_starts + 1]
                    )
                ]
            ]
        ] = True
        exact_tokens, exact_piece_ids = self.merge(
            symbols[failed[piece_ids]], piece_ids[failed[piece_ids]]
        )
        verified = ~failed[greedy_piece_ids]
        tokens = np.concatenate([greedy_tokens[verified], exact_tokens])
        piece_ids = np.concatenate([greedy_piece_ids[verified], exact_piece_ids])
        sizes = np.bincount(piece_ids, minlength=num_pieces)
        return tokens[np.argsort(piece_ids, kind="stable")], sizes_to_offsets(sizes)

    def longest_matches(
        self, symbols: np.ndarray, piece_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each piece by greedy longest match. Return the tokens and their piece ids."""
        piece_end = offsets[1:][piece_ids]
        start = np.arange(len(symbols))
        longest, longest_end = symbols.copy(), start + 1
        node, end = symbols, start + 1
        while len(start):
            edge = self._edges.get_indexer(
                _encode_pair_keys(node, symbols.take(end, mode="clip"))
            )
            active = np.flatnonzero((edge >= 0) & (end < piece_end[start]))
            start = start[active]
            end = end[active] + 1
            node = edge[active] + len(self._born)
            token = self._token_at[node]
            matched = np.flatnonzero(token >= 0)
            longest[start[matched]], longest_end[start[matched]] = (
                token[matched],
                end[matched],
            )

        is_token_start = np.zeros(len(symbols), bool)
        start = offsets[:-1]
        while len(start):
            is_token_start[start] = True
            start = longest_end[start][longest_end[start] < piece_end[start]]
        return longest[is_token_start], piece_ids[is_token_start]

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge ranked before ``until`` crosses.

        The tokens' merges are undone in reverse order. At each step, the two tokens at the boundary
        must not merge earlier than the merge just undone. Ties in rank go to the leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        until = np.full(len(left), self._never) if until is None else until
        while len(pair_indices):
            crosses_boundary = self._rank(left, right) < until
            is_compatible[pair_indices[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            until = np.where(undo_left, left_rank, right_rank + 1)[pending]
            left = np.where(undo_left, self._right[left], left)[pending]
            right = np.where(undo_left, right, self._left[right])[pending]
            pair_indices = pair_indices[pending]
        return is_compatible

    def merge(
        self, symbols: np.ndarray, piece_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE, lowest rank first and left to right. Piece order is not preserved."""
        sizes = np.bincount(piece_ids)
        is_short = sizes[piece_ids] <= _LONGEST_IN_STEP
        results = [self._merge_in_step(symbols[is_short], piece_ids[is_short])]
        offsets = sizes_to_offsets(sizes)
        long_pieces = np.flatnonzero(sizes > _LONGEST_IN_STEP)
        ranks = (
            dict(zip(self._pairs.tolist(), range(self._never)))
            if len(long_pieces)
            else {}
        )
        for piece_id in long_pieces:
            tokens = self._merge_by_heap(
                symbols[offsets[piece_id] : offsets[piece_id + 1]].tolist(), ranks
            )
            results.append((tokens, np.full(len(tokens), piece_id)))
        tokens, piece_ids = map(np.concatenate, zip(*results))
        return tokens, piece_ids

    def _merge_by_heap(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge one piece using a heap and a linked list. -1 marks both ends and removed tokens."""
        tokens = [-1, *symbols, -1]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int | None:
            return ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            (rank, i) for i in range(len(symbols)) if (rank := get_rank(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token >= 0]

    def _merge_in_step(
        self, tokens: np.ndarray, piece_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Repeatedly merge every occurrence of each piece's lowest-ranked pair, as one batch."""
        done_tokens = [tokens[:0]]
        done_piece_ids = [piece_ids[:0]]
        rank = np.empty(len(tokens), np.int64)
        stale = np.arange(len(tokens))
        while len(tokens):
            piece_starts = np.flatnonzero(mark_run_starts(piece_ids))
            rank[stale] = self._rank(tokens[stale], tokens.take(stale + 1, mode="clip"))
            rank[piece_starts - 1] = self._never
            min_rank = np.repeat(
                np.minimum.reduceat(rank, piece_starts),
                np.diff(piece_starts, append=len(tokens)),
            )
            is_active = min_rank < self._never
            done_tokens.append(tokens[~is_active])
            done_piece_ids.append(piece_ids[~is_active])

            merge_pos = np.flatnonzero(is_active & (rank == min_rank))
            # In a run such as "aaaa" the pairs overlap, and only every other one merges.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_pos, prepend=-2) > 1, merge_pos, 0)
            )
            merge_pos = merge_pos[(merge_pos - run_start) % 2 == 0]
            tokens[merge_pos] = self._merged[rank[merge_pos]]
            is_active[merge_pos + 1] = False
            active_pos = np.flatnonzero(is_active)
            tokens = tokens[active_pos]
            piece_ids = piece_ids[active_pos]
            rank = rank[active_pos]
            merge_pos = np.searchsorted(active_pos, merge_pos)
            stale = np.concatenate([merge_pos, merge_pos - 1])
        return np.concatenate(done_tokens), np.concatenate(done_piece_ids)
