"""The lattice of all segmentations of a text into vocabulary pieces, with Viterbi and n-best path search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from roadgrade.llm.batches import sizes_to_offsets, to_code_points

NO_PIECE = -1
CODE_POINT_BITS = 21

# Bounds search memory: the limit on surplus partial paths, and on positions whose incoming edges are cached.
SEARCH_ROOM = 1024


class PieceTrie:
    """A trie of vocabulary pieces and their scores, laid out for vectorized matching over a batch of texts."""

    def __init__(
        self, pieces: Mapping[str, int], scores: np.ndarray, unknown_id: int
    ) -> None:
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self.steps = pd.Index(
            [
                nodes[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self.piece_at = np.array([pieces.get(prefix, NO_PIECE) for prefix in prefixes])
        self.scores = np.append(scores, -np.inf)
        self.unknown = unknown_id
        self.longest = max(map(len, pieces))
        self._pairs = np.unique(
            [
                ord(a) << CODE_POINT_BITS | ord(b)
                for piece in pieces
                for a, b in pairwise(piece)
            ]
        )
        self._singles = np.array([ord(piece) for piece in pieces if len(piece) == 1])

    def seams(self, code_points: np.ndarray, joins_unknown: bool) -> np.ndarray:
        """Return the indices after which every path splits, because no piece contains that character and the next."""
        is_joined = np.isin(
            code_points[:-1].astype(np.int64) << CODE_POINT_BITS | code_points[1:],
            self._pairs,
        )
        if joins_unknown:
            is_unknown = ~np.isin(code_points, self._singles)
            is_joined |= is_unknown[:-1] & is_unknown[1:]
        return np.flatnonzero(~is_joined)


class Lattice:
    """The concatenated lattices of several fragments, with their forward Viterbi scores.

    `pieces[i, d]` is the piece of `d + 1` characters that ends at character `i`; a character with no piece of its own
    maps to the unknown piece. Scores reset at every boundary that no piece spans, so the segments between those
    boundaries are solved together in one vectorized pass.
    """

    def __init__(self, trie: PieceTrie, fragments: pa.Array) -> None:
        self.points = to_code_points(fragments)
        self.edges = sizes_to_offsets(pc.utf8_length(fragments).to_numpy())
        self._scores = trie.scores
        self.pieces, self._stretches = self._find_pieces(trie)
        self._before, self._best_length, self._lead = self._forward()

    def best_path(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each Viterbi path piece's last character index, id, and score margin over the runner-up there."""
        is_last = np.zeros(len(self.points), bool)
        starts = self._stretches[:-1]
        ends = self._stretches[1:]
        while len(ends):
            is_last[ends - 1] = True
            ends = ends - self._best_length[ends - 1]
            starts, ends = starts[ends > starts], ends[ends > starts]
        last_indices = np.flatnonzero(is_last)
        return (
            last_indices,
            self.pieces[last_indices, self._best_length[last_indices] - 1],
            self._lead[last_indices],
        )

    def paths(
        self, start: int, end: int, n_best: int
    ) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Yield the `n_best` paths from `start` to `end`, each as its loss and its (last character index, piece) pairs.

        Runs A* backwards from the end. The forward score of a position is an exact heuristic, so a partial path's
        priority is the score of its best completion, stored as a loss relative to the best path. Ties go to the path
        nearest the start, so only the requested paths are expanded, and partial paths outside the top `n_best` are
        never reached and can be pruned.
        """
        incoming_edges = lru_cache(SEARCH_ROOM)(self._arrivals)
        tiebreak = count(1)
        frontier = [(0.0, end, 0, None)]
        while frontier and n_best:
            if len(frontier) > n_best + SEARCH_ROOM:
                frontier = heapq.nsmallest(n_best, frontier)
            loss, position, _, suffix = heapq.heappop(frontier)
            if position == start:
                path = []
                while suffix:
                    step, suffix = suffix
                    path.append(step)
                yield loss, path
                n_best -= 1
                continue
            for edge_loss, origin, step in incoming_edges(position):
                heapq.heappush(
                    frontier, (loss + edge_loss, origin, next(tiebreak), (step, suffix))
                )

    def _arrivals(self, position: int) -> list[tuple[float, int, tuple[int, int]]]:
        last_index = position - 1
        candidates = [
            (
                self._before.item(last_index - lookback) + self._scores.item(piece),
                last_index - lookback,
                piece,
            )
            for lookback, piece in enumerate(self.pieces[last_index].tolist())
            if piece != NO_PIECE
        ]
        best_score = max(candidates)[0]
        return [
            (best_score - score, origin, (last_index, piece))
            for score, origin, piece in candidates
        ]

    def _find_pieces(self, trie: PieceTrie) -> tuple[np.ndarray, np.ndarray]:
        n_chars = len(self.points)
        pieces = np.full((n_chars, trie.longest), NO_PIECE, np.int32)
        pieces[:, 0] = trie.unknown
        starts = np.arange(n_chars)
        nodes = np.full(n_chars, -1)
        match_ends = starts + 1
        remaining_chars = np.repeat(self.edges[1:], np.diff(self.edges)) - starts
        for depth in range(trie.longest):
            nodes = trie.steps.get_indexer(
                nodes << CODE_POINT_BITS | self.points[starts + depth]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            piece_ids = trie.piece_at[nodes]
            match_starts = starts[piece_ids != NO_PIECE]
            pieces[match_starts + depth, depth], match_ends[match_starts] = (
                piece_ids[piece_ids != NO_PIECE],
                match_starts + depth + 1,
            )
            has_next = remaining_chars[starts] > depth + 1
            starts, nodes = starts[has_next], nodes[has_next]
        segment_ends = (
            np.flatnonzero(
                np.maximum.accumulate(match_ends) == np.arange(1, n_chars + 1)
            )
            + 1
        )
        return pieces, np.concatenate([[0], segment_ends])

    def _forward(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each character's best prefix score, and the length and score margin of the best piece ending there."""
        prefix_scores = np.zeros(len(self.points))
        margins = np.zeros(len(self.points))
        best_length = np.zeros(len(self.points), np.int64)
        positions = self._stretches[:-1]
        ends = self._stretches[1:]
        width = 1
        while len(positions):
            # Candidates are ordered longest first, so the longest piece wins ties.
            lookbacks = np.arange(width - 1, -1, -1)
            rows = np.arange(len(positions))
            totals = (
                prefix_scores[positions[:, None] - lookbacks]
                + self._scores[self.pieces[positions, width - 1 :: -1]]
            )
            best_indices = totals.argmax(axis=1)
            best_scores = totals[rows, best_indices]
            totals[rows, best_indices] = -np.inf
            best_length[positions], margins[positions] = (
                width - best_indices,
                best_scores - totals.max(axis=1),
            )
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            width = min(width + 1, self.pieces.shape[1])
            prefix_scores[positions] = best_scores[has_next]
        return prefix_scores, best_length, margins
