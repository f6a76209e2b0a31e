"""Token lattice for a batch of texts, with a forward Viterbi pass and a backward A* search for n-best decoding."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

# Terminates each word in a lattice. This byte never occurs in UTF-8, so no piece can span it.
SEPARATOR = b"\xff"
# Sentinel score for unreachable nodes, with enough headroom to avoid int64 overflow when scores are added.
UNREACHABLE_SCORE = -(1 << 60)

_DEAD, _ROOT = 0, 1
_MIN_WORDS_PER_STEP = 16


class PieceTrie(NamedTuple):
    """Reverse trie of vocabulary pieces, traversed from the end of a piece one nibble at a time.

    ``scores`` (integers) and ``sizes`` are indexed by piece id, and ``piece_at`` by trie state. ``joined`` records,
    for each byte pair, whether the two bytes are adjacent in any piece.
    """

    scores: np.ndarray
    sizes: np.ndarray
    joined: np.ndarray
    arcs: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, piece_ids: Mapping[bytes, int], scores: np.ndarray) -> PieceTrie:
        """Build a trie from a mapping of piece bytes to piece ids."""
        sizes = np.zeros(len(scores), np.int64)
        adjacency = np.zeros((256, 256), bool)
        arcs = {}
        terminals = {}
        for piece_bytes, piece_id in piece_ids.items():
            sizes[piece_id] = len(piece_bytes)
            adjacency[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
            state = _ROOT
            for byte in reversed(piece_bytes):
                for nibble in divmod(byte, 16):
                    state = arcs.setdefault(16 * state + nibble, len(arcs) + 2)
            terminals[state] = piece_id
        arc_table = np.full(16 * (len(arcs) + 2), _DEAD, np.int32)
        piece_at = np.full(len(arcs) + 2, -1, np.int32)
        arc_table[list(arcs)], piece_at[list(terminals)] = list(arcs.values()), list(
            terminals.values()
        )
        return cls(scores, sizes, adjacency, arc_table, piece_at)

    def step(self, states: np.ndarray, previous_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte and return the new states."""
        return self.arcs[
            16 * self.arcs[16 * states + (previous_bytes >> 4)] + (previous_bytes & 15)
        ]

    def ending_at(self, data: bytes, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, piece_id, score)`` for each piece that ends at ``end``, shortest first."""
        state, get_arc = _ROOT, self.arcs.item
        for start in range(end - 1, -1, -1):
            state = get_arc(
                16 * get_arc(16 * state + (data[start] >> 4)) + (data[start] & 15)
            )
            if state == _DEAD:
                return
            if (piece_id := self.piece_at.item(state)) >= 0:
                yield start, piece_id, self.scores.item(piece_id)


class Lattice:
    """Segmentation lattice for a batch of non-empty words. Nodes are byte boundaries and edges are matching pieces.

    For each word, ``scores`` holds the best score, ``regrets`` the margin over the second-best segmentation, and
    ``counts`` the number of pieces in the best segmentation. ``ids`` concatenates those piece ids in word order.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        self._pieces = trie
        self._data = SEPARATOR.join(words) + SEPARATOR
        self._bytes = np.frombuffer(self._data, np.uint8)
        self._ends = np.flatnonzero(self._bytes == SEPARATOR[0])
        self._starts = np.r_[0, self._ends[:-1] + 1]
        # Per node: best score from the word start, last piece on that path, and best score with a different last piece.
        self._forward = np.zeros(len(self._data), np.int64)
        self._last_piece = np.zeros(len(self._data), np.int32)
        self._runner_up = np.zeros(len(self._data), np.int64)
        self._viterbi()

        path = self._best_nodes()
        word_offsets = np.searchsorted(path, self._starts)
        self.ids = self._last_piece[path]
        self.counts = np.diff(word_offsets, append=len(path))
        self.scores = self._forward[self._ends]
        self.regrets = np.minimum.reduceat(
            self._forward[path] - self._runner_up[path], word_offsets
        )

    def n_best(
        self, word_idxs: Sequence[int], n: int
    ) -> list[tuple[int, list[list[int]]]]:
        """Return the ``n`` best segmentations of a word sequence as (score loss, piece ids per word), best first.

        A* extends partial paths backwards from the last node. The forward score is an exact heuristic, so paths
        complete in score order and the agenda can be pruned to the number of results still needed.
        """
        starts = self._starts[word_idxs].tolist()
        ends = self._ends[word_idxs].tolist()
        forward = self._forward.item
        # Each entry is (loss of its best completion, word position, node, linked list of pieces).
        agenda = [(0, len(word_idxs) - 1, ends[-1], None)]
        results = []
        while agenda:
            loss, word_pos, node, backtrace = agenda.pop(0)
            if node == starts[word_pos] and word_pos == 0:
                results.append((loss, _backtrace_to_pieces(backtrace, len(word_idxs))))
                continue
            if node == starts[word_pos]:
                word_pos, node = word_pos - 1, ends[word_pos - 1]
            successors = [
                (
                    loss + forward(node) - forward(start) - score,
                    word_pos,
                    start,
                    (word_pos, piece_id, backtrace),
                )
                for start, piece_id, score in self._pieces.ending_at(self._data, node)
            ]
            agenda = sorted(successors + agenda, key=lambda entry: entry[0])[
                : n - len(results)
            ]
        return results

    def _viterbi(self) -> None:
        """Run the forward pass, vectorised across words. Finish the few longest in a cheaper scalar loop."""
        nodes, ends = self._starts + 1, self._ends
        while len(nodes) >= _MIN_WORDS_PER_STEP:
            self._score_nodes(nodes)
            nodes, ends = nodes[nodes < ends] + 1, ends[nodes < ends]
        for first, last in zip(nodes.tolist(), ends.tolist()):
            for node in range(first, last + 1):
                self._score_node(node)

    def _score_nodes(self, nodes: np.ndarray) -> None:
        best = np.full(len(nodes), UNREACHABLE_SCORE)
        second_best = np.full(len(nodes), UNREACHABLE_SCORE)
        last_piece = np.zeros(len(nodes), np.int32)
        active_idx = np.arange(len(nodes))
        states = np.full(len(nodes), _ROOT, np.int32)
        for size in count(1):
            states = self._pieces.step(states, self._bytes[nodes[active_idx] - size])
            valid_idx = np.flatnonzero(states != _DEAD)
            if not len(valid_idx):
                break
            active_idx = active_idx[valid_idx]
            states = states[valid_idx]
            piece_ids = self._pieces.piece_at[states]
            match_idx = np.flatnonzero(piece_ids >= 0)
            node_idx = active_idx[match_idx]
            piece_ids = piece_ids[match_idx]
            scores = (
                self._forward[nodes[node_idx] - size] + self._pieces.scores[piece_ids]
            )
            prev_best = best[node_idx]
            second_best[node_idx] = np.maximum(
                second_best[node_idx], np.minimum(scores, prev_best)
            )
            last_piece[node_idx] = np.where(
                scores > prev_best, piece_ids, last_piece[node_idx]
            )
            best[node_idx] = np.maximum(scores, prev_best)
        self._forward[nodes], self._runner_up[nodes], self._last_piece[nodes] = (
            best,
            second_best,
            last_piece,
        )

    def _score_node(self, node: int) -> None:
        best = UNREACHABLE_SCORE
        second_best = UNREACHABLE_SCORE
        last_piece = 0
        for start, piece_id, piece_score in self._pieces.ending_at(self._data, node):
            score = self._forward.item(start) + piece_score
            second_best = max(second_best, min(score, best))
            if score > best:
                best, last_piece = score, piece_id
        self._forward[node], self._runner_up[node], self._last_piece[node] = (
            best,
            second_best,
            last_piece,
        )

    def _best_nodes(self) -> np.ndarray:
        """Backtrack the best segmentations and return the end node of each piece, in order."""
        on_path = np.zeros(len(self._data), bool)
        nodes = self._ends
        starts = self._starts
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._pieces.sizes[self._last_piece[nodes]]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        return np.flatnonzero(on_path)


def _backtrace_to_pieces(backtrace: tuple | None, n_words: int) -> list[list[int]]:
    pieces_by_word: list[list[int]] = [[] for _ in range(n_words)]
    while backtrace:
        word_pos, piece_id, backtrace = backtrace
        pieces_by_word[word_pos].append(piece_id)
    return pieces_by_word
