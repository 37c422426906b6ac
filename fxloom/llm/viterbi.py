"""Vectorized Viterbi segmentation of batches of words.

Words of equal length are processed together, one character at a time. The hashes of all substrings ending at the
current character are looked up in the sorted piece keys, and the match with the best path score is stored as a
backpointer.

For a unigram model the best path is the one with the highest total score. BPE scores are merge priorities, so
their sum is meaningless. However, the BPE segmentation is the only one in which every adjacent pair of pieces is
unchanged when re-encoded in isolation (Berglund and van der Merwe, 2023). The same search finds it once all other
transitions between pieces are masked out.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from fxloom.llm.arrays import (
    HASH_BASE,
    Ragged,
    code_points,
    find_sorted_indices,
    hash_powers,
    hash_rows,
)
from fxloom.llm.piece_model import PieceType, PieceModel

# Sentinel id that indexes the extra last row of every per-piece table.
NO_PIECE = -1

_UNKNOWN_PENALTY = 10.0
_TABLE_BITS = 20


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * HASH_BASE) >> (64 - _TABLE_BITS)).view(np.int64)


def _bigram_hash_slots(codes: np.ndarray) -> np.ndarray:
    """Return the hash table slot for each pair of adjacent code points."""
    return (codes[:-1] * 40503 + codes[1:]) & ((1 << _TABLE_BITS) - 1)


class Lattice:
    """A model's pieces, indexed for vectorized substring lookups."""

    def __init__(self, model: PieceModel) -> None:
        piece_types = np.array(
            [piece.kind for piece in model.pieces] + [PieceType.CONTROL]
        )
        normal_ids = np.flatnonzero(piece_types == PieceType.NORMAL)
        if (
            not len(normal_ids)
            or np.count_nonzero(piece_types == PieceType.UNKNOWN) != 1
        ):
            raise ValueError(
                "a model needs ordinary pieces and exactly one piece for unknown characters"
            )
        piece_codes = code_points(
            [model.pieces[piece_id].text for piece_id in normal_ids]
        )
        self.unknown = int(np.argmax(piece_types == PieceType.UNKNOWN))
        self.lengths = np.ones(len(piece_types), np.int64)
        self.lengths[normal_ids] = piece_codes.lengths
        self.longest = int(piece_codes.lengths.max())
        # Special pieces match no text. Their sentinel key never combines with another key to form a piece's key.
        self.keys = np.full(len(piece_types), HASH_BASE >> 1)
        self.keys[normal_ids] = hash_rows(piece_codes)
        order = normal_ids[np.argsort(self.keys[normal_ids])]
        self._sorted_keys = self.keys[order]
        self._sorted_ids = np.append(order, NO_PIECE).astype(np.int32)
        self._may_be_piece = (
            np.bincount(_hash_slots(self._sorted_keys), minlength=1 << _TABLE_BITS) > 0
        )
        bigram_slots = _bigram_hash_slots(piece_codes.values)[
            piece_codes.places()[1:] > 0
        ]
        self._may_be_joined = np.bincount(bigram_slots, minlength=1 << _TABLE_BITS) > 0

        self._scores = np.full(len(piece_types), -np.inf)
        self._seams = _BpeAdjacency(model, self) if model.merges else None
        if self._seams is None:
            self._scores[normal_ids] = [
                model.pieces[piece_id].score for piece_id in normal_ids
            ]
            self._scores[self.unknown] = (
                self._scores[normal_ids].min() - _UNKNOWN_PENALTY
            )
        else:
            self._scores[[*self._seams.reachable, self.unknown]] = 0.0

    def pieces_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's piece id, or ``NO_PIECE``. A bitmap prefilter skips the binary search for most misses."""
        piece_ids = np.full(keys.size, NO_PIECE, np.int32)
        candidates = np.flatnonzero(self._may_be_piece[_hash_slots(keys)])
        piece_ids[candidates] = self._sorted_ids[
            find_sorted_indices(self._sorted_keys, keys.ravel()[candidates])
        ]
        return piece_ids.reshape(keys.shape)

    def word_starts(self, codes: np.ndarray) -> np.ndarray:
        """Flag characters that no piece joins to the previous one. Splitting there preserves the segmentation."""
        is_start = np.ones(len(codes), bool)
        is_start[1:] = ~self._may_be_joined[_bigram_hash_slots(codes)]
        return is_start

    def segment(self, words: Ragged) -> np.ndarray:
        """Return, for each character, the id of the best-path piece that ends there, or ``NO_PIECE``."""
        piece_ids = np.empty(len(words.values), np.int32)
        lengths = words.lengths
        for length in np.unique(lengths):
            indices = np.arange(length)[:, None] + words.offsets[:-1][lengths == length]
            piece_ids[indices] = self._trace_back(
                self._backpointers(words.values[indices] + np.uint64(1))
            )
        return piece_ids

    def _backpointers(self, characters: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path to each position (row) of each equal-length word (column)."""
        length, n_words = characters.shape
        columns = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), NO_PIECE, np.int32)
        keys = np.zeros_like(characters)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self.longest), end)
            keys[starts] = keys[starts] * HASH_BASE + characters[end - 1]
            piece_ids = self.pieces_of(keys[starts])
            piece_ids[-1][piece_ids[-1] == NO_PIECE] = self.unknown
            if self._seams is not None:
                self._seams.bar_steps(backpointers[starts].ravel(), piece_ids.ravel())
            path_scores = best_scores[starts] + self._scores[piece_ids]
            best_index = path_scores.argmax(axis=0), columns
            best_scores[end], backpointers[end] = (
                path_scores[best_index],
                piece_ids[best_index],
            )
        return backpointers[1:]

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        path = np.full_like(backpointers, NO_PIECE)
        columns = np.arange(backpointers.shape[1])
        rows = np.full(len(columns), len(backpointers) - 1)
        while len(columns):
            path[rows, columns] = piece_ids = backpointers[rows, columns]
            rows = rows - self.lengths[piece_ids]
            rows, columns = rows[rows >= 0], columns[rows >= 0]
        return path


def _merge_history(
    text: str, priorities: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Run BPE on a piece's text, yielding the first symbol, last symbol and next merge priority in each state."""
    symbols = list(text)
    while True:
        pair_priorities = [
            priorities.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        priority = max(pair_priorities, default=-np.inf)
        yield symbols[0], symbols[-1], priority
        if priority == -np.inf:
            return
        index = pair_priorities.index(priority)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class _BpeAdjacency:
    """Determines which pieces can be adjacent in a BPE segmentation."""

    def __init__(self, model: PieceModel, lattice: Lattice) -> None:
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        if not set("".join(ids)) <= ids.keys():
            raise ValueError(
                "every character in the pieces of a BPE model must be a piece itself"
            )
        priorities = {
            text: model.pieces[piece_id].score for text, piece_id in ids.items()
        }
        shape = (len(model.pieces) + 1, lattice.longest)
        self._lattice = lattice
        self._heads = np.full(shape, NO_PIECE, np.int32)
        self._tails = np.full(shape, NO_PIECE, np.int32)
        self._next_merges = np.full(shape, -np.inf, np.float32)
        self._priorities = np.array(
            [piece.score for piece in model.pieces] + [-np.inf], np.float32
        )
        self._shifts = hash_powers(lattice.longest)[lattice.lengths]
        self._memo = None
        self.reachable = []
        for text, piece_id in ids.items():
            for state, (head, tail, priority) in enumerate(
                _merge_history(text, priorities)
            ):
                self._heads[piece_id, state], self._tails[piece_id, state] = (
                    ids[head],
                    ids[tail],
                )
                self._next_merges[piece_id, state] = priority
                if head == text:
                    self.reachable.append(piece_id)

    def bar_steps(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> None:
        """Mask invalid transitions in place, setting each piece that cannot follow its predecessor to ``NO_PIECE``.

        A few pairs account for most of a text, so a fixed-size cache keeps the latest result per hash slot.
        """
        if self._memo is None:
            self._memo = np.zeros(1 << _TABLE_BITS, np.uint64)
        candidates = np.flatnonzero(piece_ids != NO_PIECE)
        left = previous_ids[candidates]
        right = piece_ids[candidates]
        pair_keys = ((left + np.int64(2)) << 32 | right << 1).view(np.uint64)
        slots = _hash_slots(pair_keys)
        results = self._memo[slots] ^ pair_keys
        cache_misses = np.flatnonzero(results > 1)
        if len(cache_misses):
            results[cache_misses] = self._stay_apart(
                left[cache_misses], right[cache_misses]
            )
            self._memo[slots[cache_misses]] = (
                pair_keys[cache_misses] | results[cache_misses]
            )
        piece_ids[candidates[results == 0]] = NO_PIECE

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority and return True where no cross-boundary merge takes precedence."""
        keys = self._lattice.keys
        n_states = self._lattice.longest
        heads = self._heads.ravel()
        tails = self._tails.ravel()
        next_merges = self._next_merges.ravel()
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = left * np.int64(n_states)
        right = right * np.int64(n_states)
        while len(pair_indices):
            head = heads[right]
            left_priority = next_merges[left]
            right_priority = next_merges[right]
            cross_priority = self._priorities[
                self._lattice.pieces_of(
                    keys[tails[left]] * self._shifts[head] + keys[head]
                )
            ]
            # Ties in priority go to the leftmost merge.
            crosses_boundary = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            left_first = left_priority >= right_priority
            active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            pair_indices = pair_indices[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_compatible
