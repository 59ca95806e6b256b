"""A trie of phrases in two arrays, which a whole text walks at once."""

from __future__ import annotations

import numpy as np

#: A word number is read in two digits, so that a node has few possible children.
_BITS = 10
_LOW = (1 << _BITS) - 1
_FREE, _WORD = -1, -2
#: Places tried at once for the children of a node.
_TRIES = 64


class PhraseTrie:
    """Phrases over words numbered 1 to ``n_words``; 0 is no word.

    A state is a slot. A child for digit d of state s lies at ``base[s] + d``, and
    belongs to s only if ``check`` there says s. Word w alone is state w; state 0 is
    dead and has no children.
    """

    def __init__(self, n_words: int) -> None:
        self.base = np.zeros(n_words + 1, np.int32)
        self.check = np.full(n_words + 1, _WORD, np.int32)
        self._grow(4 * (_LOW + 1))

    def _grow(self, slots: int) -> None:
        self.base = np.concatenate((self.base, np.zeros(slots, np.int32)))
        self.check = np.concatenate((self.check, np.full(slots, _FREE, np.int32)))

    def _step(self, state: np.ndarray, digit: np.ndarray) -> np.ndarray:
        slot = self.base[state] + digit
        return np.where(self.check[slot] == state, slot, 0)

    def advance(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The states that ``word`` leads to, 0 where the phrase isn't in the trie."""
        return self._step(self._step(state, word >> _BITS), word & _LOW)

    def add(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Adds each state's phrase with one more word; returns the new states.

        The pairs are distinct, and no state has had children before.
        """
        pairs = np.stack((state.astype(np.int64), word >> _BITS))
        nodes, of = np.unique(pairs, axis=1, return_inverse=True)
        inner = self._place(nodes[0], nodes[1])
        return self._place(inner[of.reshape(-1)], word & _LOW)

    def _place(self, parent: np.ndarray, digit: np.ndarray) -> np.ndarray:
        order = np.lexsort((digit, parent))
        parents, first, size = np.unique(parent[order], return_index=True, return_counts=True)
        digits = digit[order].astype(np.int64)
        slots = np.zeros(len(order), np.int64)
        self._grow(2 * len(order) + _LOW + 1)
        free = np.flatnonzero(self.check[: -_LOW - 1] == _FREE)
        free = free[free > _LOW]
        at = 0
        # Large families first; the holes that they leave go to single children.
        for i in np.argsort(-size, kind="stable")[: int((size > 1).sum())].tolist():
            own = digits[first[i] : first[i] + size[i]]
            while True:
                if at >= len(free):
                    end = len(self.check) - _LOW - 1
                    self._grow(len(order) + _LOW + 1)
                    free, at = np.arange(end, len(self.check) - _LOW - 1), 0
                bases = free[at : at + _TRIES] - own[0]
                fits = (self.check[bases[:, None] + own] == _FREE).all(axis=1)
                if fits.any():
                    break
                at += _TRIES
            base = int(bases[np.argmax(fits)])
            self.base[parents[i]] = base
            self.check[base + own] = parents[i]
            slots[first[i] : first[i] + size[i]] = base + own
        single = size == 1
        holes = np.flatnonzero(self.check[: -_LOW - 1] == _FREE)
        holes = holes[holes > _LOW][: single.sum()]
        self.base[parents[single]] = holes - digits[first[single]]
        self.check[holes] = parents[single]
        slots[first[single]] = holes
        found = np.empty_like(slots)
        found[order] = slots
        return found
