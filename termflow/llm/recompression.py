"""Locally consistent parsing of word sequences by recompression.

Rounds replace runs of one symbol, and then pairs of a left and a right symbol, by new
symbols. A symbol's name is a hash of what it replaces, so the same words get the same name
in every document without a shared dictionary. Whether a place in the text belongs to a
symbol depends only on the words near it, its support. Two equal windows therefore hold the
same symbols wherever the supports lie inside the window.
"""

from __future__ import annotations

import numpy as np

from termflow.llm.words import mix

NO_SYMBOL = np.uint64(0xFFFFFFFFFFFFFFFF)
_RUN, _PAIR_LEFT, _PAIR_RIGHT = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))
_FAR = np.int64(1) << 40


class Symbols:
    """Consecutive symbols over a word sequence: names, first words and supports ``[low, high)``."""

    def __init__(self, names, starts, low, high, texts):
        self.names, self.starts, self.low, self.high, self.texts = names, starts, low, high, texts


def parse(words: np.ndarray, bounds: np.ndarray, rounds: int):
    """Parse the word hashes of several texts and yield the symbols after each round.

    Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``.
    """
    at = np.arange(len(words), dtype=np.int64)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    symbols = Symbols(words, at, at, at + 1, texts)
    for number in range(rounds):
        symbols = _name_pairs(_name_runs(symbols), np.uint64(number))
        yield symbols


def _name_runs(s: Symbols) -> Symbols:
    """One symbol for each maximal run of equal symbols. The neighbours that end a run support it."""
    same = (s.names[1:] == s.names[:-1]) & (s.texts[1:] == s.texts[:-1])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    last = np.append(first[1:], len(s.names)) - 1
    length = last - first + 1
    names = np.where(length > 1, mix(s.names[first] * _RUN + length.astype(np.uint64)), s.names[first])
    # A lone symbol is also known to be no run only by its neighbours.
    left_low, _ = _neighbour(s, first, -1)
    _, right_high = _neighbour(s, last, 1)
    return Symbols(names, s.starts[first], np.minimum(s.low[first], left_low), np.maximum(s.high[last], right_high), s.texts[first])


def _neighbour(s: Symbols, at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Supports of the symbols beside ``at``; past the end of a text no support suffices."""
    beside = np.clip(at + step, 0, len(s.names) - 1)
    inside = (beside != at) & (s.texts[beside] == s.texts[at])
    return np.where(inside, s.low[beside], -_FAR), np.where(inside, s.high[beside], _FAR)


def _name_pairs(s: Symbols, number: np.uint64) -> Symbols:
    """One symbol for each left symbol followed by a right one; a name's hash decides which it is."""
    left = (mix(s.names + number) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(left), bool)
    joins[:-1] = left[:-1] & ~left[1:] & (s.texts[1:] == s.texts[:-1])
    joined = np.zeros(len(left), bool)
    joined[1:] = joins[:-1]
    kept = np.flatnonzero(~joined)
    pair = joins[kept]
    beside = np.minimum(kept + 1, len(left) - 1)
    names = np.where(pair, mix(s.names[kept] * _PAIR_LEFT + s.names[beside] * _PAIR_RIGHT), s.names[kept])
    # A left symbol stays alone because of its right neighbour, a right one because of its left.
    right_low, right_high = _neighbour(s, kept, 1)
    left_low, left_high = _neighbour(s, kept, -1)
    is_left = left[kept]
    low = np.minimum(s.low[kept], np.where(is_left, right_low, left_low))
    high = np.maximum(s.high[kept], np.where(is_left, right_high, left_high))
    return Symbols(names, s.starts[kept], low, high, s.texts[kept])


class WindowSymbols:
    """For each window of ``size`` words (up to 31), the longest symbol that surely lies inside it.

    Only symbols whose support lies inside the window count. Ties go to the least hash, then to
    the first place, so equal windows choose equal symbols at the same place. ``names`` is 0
    where no symbol fits; ``places`` holds the chosen symbol's first word.
    """

    def __init__(self, n_words: int, size: int):
        self.size, self.n_words = size, n_words
        self._best = np.full(max(0, n_words - size + 1), NO_SYMBOL)

    def offer(self, s: Symbols) -> None:
        """Let the symbols of one round take part."""
        length = np.diff(np.append(s.starts, self.n_words))
        fits = np.flatnonzero(s.high - s.low <= self.size)
        starts, length = s.starts[fits], length[fits]
        rank = np.full(self.n_words, NO_SYMBOL)
        rank[starts] = (np.uint64(self.size) - length.astype(np.uint64)) << np.uint64(58) | mix(s.names[fits]) >> np.uint64(11) << np.uint64(5)
        # A symbol d words into a window lies inside it for d from least to most.
        least, most = np.full(self.n_words, self.size, np.int8), np.full(self.n_words, -1, np.int8)
        least[starts], most[starts] = starts - s.low[fits], starts - s.high[fits] + self.size
        n = len(self._best)
        for d in range(self.size):
            inside = np.flatnonzero((least[d : d + n] <= d) & (most[d : d + n] >= d))
            self._best[inside] = np.minimum(self._best[inside], rank[inside + d] | np.uint64(d))

    @property
    def names(self) -> np.ndarray:
        return np.where(self._best == NO_SYMBOL, np.uint64(0), self._best >> np.uint64(5))

    @property
    def places(self) -> np.ndarray:
        return np.arange(len(self._best)) + (self._best & np.uint64(31)).astype(np.int64)
