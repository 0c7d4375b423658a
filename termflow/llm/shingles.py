"""Sets of word shingles, the measure by which documents count as near copies."""

from __future__ import annotations

import numpy as np

from termflow.llm.words import TextBatch, mix, windows

CHUNK_BYTES = 1 << 20


def shingle_sets(texts: TextBatch, size: int = 5):
    """Each text's distinct ``size``-word shingles as sorted 64-bit hashes, text by text.

    A-Z count as a-z. A text with fewer words has its whole sequence as its one shingle; a
    text without words has an empty set.
    """
    for first, last in texts.chunks(CHUNK_BYTES):
        words = texts.words(first, last, lower=True)
        runs = windows(words.hashes, size)
        for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
            if hi - lo >= size:
                own = np.sort(runs[lo : hi - size + 1])
                fresh = np.empty(len(own), bool)
                fresh[0] = True
                np.not_equal(own[1:], own[:-1], out=fresh[1:])
                yield own[fresh]
            elif hi > lo:
                whole = windows(words.hashes[lo:hi], int(hi - lo))
                yield mix(whole + np.uint64(hi - lo))
            else:
                yield words.hashes[:0]


# Places of the circle on which shingles fall.
PLACES = 1 << 20
_FIRST = np.random.default_rng(31).permutation(PLACES).astype(np.uint32)
_SECOND = np.random.default_rng(32).permutation(PLACES).astype(np.uint32)


def circulant_minhash(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Signature of a non-empty shingle set from two permutations.

    The first permutation places the shingles on the circle. Coordinate ``k`` is the least
    value that the second one, shifted by ``k`` places, gives to any of them.
    """
    places = _FIRST[(shingles & np.uint64(PLACES - 1)).astype(np.int64)].astype(np.int64)
    best = np.full(coordinates, PLACES, np.uint32)
    shifted = np.lib.stride_tricks.sliding_window_view(_wrapped(coordinates), coordinates)
    for at in range(0, len(places), 4096):
        np.minimum(best, shifted[places[at : at + 4096]].min(axis=0), out=best)
    return best


def _wrapped(extra: int, known: dict = {}) -> np.ndarray:
    if extra not in known:
        known[extra] = np.concatenate([_SECOND, _SECOND[:extra]])
    return known[extra]
