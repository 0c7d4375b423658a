"""Words of whole texts, found and hashed with numpy over Arrow string buffers.

A word is a maximal run of characters other than space, tab, LF, VT, FF and CR. UTF-8
never uses those six bytes inside a longer character, so the bytes can be cut directly.
A whole batch of texts is handled at once, without a Python loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: bounds the working memory, whatever a text's length.
SEGMENT_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class TextBatch:
    """The texts of one Arrow string array, as bytes and offsets. Null texts are empty."""

    def __init__(self, texts: pa.Array):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if texts.null_count:
            texts = texts.fill_null("")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.offsets = offsets.astype(np.int64) if len(offsets) else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def chunks(self, max_bytes: int):
        """Ranges of consecutive texts of up to ``max_bytes``; a longer text has its own."""
        first = 0
        while first < len(self):
            last = int(np.searchsorted(self.offsets, self.offsets[first] + max_bytes, "right")) - 1
            last = max(last, first + 1)
            yield first, last
            first = last

    def words(self, first: int, last: int, lower: bool = False, gaps: np.ndarray = SPACE) -> "Words":
        """The words of texts ``first`` to ``last`` (exclusive), in order.

        ``gaps`` marks the byte values between words. It must leave out those over 127.
        """
        starts, ends, hashes = [], [], []
        at, stop = int(self.offsets[first]), int(self.offsets[last])
        cuts = self.offsets[first + 1 : last]
        while at < stop:
            upto = self._segment_end(at, stop, gaps)
            inner = cuts[(cuts > at) & (cuts < upto)] - at
            s, e, h = _hashed(self.data[at:upto], inner, lower, gaps)
            starts.append(s + at), ends.append(e + at), hashes.append(h)
            at = upto
        if not starts:
            none = np.zeros(0, np.int64)
            return Words(none, none, none.astype(np.uint64), np.zeros(last - first + 1, np.int64))
        start = np.concatenate(starts)
        return Words(start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, self.offsets[first : last + 1]))

    def _segment_end(self, at: int, stop: int, gaps: np.ndarray) -> int:
        """Where a segment from ``at`` ends: at a gap or a text's end, so that no word is cut."""
        end = at + SEGMENT_BYTES
        while end < stop:
            spaces = np.flatnonzero(gaps[self.data[end : min(end + SEGMENT_BYTES, stop)]])
            bound = self.offsets[np.searchsorted(self.offsets, end)]
            if len(spaces):
                return int(min(end + spaces[0], bound))
            if bound < end + SEGMENT_BYTES:
                return int(bound)
            end += SEGMENT_BYTES
        return stop


class Words:
    """Byte ranges and 64-bit hashes of words; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, bounds: np.ndarray):
        self.starts, self.ends, self.hashes, self.bounds = starts, ends, hashes, bounds


_POWER = _powers(_BASE, SEGMENT_BYTES)
_BACK = _powers(pow(_BASE, -1, 1 << 64), SEGMENT_BYTES)


def _hashed(data: np.ndarray, cuts: np.ndarray, lower: bool, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of ``data``; texts begin at ``cuts``.

    A word's hash is the polynomial of its byte codes: the difference of two prefix
    sums, moved back to power 0. All sums wrap at 64 bits.
    """
    global _POWER, _BACK
    if len(data) > len(_POWER):
        _POWER, _BACK = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    if lower:
        data = LOWER[data]
    in_word = ~gaps[data]
    begins, stops = in_word.copy(), in_word.copy()
    begins[1:] &= ~in_word[:-1]
    stops[:-1] &= ~in_word[1:]
    if len(cuts):
        begins[cuts] = in_word[cuts]
        stops[cuts - 1] = in_word[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = _BYTE_CODES[data]
    codes *= _POWER[: len(data)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    return starts, ends, mix((sums[ends] - sums[starts]) * _BACK[starts] + (ends - starts).astype(np.uint64))


_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, (2, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def windows(hashes: np.ndarray, size: int, family: int = 0) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` (up to 64) consecutive words, by their start.

    The two families are independent; together they give 128 bits.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out += hashes[i : i + n] * _FACTORS[family, i]
    return mix(out)
