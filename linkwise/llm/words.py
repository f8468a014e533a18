"""Words, lines and n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is laid end to end in one byte buffer, each followed by a newline. Words and
lines are (start, end) offsets into it, and hashes of all of them come from one running sum, so
no text is looped over in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rabin-Karp arithmetic is modulo 2^64; the base is odd, so it has an inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PIECE = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Kept(dict):
    """Values worth keeping between calls of one process; they stay behind when a function is sent to a task."""

    def __reduce__(self):
        return Kept, ()


_powers = Kept()


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1); kept for later calls up to the size of one piece."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 2 * PIECE:
            _powers[base] = have
    return have[:n]


def running(codes: np.ndarray) -> np.ndarray:
    """Sums of codes[j] * BASE^j before each position."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=out[1:])
    return out


def span_hashes(buf: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are in order and don't overlap."""
    out = np.zeros(len(start), np.uint64)
    a = 0
    while a < len(start):
        lo = int(start[a])
        b = max(a + 1, int(np.searchsorted(end, lo + PIECE, "right")))
        sums = running(BYTE_CODES[buf[lo:int(end[b - 1])]])
        s, e = start[a:b] - lo, end[a:b] - lo
        out[a:b] = (sums[e] - sums[s]) * powers(INVERSE, int(s[-1]) + 1)[s]
        a = b
    return mix(out + (end - start).astype(np.uint64) * np.uint64(BASE))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = running(values)
    return mix((sums[width:] - sums[:n]) * powers(INVERSE, n))


class Batch:
    """The words of some texts. ``doc`` numbers the texts; ``first`` has each text's first word."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.buf = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if lower:
            self.buf = LOWER[self.buf]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_end = np.cumsum(sizes)
        self.text_start = self.text_end - sizes
        edge = np.diff(SPACE[self.buf], prepend=True)
        at = np.flatnonzero(edge)
        self.start, self.end = at[::2], at[1::2]
        self.first = np.searchsorted(self.start, np.append(self.text_start, len(self.buf)))
        self.n_words = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.n_words)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.buf, self.start, self.end)

    def windows(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every window that lies in one text."""
        h = window_hashes(values, width)
        at = np.flatnonzero(self.doc[:len(h)] == self.doc[width - 1:]) if len(h) else np.zeros(0, np.int64)
        return at, h[at]


    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line; an empty text has one empty line."""
        end = np.flatnonzero(self.buf == 10)
        start = np.append(0, end[:-1] + 1)
        return start, end, np.searchsorted(self.text_end, start, "right")

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Bytes of each text that are ``marked``."""
        sums = np.append(0, np.cumsum(marked))
        return sums[self.text_end] - sums[self.text_start]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 of every text; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def chunks(texts: list[bytes], limit: int = 2 * PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``limit`` bytes each; a longer text stands alone."""
    a = size = 0
    for b, text in enumerate(texts):
        if b > a and size + len(text) > limit:
            yield a, b
            a, size = b, 0
        size += len(text)
    if a < len(texts):
        yield a, len(texts)


def covered(at: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the intervals that start at ``at``."""
    depth = np.bincount(at, minlength=n + 1)[:n + 1] - np.bincount(at + width, minlength=n + 1)[:n + 1]
    return np.cumsum(depth)[:n] > 0
