"""Words of many texts at once, as numpy arrays of positions and hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Bytes that end a word: space and 0x09 to 0x0D.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_spans(is_word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of word bytes; runs end with their row.
    ``is_word`` marks the word bytes of all rows, ``bounds`` the row bounds."""
    n = len(is_word)
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    start, end = is_word.copy(), is_word.copy()
    start[1:] &= ~is_word[:-1] | first[1:-1]
    end[:-1] &= ~is_word[1:] | first[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(bounds, starts, "right") - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: Of spans from this length on, texts can be built that differ and yet give the same polynomial modulo 2**64.
LONG_SPAN = 512


class SpanHasher:
    """Hashes of byte spans by prefix sums of a polynomial modulo 2**64, so any
    number of overlapping spans costs one pass over the bytes.  Long spans are few
    and hashed one by one with XXH3."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, fold_case: bool = False):
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.values = mixed((codes + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))
        self.up = self.down = np.ones(1, np.uint64)
        self.fold_case, self.data = fold_case, np.zeros(0, np.uint8)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            n = max(len(data) + 1, 1 << 16)
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b & (2**64 - 1), np.uint64)]), dtype=np.uint64) for b in (self.BASE, pow(self.BASE, -1, 2**64)))
        self.data = data
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=out[1:])
        return out

    def hashes(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans of the text that ``prefix`` was last made from."""
        out = mixed((prefix[ends] - prefix[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        for k in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
            span = self.data[starts[k] : ends[k]].tobytes()
            out[k] = xxh3_64_intdigest(span.lower() if self.fold_case else span)
        return out

    def windows(self, prefix: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` bytes; their upper halves are well mixed."""
        n = max(len(prefix) - size, 0)
        x = (prefix[size:] - prefix[:n]) * self.down[:n]
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys
