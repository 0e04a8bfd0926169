"""Words and word windows of many texts as 64-bit hashes, computed a batch at a time.

A word's hash is a polynomial in its bytes and a window's is one in its words' hashes, so
running sums give all of them without a loop over words. Equal words have equal hashes in
every batch, task and run.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C1B
_TABLE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_table(separators: bytes) -> np.ndarray:
    table = _TABLE.copy()
    table[list(separators)] = 0
    return table


#: Words end at white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = _byte_table(b" \t\n\x0b\x0c\r")
#: Words end at any ASCII character that is not a letter.
LETTERS = _byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
#: Words end at any ASCII character that is neither a letter nor a digit.
ALPHANUMERIC = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    up, down = (np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _sized_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, int(n).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: pa.Array, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin and end in them.

    Null texts count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    values = table[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    up, down = _sized_powers(len(data))
    values *= up[: len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), bounds


def hash_windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within one text, and each window's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = _sized_powers(len(words) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(words * up[: len(words)], dtype=np.uint64)]
    crosses = np.zeros(n, bool)
    for back in range(1, size):
        ends = bounds[1:-1] - back
        crosses[ends[(ends >= 0) & (ends < n)]] = True
    at = np.flatnonzero(~crosses)
    hashes = mix((sums[at + size] - sums[at]) * down[at] + np.uint64(size))
    return hashes, at


def hash_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for all words of each text, in their order."""
    up, down = _sized_powers(len(words) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(words * up[: len(words)], dtype=np.uint64)]
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) * down[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def sample_windows(texts: pa.Array, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of about ``count`` windows of ``size`` bytes of each text, and the number of each one's text.

    Only letters and digits count. A window is taken if its hash is small enough for the text's length, so of
    two texts of similar length that share a window, mostly both take it or none. Texts with up to twice as many
    windows give all of them, and texts shorter than a window give one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    values = ALPHANUMERIC[data]
    inside = values != 0
    bounds = np.r_[0, np.cumsum(inside)][offsets - offsets[0]]
    values = values[inside]
    length = np.diff(bounds)
    found = np.maximum(length - size, 0) + 1
    limit = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    many = found > 2 * count
    limit[many] = (count / found[many] * (2.0**64 - 2048)).astype(np.uint64)
    up, down = _sized_powers(len(values) + 1)
    values *= up[: len(values)]
    sums = np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]
    n = max(len(values) - size + 1, 0)
    hashes = mix((sums[size:] - sums[:n]) * down[:n]) if n else np.empty(0, np.uint64)
    taken = hashes <= np.repeat(limit, length)[:n]
    for back in range(1, size):  # windows that begin here would reach into the next text
        ends = bounds[1:] - back
        taken[ends[(ends >= 0) & (ends < n)]] = False
    at = np.flatnonzero(taken)
    short = np.flatnonzero((length > 0) & (length < size))
    whole = mix((sums[bounds[short + 1]] - sums[bounds[short]]) * down[bounds[short]])
    return np.r_[hashes[at], whole], np.r_[np.searchsorted(bounds, at, side="right") - 1, short]
