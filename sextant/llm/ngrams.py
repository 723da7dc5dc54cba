"""Hashes of the words and word n-grams of many texts at once, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
BACK = pow(STEP, -1, 1 << 64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """The 64-bit numbers with every bit spread over all others."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(29))


class Powers:
    """Powers of STEP and of its inverse, as many as the longest text asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(n, factor, np.uint64)), dtype=np.uint64)
                                  for factor in (STEP, BACK))
        return self.up[:n], self.down[:n]


_powers = Powers()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the number of words of each text.

    Words are runs of bytes other than ASCII white space. A word's hash is the
    difference of two running sums, shifted back to the word's start.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    up, down = _powers.upto(len(data))
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)
    hashes = mixed((sums[ends - 1] - sums[starts - 1]) * down[starts])
    begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return hashes, np.diff(np.searchsorted(starts, begins))


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and how many each text has.

    A text with fewer words, but at least one, has its whole sequence as one.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    starts = ends - counts
    padded = np.append(words, np.zeros(n, np.uint64))
    factors = np.array([pow(STEP, 2 * i + 3, 1 << 64) for i in range(n)], np.uint64)
    runs = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(factors):
        runs += padded[i:i + len(words)] * factor
    whole = np.ones(len(words), bool)
    short = (counts < n) & (counts > 0)
    for i in range(1, n):
        whole[(ends - i)[counts >= i]] = False
    for first, last in zip(starts[short], ends[short]):
        runs[first] = (words[first:last] * factors[:last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
        whole[first] = True
    return mixed(runs[whole]), np.where(counts >= n, counts - n + 1, short)


def in_groups(rows: Iterator[tuple], size_of, most: int) -> Iterator[list[tuple]]:
    """Rows in lists of about ``most`` total size; a larger row is alone or last."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += size_of(row)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group
