"""Hashing every word of a batch of texts with array operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: Text bytes hashed at a time; a longer word is hashed whole.
BLOCK = 1 << 20
SPACES = bytes([0x20, *range(0x09, 0x0E)])
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A random-looking code for each byte value.
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd constant and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        _powers.clear()
        for base in (_ODD, pow(_ODD, -1, 1 << 64)):
            factors = np.full(max(n, BLOCK + 1024), base, np.uint64)
            factors[0] = 1
            _powers.append(np.multiply.accumulate(factors))
    return _powers


def lower_ascii(separators: bytes) -> bytes:
    """A byte table that lower-cases A-Z and turns the separators into spaces."""
    table = bytearray(range(256))
    table[0x41:0x5B] = range(0x61, 0x7B)
    for b in separators:
        table[b] = 0x20
    return bytes(table)


@dataclass
class Words:
    """Words of a batch: row i has ``hashes[offsets[i]:offsets[i + 1]]``, in order.
    ``prefixes`` has an array like ``hashes`` for each prefix length asked for."""

    hashes: np.ndarray
    offsets: np.ndarray
    prefixes: list[np.ndarray]

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def hash_words(texts: Iterable[str | None], table: bytes, prefixes: tuple[int, ...] = ()) -> Words:
    """64-bit hashes of the words of each text, as ``table`` separates and folds them.

    A word's hash is a polynomial in the codes of its bytes, from differences of running
    sums, so no word is cut out or looked at on its own. The hash of a word's first k bytes
    comes from the same sums (the whole word where it is shorter). Null texts have no words.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    text = b" ".join([*data, b""]).translate(table)
    begins = np.concatenate([[0], np.cumsum([len(d) + 1 for d in data])]).astype(np.int64)
    hashes, starts, heads = [], [], []
    for at, block in blocks(text):
        codes = np.frombuffer(block, np.uint8)
        power, inverse = _power_tables(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_CODES[codes] * power[: len(codes)], out=sums[1:])
        inside = np.concatenate([[False], codes != 0x20, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        back = inverse[start]
        hashes.append(mix((sums[end] - sums[start]) * back))
        starts.append(start + at)
        heads.append([mix((sums[np.minimum(start + k, end)] - sums[start]) * back + np.uint64(k)) for k in prefixes])
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(begins), np.int64), [np.zeros(0, np.uint64) for _ in prefixes])
    return Words(
        np.concatenate(hashes),
        np.searchsorted(np.concatenate(starts), begins),
        [np.concatenate([h[i] for h in heads]) for i in range(len(prefixes))],
    )


def blocks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in blocks that end at a space."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end + 1
        yield at, text[at:end]
        at = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each row, hashed and sorted, and the offsets
    of the rows. A row with fewer words has its whole sequence as one; without words, none."""
    counts = np.diff(words.offsets)
    n = len(words.hashes)
    runs = np.zeros(n, np.uint64)
    left = np.repeat(words.offsets[1:], counts) - np.arange(n)  # words from here to the end of the row
    for k in range(size):
        use = left > k
        moved = np.concatenate([words.hashes[k:], np.zeros(min(k, n), np.uint64)])[:n]
        runs = np.where(use, mix(runs * np.uint64(_ODD) + moved + np.uint64(k + 1)), runs)
    first = np.arange(n) == np.repeat(words.offsets[:-1], counts)
    keep = (left >= size) | first
    runs, rows = runs[keep], words.rows[keep]
    order = np.lexsort((runs, rows))
    runs, rows = runs[order], rows[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    runs, rows = runs[new], rows[new]
    return runs, np.searchsorted(rows, np.arange(len(counts) + 1))


def batches(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive runs of about ``most`` in total size, one row at least."""
    begin = total = 0
    end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= most:
            yield begin, end
            begin, total = end, 0
    if end > begin:
        yield begin, end
