"""Counts that quality rules look at, for a batch of texts at a time."""

from __future__ import annotations

import numpy as np

from swellkit.llm.words import SPACES, Words, hash_words, mix

#: Words are told apart by case; only spaces and line ends separate them.
TABLE = bytes.maketrans(SPACES, b" " * len(SPACES))
SYMBOLS = "#*$%&|<>"
WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled_words")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """For each row, its words inside a run of ``window`` words that the row holds twice or more."""
    n = len(words.hashes)
    if n < window:
        return np.zeros(len(words.offsets) - 1, np.int64)
    runs = np.zeros(n - window + 1, np.uint64)
    for k in range(window):
        runs = runs * _ODD + words.hashes[k : k + len(runs)]
    rows = words.rows
    inside = np.flatnonzero(rows[: len(runs)] == rows[window - 1 :])
    runs = mix(runs[inside]) ^ mix(rows[inside].astype(np.uint64) + np.uint64(1))
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    twice = inside[order[np.append(same, False) | np.append(False, same)]]
    edges = np.bincount(twice, minlength=n + 1) - np.bincount(twice + window, minlength=n + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:n]) > 0)])
    return np.diff(covered[words.offsets])


def doubled_words(words: Words) -> np.ndarray:
    """For each row, its words that equal the word before."""
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.offsets[:-1][words.offsets[:-1] < len(same)]] = False
    return np.diff(np.concatenate([[0], np.cumsum(same)])[words.offsets])


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    filled = [line for line in lines if line.strip("\x20\x09\x0a\x0b\x0c\x0d")]
    return len(filled) - len(set(filled))


def rule_statistics(texts: list[str]) -> np.ndarray:
    """One row per text with the columns of ``STATISTICS``."""
    words = hash_words(texts, TABLE)
    spaces = [sum(map(t.count, map(chr, SPACES))) for t in texts]
    return np.column_stack([
        np.diff(words.offsets),
        np.fromiter(map(len, texts), np.int64, len(texts)) - np.array(spaces, np.int64),
        np.fromiter((sum(map(t.count, SYMBOLS)) for t in texts), np.int64, len(texts)),
        np.fromiter(map(repeated_lines, texts), np.int64, len(texts)),
        repeated_words(words),
        doubled_words(words),
    ]).astype(np.int64)
