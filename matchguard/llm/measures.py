"""Counts that describe each text of a block: characters, words, lines, repetition."""

from __future__ import annotations

import numpy as np

from matchguard.llm import words

#: Character classes, by the first byte of a character; continuation bytes have their own.
CLASSES = ("lower", "upper", "digit", "symbol", "stop", "other", "space", "newline", "wide", "continued")
SYMBOLS = "#*$%&|<>"

_CLASS = np.full(256, CLASSES.index("other"), np.int64)
for _characters, _name in ((range(97, 123), "lower"), (range(65, 91), "upper"), (range(48, 58), "digit"),
                           (map(ord, SYMBOLS), "symbol"), (map(ord, ".,;:?'\"()-"), "stop"),
                           ((9, 11, 12, 13, 32), "space"), ((10,), "newline"), (range(192, 256), "wide"),
                           (range(128, 192), "continued")):
    _CLASS[list(_characters)] = CLASSES.index(_name)


class Measured:
    """``classes`` (rows x CLASSES), and one number per row: n_words, word_chars, n_lines,
    n_dup_lines, n_repeat_words.  ``hashes`` and ``word_row`` name each word, whatever its
    case, and its row.  Lines and repeated words count as equal only in the same case."""

    def __init__(self, block: words.Texts):
        rows = block.rows
        row_of_byte = np.repeat(np.arange(rows) * len(CLASSES), np.diff(block.offsets))
        self.classes = np.bincount(row_of_byte + _CLASS[block.data], minlength=rows * len(CLASSES)).reshape(rows, -1)
        self.starts, self.ends, offsets = block.words()
        self.hashes = words.span_hashes(block.data, self.starts, self.ends)
        self.offsets, self.n_words = offsets, np.diff(offsets)
        self.word_row = np.repeat(np.arange(rows), self.n_words)
        named = {name: self.classes[:, i] for i, name in enumerate(CLASSES)}
        self.word_chars = self.classes.sum(axis=1) - named["space"] - named["newline"] - named["continued"]
        self.n_symbols = named["symbol"]
        self._lines(block)
        self._repeats(words.span_hashes(block.data, self.starts, self.ends, lower=False))

    def _lines(self, block: words.Texts) -> None:
        starts, ends, offsets = block.lines()
        self.n_lines = np.diff(offsets)
        row = np.repeat(np.arange(block.rows), self.n_lines)
        has_word = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        row = row[has_word]
        named = words.span_hashes(block.data, starts[has_word], ends[has_word], lower=False)
        _, first = np.unique(_with_row(named, row), return_index=True)
        self.n_dup_lines = np.bincount(row, minlength=block.rows) - np.bincount(row[first], minlength=block.rows)

    def _repeats(self, hashes: np.ndarray, size: int = words.SHINGLE) -> None:
        """Words in windows of ``size`` that occur more than once in their text."""
        count = len(hashes) - size + 1
        self.n_repeat_words = np.zeros(len(self.n_words), np.int64)
        if count <= 0:
            return
        whole = self.word_row[:count] == self.word_row[size - 1:]
        window = np.full(count, size, np.uint64)
        for i in range(size):
            window = words.mix(window * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]) if i == size - 1 \
                else window * np.uint64(0x9E3779B97F4A7C15) + (hashes[i:i + count] ^ np.uint64(i))
        at = np.flatnonzero(whole)
        window = _with_row(window[at], self.word_row[at])
        order = np.argsort(window)
        window = window[order]
        same = window[1:] == window[:-1]
        again = np.zeros(len(window), bool)
        again[1:] |= same
        again[:-1] |= same
        depth = np.zeros(len(hashes) + 1, np.int64)
        begins = at[order[again]]
        depth[begins] += 1
        depth[begins + size] -= 1
        covered = np.cumsum(depth[:-1]) > 0
        self.n_repeat_words = np.bincount(self.word_row[covered], minlength=len(self.n_words))


def _with_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    return hashes ^ words.mix(row.astype(np.uint64) + np.uint64(1))


def per_row(values: np.ndarray, of: Measured) -> np.ndarray:
    """Sum over each row's words of a value per word."""
    return np.bincount(of.word_row, values, minlength=len(of.n_words))
