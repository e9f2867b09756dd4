"""Hashes of all words and word shingles of a batch of texts, computed on whole arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Equal words have equal 64-bit
hashes in every task and session.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that the working arrays stay small whatever a batch holds.
PIECE = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Odd, with neither neighbour divisible by 16, so that powers differ in their low bits.
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)

_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LETTER[65:91] = _LETTER[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n, base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _piece_end(data: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """Where a piece that begins at start may end without cutting a word."""
    end = start + PIECE
    if end >= len(data):
        return len(data)
    next_text = int(offsets[np.searchsorted(offsets, end)])
    while end < next_text:
        spaces = np.flatnonzero(_SPACE[data[end : min(end + 4096, next_text)]])
        if len(spaces):
            return end + int(spaces[0])
        end = min(end + 4096, next_text)
    return next_text


def word_spans(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a text's start ends the word before it."""
    space = _SPACE[data]
    after_gap = np.empty(len(data), dtype=bool)
    after_gap[:1] = True
    after_gap[1:] = space[:-1]
    after_gap[text_starts] = True
    before_gap = np.empty(len(data), dtype=bool)
    before_gap[-1:] = True
    before_gap[:-1] = space[1:] | after_gap[1:]
    word = ~space
    return np.flatnonzero(word & after_gap), np.flatnonzero(word & before_gap) + 1


def word_hashes(texts: pa.Array, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, in order, and the n + 1 offsets of its rows among them.

    With ``beginnings`` the hashes have a row for each word, with those of its
    first so many bytes behind its own.
    """
    data, offsets = text_bytes(texts)
    hashes, firsts, start = [], [], 0
    while start < len(data):
        end = _piece_end(data, offsets, start)
        part = data[start:end]
        inner = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
        first, last = word_spans(part, inner)
        powers, inverses = _power_tables(max(len(part), PIECE))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_LETTER[part] * powers[: len(part)], out=sums[1:])
        own = mix((sums[last] - sums[first]) * inverses[first])
        if beginnings:
            cuts = ((sums[np.minimum(first + n, last)] - sums[first]) * inverses[first] + np.uint64(n) for n in beginnings)
            own = np.stack([own, *map(mix, cuts)], axis=1)
        hashes.append(own)
        firsts.append(first + start)
        start = end
    if not hashes:
        return np.empty((0, 1 + len(beginnings)) if beginnings else 0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words in each row, and the rows' offsets among them.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle; a row without words has none.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(offsets[:-1] - starts[:-1], sizes) + np.arange(starts[-1])
    rolled = words.copy()
    for k in range(1, width):
        rolled[: len(words) - k] = mix(rolled[: len(words) - k] * np.uint64(3) + words[k:])
    out = rolled[at]
    for n in range(1, width):  # rows shorter than a shingle
        rows = np.flatnonzero(counts == n)
        whole = words[offsets[rows]]
        for k in range(1, n):
            whole = mix(whole * np.uint64(3) + words[offsets[rows] + k])
        out[starts[rows]] = whole
    return out, starts
