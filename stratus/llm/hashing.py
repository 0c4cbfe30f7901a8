"""64-bit hashes of words and of runs of words, computed over the bytes of many texts at once.

A word's hash is a polynomial over its bytes, read off a running sum, so that no Python object is
made for a word. Letters A to Z hash like a to z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Words in a shingle.
SHINGLE_WORDS = 5
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def _table(breaks: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(breaks)] = True
    return out


#: Bytes that end a word: white space, or any ASCII character that is no letter.
SPACES = _table(b" \t\n\v\f\r")
NOT_LETTERS = _table(bytes(c for c in range(128) if not chr(c).isalpha()))

_BYTE_VALUES = odd_numbers(256, 7)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_WORD_FACTORS = odd_numbers(SHINGLE_WORDS, 11)


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(n, base, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def _piece_end(data: np.ndarray, offsets: np.ndarray, begin: int, breaks: np.ndarray) -> int:
    """An end for the piece that starts at begin which cuts no word."""
    end = begin + _PIECE
    if end >= len(data):
        return len(data)
    back = breaks[data[begin:end][::-1]]
    last_break = end - int(np.argmax(back)) if back.any() else begin
    last_text = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    if max(last_break, last_text) > begin:
        return max(last_break, last_text)
    stop = int(offsets[np.searchsorted(offsets, end)])
    ahead = breaks[data[end:stop]]
    return end + int(np.argmax(ahead)) if ahead.any() else stop


def hash_words(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of the text that each belongs to.

    With prefixes, the hashes have one more column for each: that of the word's first so many bytes.
    """
    hashes, owners, begin = [], [], 0
    while begin < len(data):
        end = _piece_end(data, offsets, begin, breaks)
        part = data[begin:end]
        inside = ~breaks[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        heads = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[heads] = inside[heads]
        tails = heads[heads > 0] - 1
        last[tails] = inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        size = max(_PIECE, 1 << (len(part) - 1).bit_length())
        powers, inverses = _powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        columns = []
        for stop in (ends, *(np.minimum(starts + n, ends) for n in prefixes)):
            columns.append(mix((sums[stop] - sums[starts]) * inverses[starts] + (stop - starts).astype(np.uint64)))
        hashes.append(np.stack(columns, 1) if prefixes else columns[0])
        owners.append(np.searchsorted(offsets, starts + begin, "right") - 1)
        begin = end
    if not hashes:
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(owners)


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of width words, SHINGLE_WORDS at most; of a shorter text, its whole word sequence as one."""
    n = len(words)
    if not n:
        return words
    width = min(n, width)
    total = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : n - width + 1 + k] * _WORD_FACTORS[k]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words, owners = hash_words(data, offsets)
    bounds = np.searchsorted(owners, np.arange(len(offsets)))
    return [np.unique(shingles(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
