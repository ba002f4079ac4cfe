"""Hashes of the words of many texts at once, by array operations on their bytes."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Byte kinds: 0 separates tokens, 1 is a letter, digit or part of a longer code point, 2 a symbol.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[*range(33), 127]] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_BLANKS = np.zeros(256, bool)
_BLANKS[[9, 10, 11, 12, 13, 32]] = True


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1 in UTF-8 bytes."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    out[accented] += 32
    return out


def token_spans(data: np.ndarray, offsets: np.ndarray, symbols: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each token, and the first token of each text (one more at the end).

    Tokens are runs of word bytes and, with ``symbols``, runs of symbols.
    """
    kinds = _KINDS[data]
    if not symbols:
        kinds[kinds == 2] = 0
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[offsets] = True
    bounds = np.flatnonzero(new)
    words = kinds[bounds[:-1]] > 0
    starts, ends = bounds[:-1][words], bounds[1:][words]
    return starts, ends, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``token_spans``, for words between ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_BLANKS[data]
    starts = inside[1:-1] > inside[:-2]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts &= inside[1:-1] > 0
    ends = inside[1:-1] > inside[2:]
    ends[offsets[1:][offsets[1:] > 0] - 1] = True
    ends &= inside[1:-1] > 0
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_slices(data: np.ndarray, *slices: tuple[np.ndarray, np.ndarray], part: int = 1 << 20) -> list[np.ndarray]:
    """64-bit hash of data[start:end] for each pair of position arrays.

    All pairs describe the same tokens in the order of their bytes, the first one whole. They
    are hashed in parts of about ``part`` bytes, so a very long text needs no more memory.
    """
    starts, ends = slices[0]
    found: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in slices]
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + part, "right")))
        base = starts[at]
        hashes = _hash_part(data[base:ends[stop - 1]], [(a[at:stop] - base, b[at:stop] - base) for a, b in slices])
        for kept, new in zip(found, hashes):
            kept.append(new)
        at = stop
    return [np.concatenate(kept) for kept in found]


def _hash_part(data: np.ndarray, slices: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """A prefix sum of byte times power makes each hash one subtraction, whatever its length."""
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], out=sums[1:])
    inverse = np.full(len(data) + 1, _INVERSE, np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse)
    found = []
    for starts, ends in slices:
        h = (sums[ends] - sums[starts]) * inverse[starts]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        found.append(h ^ (h >> np.uint64(32)))
    return found
