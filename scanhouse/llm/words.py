"""Splitting texts into words inside Python tasks, a bounded piece at a time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np

SPACE = re.compile(rb"[ \t-\r]")
PIECE = 1 << 20


def pieces(text: bytes | None, size: int = PIECE) -> Iterator[bytes]:
    """A UTF-8 text in pieces of about ``size`` bytes, cut at white space."""
    start, end = 0, len(text or b"")
    while start < end:
        cut = start + size
        if cut < end:
            gap = SPACE.search(text, cut)
            cut = gap.start() if gap else end
        yield text[start:cut]
        start = cut


def word_lists(text: bytes | None, size: int = PIECE) -> Iterator[list[bytes]]:
    """The words of each piece: runs of anything but the six ASCII white-space characters."""
    return (piece.split() for piece in pieces(text, size))


SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
#: White space and ASCII punctuation, for matches that look at letters and digits alone.
SKIPPED = SPACES.copy()
SKIPPED[list(string.punctuation.encode())] = True
#: Bytes with A-Z in lower case, as random 64-bit numbers, and random odd factors by place in the word.
_RANDOM = np.random.default_rng(7)
BYTE_CODES = _RANDOM.integers(0, 2**64, 256, np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
PLACE_FACTORS = _RANDOM.integers(0, 2**63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on all of theirs."""
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ keys >> np.uint64(29)


def word_hashes(text: bytes, skipped: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of a text, A-Z in lower case, and where its hashed bytes begin and end.

    ``skipped`` flags the bytes that don't count; words of such bytes alone are left out.
    """
    data = np.frombuffer(text, np.uint8)
    solid = ~SPACES[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    at = np.flatnonzero(~skipped[data])
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    word = np.cumsum(opens, dtype=np.int32)[at]
    first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
    sizes = np.diff(np.append(first, len(at)))
    place = (np.arange(len(at), dtype=np.int32) - np.repeat(first.astype(np.int32), sizes)) % len(PLACE_FACTORS)
    hashes = np.add.reduceat(BYTE_CODES[data[at]] * PLACE_FACTORS[place], first)
    return mixed(hashes), at[first], at[first + sizes - 1] + 1


BASE = 0x9E3779B97F4A7C13
EXACT_CODES = np.random.default_rng(8).integers(0, 2**64, 256, np.uint64)


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(np.append(np.uint64(1), np.full(size, base, np.uint64).cumprod()) for base in (BASE, pow(BASE, -1, 2**64)))


def exact_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text, unchanged, and where each begins.

    A word's hash is a polynomial of its bytes, taken from running sums over the text.
    """
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(~SPACES[data], prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(18, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(EXACT_CODES[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * down[begins]), begins
