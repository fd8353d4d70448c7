"""Hashed words and runs of words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits spread, each value to another one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


#: Longer texts are hashed in parts of about so many characters.
PART = 1 << 20


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """0 for white space, 2 for letters and digits and 1 for all else, by code point up to the last letters."""
    signs = map(chr, range(0x40000))
    return np.fromiter((0 if c.isspace() else 1 + c.isalnum() for c in signs), np.uint8, 0x40000)


def hashed_words(text: str) -> np.ndarray:
    """A hash for each word between white space, in order, without regard to case and punctuation.

    A word's hash adds up one for each of its letters and digits and their places, all words at once; a word
    without any counts all its characters.
    """
    return np.concatenate([_hashed(part) for part in _parts(text)]) if len(text) > PART else _hashed(text)


def _hashed(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[np.minimum(codes, 0x3FFFF)]
    at = np.flatnonzero(kinds)
    if not len(at):
        return np.empty(0, np.uint64)
    codes, named = codes[at], kinds[at] == 2
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    letters = np.add.reduceat(named, starts, dtype=np.int64)
    if not letters.all():
        lengths = np.diff(starts, append=len(at))
        named |= np.repeat(letters == 0, lengths)
        letters = np.where(letters == 0, lengths, letters)
    begins = np.cumsum(letters) - letters
    places = np.arange(int(letters.sum())) - np.repeat(begins, letters)
    signs = codes[named].astype(np.uint64) << np.uint64(32) | (places + 1).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(signs * MIX), begins))


def _parts(text: str) -> Iterator[str]:
    """A long text, divided at white space."""
    space, start = re.compile(r"\s"), 0
    while start < len(text):
        found = space.search(text, start + PART)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def word_runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` hashed words; none if there are fewer words."""
    count = len(words) - width + 1 if width else 0
    runs = np.zeros(max(0, count), np.uint64)
    for at in range(width if count > 0 else 0):
        runs = mixed(runs * MIX + words[at : at + count])
    return runs
