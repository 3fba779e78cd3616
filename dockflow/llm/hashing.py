"""Vectorised 64-bit hashes of the words of a text."""

from __future__ import annotations

import numpy as np

LOW_BITS = np.uint64(0xFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Odd multipliers for the places of a word's bytes; they repeat after 65,536 bytes.
PLACE_CODES = mix(np.arange(1, 65537, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs of ``data`` that begin at ``starts`` (ascending,
    the first at 0) and reach to the next start."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.append(starts, len(data)))
    places = (np.arange(len(data)) - np.repeat(starts, sizes)).astype(np.uint64) & LOW_BITS
    sums = np.add.reduceat(BYTE_CODES[data] * PLACE_CODES[places], starts)
    return mix(sums + sizes.astype(np.uint64))


def spaced_words(text: bytes, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``text`` that are not blank, where words start among them,
    and where those words start in ``text``. ``blank`` flags the 256 bytes."""
    data = np.frombuffer(text, np.uint8)
    inside = ~blank[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    return data[inside], np.flatnonzero(first[inside]), np.flatnonzero(first)


def flags(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = flags(b" \t\n\x0b\x0c\r")


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the white-space-separated words of a text, A-Z read as a-z."""
    data, starts, _ = spaced_words((text or "").encode().lower(), WHITE_SPACE)
    return span_hashes(data, starts)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words. A shorter text with
    words is one shingle; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    sums = np.full(count, size, np.uint64)
    for k in range(size):
        sums = mix(sums + words[k:k + count])
    return np.unique(sums)
