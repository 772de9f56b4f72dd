"""Words of many texts as arrays of hashes, computed for a whole batch at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Characters of text turned into arrays at once.
PART = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def folded(digits: bool = True) -> np.ndarray:
    """For each code point the low 16 bits of its lower-case form if it is a letter (or digit), else 0."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha() or digits and char.isdecimal():
            table[point] = ord(char.lower()[0]) & 0xFFFF or 1
    return table


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_usual_powers = cache(_powers)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class Words(NamedTuple):
    """``hashes`` of words in order, the ``row`` each belongs to, and where it begins and ends in its part of text.

    ``prefixes`` has a row of hashes for each prefix length asked for.
    """

    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prefixes: np.ndarray


def points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def split_words(rows: list[int], texts: list[str], prefixes: tuple[int, ...] = ()) -> Words:
    """Words are runs of letters and digits, compared in lower case."""
    joined = points("\n".join([*texts, ""]))
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    chars = folded()[joined]
    edge = np.diff(np.concatenate(([False], chars > 0)).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    powers = _usual_powers if len(chars) <= 2 * PART else _powers
    size = max(len(chars), 2 * PART)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(chars * powers(_BASE, size)[: len(chars)], dtype=np.uint64, out=sums[1:])
    owner = np.searchsorted(begins, start, "right") - 1
    back = powers(_INVERSE, size)[start]
    begun = [mixed((sums[np.minimum(start + n, end)] - sums[start]) * back + np.uint64(n)) for n in prefixes]
    return Words(
        mixed((sums[end] - sums[start]) * back),
        np.asarray(rows, np.int64)[owner],
        start - begins[owner],
        end - begins[owner],
        np.array(begun, np.uint64).reshape(len(prefixes), len(start)),
    )


def parts(texts: pa.Array, overlap: int = 0) -> Iterator[tuple[list[int], list[str], list[int]]]:
    """Row numbers, texts and offsets of about PART characters at a time; longer texts come in overlapping parts."""
    rows: list[int] = []
    held: list[str] = []
    offsets: list[int] = []
    size = 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        for at in range(0, max(1, len(text)), PART):
            piece = text[at : at + PART + overlap] if len(text) > PART else text
            if size + len(piece) > PART + overlap and rows:
                yield rows, held, offsets
                rows, held, offsets, size = [], [], [], 0
            rows.append(row)
            held.append(piece)
            offsets.append(at)
            size += len(piece)
    if rows:
        yield rows, held, offsets


