"""Words of a text, as a column expression and as hashes.

A word is a maximal run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return); text is UTF-8, so
no other character contains those bytes. ``bytes.split()`` cuts the same words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

BLANKS = " \t\n\x0b\x0c\r"

_BLANK_BYTES = re.compile(rb"[\x20\x09-\x0D]")
_SLICE = 1 << 20
# Odd numbers, so that no part of a word's hash is lost in a window's.
_BASES = (0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15)


def as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """The values of a string column in UTF-8."""
    return column.cast(pa.large_binary()).to_pylist()


def text_slices(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces of about a megabyte, cut at white space."""
    start = 0
    while start < len(text):
        cut = _BLANK_BYTES.search(text, start + _SLICE)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """Two 64-bit hashes of every word, in order: the halves of its XXH3-128."""
    halves = [np.frombuffer(b"".join(map(xxh3_128_digest, piece.split())), np.uint64).reshape(-1, 2)
              for piece in text_slices(text)]
    return np.concatenate(halves) if halves else np.zeros((0, 2), np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Two hashes of every window of ``size`` consecutive words, one from each half; none if there are fewer words."""
    count = max(0, len(words) - size + 1)
    mixed = np.zeros((count, 2), np.uint64)
    for half, base in enumerate(_BASES):
        sums = mixed[:, half]
        for at in range(size if count else 0):
            sums *= np.uint64(base)
            sums += words[at:at + count, half]
        sums ^= sums >> np.uint64(32)
        sums *= np.uint64(0xFF51AFD7ED558CCD)
        sums ^= sums >> np.uint64(29)
    return mixed


def text_words(text: Column) -> Column:
    """The words of a text; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))
