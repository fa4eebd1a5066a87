"""Hashed character n-grams of a text."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

# ASCII characters other than letters as spaces, all other bytes as they are.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def ngram_numbers(text: bytes, sizes: Sequence[int], bits: int) -> np.ndarray:
    """A number below ``2 ** bits`` for every run of ``sizes`` bytes, in no particular order.

    A-Z count as a-z, and any white space as one space, also before and after the text.
    """
    data = np.frombuffer(b" %b " % b" ".join(text.lower().split()), np.uint8).astype(np.uint32)
    found = []
    rolling = np.zeros(len(data) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        rolling = rolling[: len(data) - size + 1] * np.uint32(0x01000193) + data[size - 1:] + np.uint32(1)
        if size in sizes:
            mixed = (rolling ^ rolling >> np.uint32(15)) * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - bits))
        if len(rolling) < 2:
            break
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def has_letter(text: bytes | None) -> bool:
    """Whether any character is a letter of any script."""
    if not text:
        return False
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))
