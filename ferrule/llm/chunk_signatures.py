"""Fingerprints that stay alike when a text is edited, by context-triggered chunks.

A rolling hash over the last few characters decides where a chunk ends, so an edit moves
only the boundaries near it.  The hashes of a text's chunks, in order, are its signature.
A fingerprint holds two of them, one at the chunk size that suits the text's length and
one at twice that size, so that texts of up to about twice the length can be compared.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

WINDOW = 7
CHUNKS = 64
SMALLEST_CHUNK = 4
LONGEST_CHUNKS = 8

_BLOCK = 1 << 20
_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_PAIRS = [a + b for a in _SIGNS for b in _SIGNS]


def _boundaries(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of chunks of about ``size`` characters, a power of two, and of twice that size."""
    ends = []
    for start in range(0, len(text), _BLOCK):
        lead = min(start, WINDOW - 1)
        signs = np.frombuffer(text[start - lead:start + _BLOCK].encode("utf-32-le"), dtype=np.uint32)
        rolling = np.zeros(len(signs), dtype=np.uint32)
        for back in range(min(WINDOW, len(signs))):
            rolling[back:] += signs[:len(signs) - back] * np.uint32(pow(0x9E3779B1, back + 1, 1 << 32))
        rolling = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        rolling ^= rolling >> np.uint32(13)
        found = np.flatnonzero(rolling[lead:] & np.uint32(size - 1) == 0)
        ends.append(np.stack([found + start + 1, rolling[lead:][found] & np.uint32(2 * size - 1)]))
    ends, rest = np.concatenate(ends, axis=1)
    return ends, ends[rest == 0]


def _signature(text: str, ends: np.ndarray, longest: int) -> str:
    hashes, start = [], 0
    for end in [*ends.tolist(), len(text)]:
        while start < end:
            stop = min(end, start + longest)
            hashes.append(_PAIRS[crc32(text[start:stop].encode()) & 4095])
            start = stop
    return "".join(hashes)


def text_fingerprint(text: str | None) -> str:
    """``<chunk size>:<signature>:<signature at twice the size>``; a null text counts as empty."""
    text = text or ""
    if not text:
        return f"{SMALLEST_CHUNK}::"
    size = max(SMALLEST_CHUNK, 1 << max(0, (len(text) // CHUNKS).bit_length() - 1))
    fine, coarse = _boundaries(text, size)
    return f"{size}:{_signature(text, fine, LONGEST_CHUNKS * size)}:{_signature(text, coarse, 2 * LONGEST_CHUNKS * size)}"


def _kept_share(a: str, b: str) -> float:
    """1 less the edit distance of two signatures, by insertions and deletions, over their length.

    Bit ``i`` of ``open_places`` is 0 where the longest common subsequence with the first
    ``i + 1`` chunks of ``a`` grows.
    """
    a, b = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (a, b))
    places: dict[str, int] = {}
    for i, chunk in enumerate(a):
        places[chunk] = places.get(chunk, 0) | 1 << i
    everywhere = (1 << len(a)) - 1
    open_places = everywhere
    for chunk in b:
        hits = open_places & places.get(chunk, 0)
        open_places = (open_places + hits | open_places - hits) & everywhere
    return 2 * (len(a) - open_places.bit_count()) / (len(a) + len(b))


def fingerprint_likeness(a: str | None, b: str | None) -> float | None:
    """Likeness of two fingerprints, 0 to 1; equal ones give 1, an unknown one gives null.

    Signatures are compared at the smallest chunk size that both have; without a common
    size the texts differ more than twofold in length, and the likeness is 0.
    """
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (size_a, *signatures_a), (size_b, *signatures_b) = a.split(":"), b.split(":")
    known = dict(zip((int(size_a), 2 * int(size_a)), signatures_a, strict=True))
    common = [(size, known[size], s) for size, s in zip((int(size_b), 2 * int(size_b)), signatures_b, strict=True) if size in known]
    if not common:
        return 0.0
    _, own, other = min(common)
    return _kept_share(own, other) if own and other else 0.0


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a text column.  Equal texts have equal fingerprints; see ``text_fingerprint``."""
    return texts.map(text_fingerprint)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns; see ``fingerprint_likeness``."""
    return pd.Series([fingerprint_likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")
