"""Fingerprints of texts that compress alike.

A text is parsed as a Lempel-Ziv compressor would: each phrase is the shortest
piece that has not been a phrase before. Texts with common passages have common
phrases. A fingerprint holds the least hashes of a text's phrases; two of them
estimate the share of phrases that their texts have in common.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField

from trendlake.llm.arrow import add_columns

#: Least hashes in a fingerprint; an estimated likeness is then off by at most 0.045 (one standard error).
HASHES = 128
_DIGITS = 8  # hexadecimal digits of one hash


def dictionary_phrases(text: str, phrases: list[str] | None = None) -> list[str]:
    """The phrases of a parse from left to right; a known piece left over at the end adds none.

    ``phrases`` are those of the text's beginning, if it was parsed before.
    """
    found = list(phrases or ())
    known, start = set(found), sum(map(len, found))
    for end in range(start + 1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in known:
            known.add(phrase)
            found.append(phrase)
            start = end
    return found


def _common_start(one: str, other: str) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[low:middle] == other[low:middle] else (low, middle - 1)
    return low


class Fingerprinter:
    """Fingerprints of texts; one that begins like the text before it goes on from that one's parse."""

    def __init__(self) -> None:
        self.last, self.phrases, self.hashes = "", [], np.empty(0, np.uint32)
        self.fingerprint = lru_cache(maxsize=16)(self._fingerprint)

    def _fingerprint(self, text: str) -> str:
        """The least different 32-bit hashes of the text's phrases, ascending, in hexadecimal; none for an empty text."""
        shared = _common_start(self.last, text)
        same = bisect_right(list(accumulate(map(len, self.phrases))), shared) if shared else 0
        phrases = dictionary_phrases(text, self.phrases[:same])
        new = np.array(phrases[same:], dtype=object)
        hashes = (pd.util.hash_array(new, categorize=False) >> np.uint64(32)).astype(np.uint32) if len(new) else self.hashes[:0]
        self.last, self.phrases, self.hashes = text, phrases, np.concatenate([self.hashes[:same], hashes])
        least = np.partition(self.hashes, 2 * HASHES)[: 2 * HASHES] if len(self.hashes) > 2 * HASHES else self.hashes
        return np.unique(least)[:HASHES].astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of common phrases, from 0 to 1, that two fingerprints tell; 1 if both are empty."""
    if one == other:
        return 1.0
    sides = [{f[i : i + _DIGITS] for i in range(0, len(f), _DIGITS)} for f in (one, other)]
    least = sorted(sides[0] | sides[1])[:HASHES]
    return sum(h in sides[0] and h in sides[1] for h in least) / len(least)


def add_fingerprints(texts: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """``texts`` with the fingerprint of each named text column under the name it maps to.

    A null text counts as empty; equal texts have equal fingerprints. Texts of
    one or neighbouring rows that are equal or begin alike are parsed once.
    ``keep`` names the columns to carry along, all by default.
    """

    def compute(*inputs: pa.Array) -> list[pa.Array]:
        rows, maker = zip(*[column.to_pylist() for column in inputs]), Fingerprinter()
        found = [[maker.fingerprint(text or "") for text in row] for row in rows]
        return [pa.array(column, pa.string()) for column in zip(*found)]

    return add_columns(texts, list(columns), [StructField(c, StringType()) for c in columns.values()], compute, keep)


def add_likeness(prints: DataFrame, pairs: dict[str, tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """``prints`` with the likeness of each pair of fingerprint columns under its name; null if one is null."""

    def compute(*inputs: pa.Array) -> list[pa.Array]:
        columns = [column.to_pylist() for column in inputs]
        sides = zip(columns[::2], columns[1::2])
        return [pa.array([None if None in p else likeness(*p) for p in zip(*side)], pa.float64()) for side in sides]

    outputs = [StructField(name, DoubleType()) for name in pairs]
    return add_columns(prints, [side for pair in pairs.values() for side in pair], outputs, compute, keep)
