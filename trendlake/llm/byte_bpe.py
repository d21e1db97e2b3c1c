"""Byte-level BPE through a SentencePiece model written from a rank file.

A rank file lists byte strings and their merge ranks. Every byte is mapped to
one character, every entry becomes a piece scored by its negative rank, and
the text is left as it is (identity normalisation), so that SentencePiece
merges in the same order as the ranks say. The text is split by the
vocabulary's pattern first and each match is encoded on its own.
"""

from __future__ import annotations

import base64
import gc
import re
import struct
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from trendlake.llm.arrow import add_columns, grouped

#: Characters with the Unicode property White_Space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the rank files.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: No match of PATTERN crosses the borders of these units.
UNITS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

_FIRST_CHAR = 0x100
_TO_CHARS = {b: _FIRST_CHAR + b for b in range(256)}
_MEMO_UNITS = 200_000
_GROUP_CHARS = 500_000


def read_ranks(path: str) -> list[bytes]:
    """The byte string of each rank; ranks must run from 0 without gaps."""
    ranks: dict[int, bytes] = {}
    for line in Path(path).read_bytes().splitlines():
        if line:
            token, rank = line.split()
            ranks[int(rank)] = base64.b64decode(token)
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece model (protocol buffer) whose piece ids are the ranks.

    The unknown piece, which a model must have, takes the id after the last
    rank; no text reaches it while all single bytes have ranks.
    """
    pieces = [
        _message(1, _message(1, _chars(t).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, t in enumerate(tokens)
    ]
    unknown = _message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, 2))
    trainer = _message(2, _number(3, 2) + _number(40, len(tokens)))
    # Names the identity rule; no dummy prefix, no trimming, no escaped spaces.
    normaliser = _message(3, _message(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5)))
    return b"".join(pieces) + unknown + trainer + normaliser


def _chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARS)


class ByteBpe:
    """Encodes texts to ranks; keeps the ids of frequent units."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.pattern = regex.compile(PATTERN)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(list(tokens)))
        alone = self.model.encode([_chars(t) for t in tokens], num_threads=1)
        # A match that is itself an entry is that entry, however merges would build it.
        self.whole = {tokens[i]: i for i, ids in enumerate(alone) if ids != [i]}
        self.memo: dict[str, bytes] = {}

    def _learn(self, units: set[str]) -> None:
        """Adds the packed ids of units to the memo, encoding their matches in one call."""
        split = {u: [m.encode() for m in self.pattern.findall(u)] for u in units}
        matches = list({m for ms in split.values() for m in ms})
        ids = self.model.encode([_chars(m) for m in matches], num_threads=1)
        packed = {m: array("i", i).tobytes() for m, i in zip(matches, ids, strict=True)}
        packed |= {m: struct.pack("=i", rank) for m, rank in self.whole.items() if m in packed}
        self.memo |= {u: b"".join(map(packed.__getitem__, ms)) for u, ms in split.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each whole text as packed 32-bit integers."""
        out: list[bytes] = []
        gc.disable()  # the many small objects made here form no cycles
        for group in grouped(texts, _GROUP_CHARS):
            units = [UNITS.findall(t) for t in group]
            if len(self.memo) > _MEMO_UNITS:
                self.memo = {}
            self._learn(set().union(*units).difference(self.memo))
            out += [b"".join(map(self.memo.__getitem__, us)) for us in units]
        gc.enable()
        return out


@lru_cache(maxsize=2)
def codec(tokens: tuple[bytes, ...]) -> ByteBpe:
    """One codec per Python worker and vocabulary."""
    return ByteBpe(tokens)


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    text: str = "text",
    output: str = "token_ids",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``output``.

    A null or empty text gives an empty array. Rows are independent: repeated
    rows give equal ids, an empty table an empty result, and a column that is
    already called ``output`` is replaced. A text is held by one task, in
    memory in proportion to its length.
    """
    tokens = tuple(read_ranks(rank_file))

    def compute(texts: pa.Array) -> list[pa.Array]:
        packed = codec(tokens).encode([t or "" for t in texts.to_pylist()])
        offsets = np.zeros(len(packed) + 1, dtype=np.int32)
        np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
        return [pa.ListArray.from_arrays(pa.array(offsets), values)]

    return add_columns(docs, [text], [StructField(output, ArrayType(IntegerType()))], compute, keep)


def decode_tokens(
    docs: DataFrame,
    rank_file: str,
    ids: str = "token_ids",
    output: str = "decoded",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the bytes that each array of token ids stands for.

    Ids need not end on a character's border, so the result is binary. A null
    array gives null, an empty one or one of nulls no bytes; an id outside the
    vocabulary is an error.
    """
    tokens = pa.array(read_ranks(rank_file), pa.binary())

    def compute(arrays: pa.Array) -> list[pa.Array]:
        borders = np.zeros(len(arrays) + 1, dtype=np.int32)
        np.cumsum(arrays.value_lengths().fill_null(0), out=borders[1:])
        parts = tokens.take(arrays.flatten()).fill_null(b"")
        rows = pa.ListArray.from_arrays(pa.array(borders), parts, mask=arrays.is_null())
        return [pc.binary_join(rows, b"")]

    return add_columns(docs, [ids], [StructField(output, BinaryType())], compute, keep)
