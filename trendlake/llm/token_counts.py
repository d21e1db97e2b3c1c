"""Token counts of whole texts, huge documents included.

The tokenizer drops white space and never merges across it, so the pieces
between white space can be counted once each and added up. Huge documents are
encoded by the tokenizer itself in overlapping chunks whose token offsets are
spliced where both chunks agree.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from trendlake.llm.arrow import add_columns, grouped

_MEMO_PIECES = 200_000
_GROUP_CHARS = 500_000
#: White space that bytes.split() knows too.
_SPACE = re.compile(r"[\t-\r ]")


class TokenCounter:
    """Counts tokens as the tokenizer's library gives them, without added tokens.

    ``chunk_chars`` is the length up to which a text is no huge document and
    the length of a chunk; ``overlap_chars`` is how far neighbouring chunks
    overlap at first.
    """

    def __init__(self, definition: str, chunk_chars: int = 65_536, overlap_chars: int = 256):
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self.memo: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each whole text."""
        out: list[int] = []
        for group in grouped(texts, _GROUP_CHARS):
            pieces = [[] if len(t) > self.chunk_chars else t.encode().split() for t in group]
            if len(self.memo) > _MEMO_PIECES:
                self.memo = {}
            new = list(set().union(*pieces).difference(self.memo))
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
            self.memo.update(zip(new, map(len, encoded), strict=True))
            for text, own in zip(group, pieces, strict=True):
                huge = len(text) > self.chunk_chars
                out.append(self._spliced(text) if huge else sum(map(self.memo.__getitem__, own)))
        return out

    def _spans(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        """Where each token of text[start:end] lies in the text."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(start + a, start + b) for a, b in encoding.offsets]

    def _spliced(self, text: str) -> int:
        """Counts chunk by chunk, changing over at a boundary that is the same in both chunks.

        A boundary is proven where white space ends just before a token that
        starts at the same place in both chunks: what stands before white
        space cannot change how the text after it is encoded. If an overlap
        has no such place, it is doubled, back to the start of the chunk before
        and forward to the end of the text if need be.
        """
        total, start = 0, 0
        end = min(len(text), self.chunk_chars)
        spans = self._spans(text, start, end)
        while end < len(text):
            overlap = self.overlap_chars
            while True:
                back = max(start, end - overlap)
                ahead = min(len(text), max(back + self.chunk_chars, end + overlap))
                following = self._spans(text, back, ahead)
                at = self._common_boundary(text, spans, following, back, end)
                if at is not None:
                    total += sum(a < at for a, _ in spans)
                    spans = [s for s in following if s[0] >= at]
                    start, end = at, ahead
                    break
                if back == start:  # the chunk has no boundary: it becomes longer
                    spans, end = following, ahead
                    break
                overlap *= 2
        return total + len(spans)

    @staticmethod
    def _common_boundary(text, before, after, back: int, end: int) -> int | None:
        """The last proven boundary inside the overlap text[back:end]."""
        starts = {a for a, _ in before if a > back}
        both = [a for a, _ in after if back < a < end and a in starts and _SPACE.match(text[a - 1])]
        return max(both, default=None)


@lru_cache(maxsize=2)
def counter(definition: str, chunk_chars: int, overlap_chars: int) -> TokenCounter:
    """One counter per Python worker and tokenizer."""
    return TokenCounter(definition, chunk_chars, overlap_chars)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    output: str = "n_tokens",
    keep: list[str] | None = None,
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``output``.

    ``tokenizer_file`` is a tokenizer definition (JSON) whose pre-tokenizer
    drops white space. A null or empty text has no tokens. Rows are
    independent: repeated rows give equal counts, an empty table an empty
    result, and a column that is already called ``output`` is replaced.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def compute(texts: pa.Array) -> list[pa.Array]:
        tokens = counter(definition, chunk_chars, overlap_chars)
        return [pa.array(tokens.count([t or "" for t in texts.to_pylist()]), pa.int64())]

    return add_columns(docs, [text], [StructField(output, LongType())], compute, keep)
