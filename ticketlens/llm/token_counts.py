"""Token counts of whole texts under a sentencepiece BPE model, without building the tokens.

The model never merges across the point where a space follows another
character, so a text is a sequence of units (spaces and the word after them)
that are tokenized independently. Each different unit goes through the model
once, and its number of tokens is remembered. A chunk of a very long text is
summarised by the text before its first boundary, the tokens between its first
and last boundary, and the text after it; such summaries combine pairwise.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ticketlens.llm.rows import add_columns

CHUNK_CHARS = 1_000_000
UNITS = re.compile(" +[^ ]*")
BOUNDARY = re.compile("(?<=[^ ]) ")
#: The model writes a space as this character, so a text that holds it means a space.
SPACE_MARK = "▁"


class ChunkCount(NamedTuple):
    """Summary of a chunk: open text, tokens counted, open text.

    ``counted`` is None for a chunk without a boundary; all of it is in ``head``.
    """

    head: str
    counted: int | None
    tail: str


class TokenCounter:
    """Counts tokens unit by unit; the counts of up to ``most`` units are remembered."""

    def __init__(self, model_path: str, most: int = 400_000):
        self._model = SentencePieceProcessor(model_file=model_path)
        self._most = most
        self._counted: dict[str, int] = {}

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        """Number of tokens of the whole text; 0 for null and empty texts."""
        if not text:
            return 0
        text = " " + text.replace(SPACE_MARK, " ")
        if len(text) <= chunk_chars:
            return self._closed(text)
        maps = [self.count_chunk(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        return self._closed(maps[0].head) + (maps[0].counted or 0) + self._closed(maps[0].tail)

    def count_chunk(self, chunk: str) -> ChunkCount:
        first = BOUNDARY.search(chunk)
        if not first:
            return ChunkCount(chunk, None, "")
        visible = len(chunk.rstrip(" "))
        last = visible if visible < len(chunk) else len(chunk[: chunk.rindex(" ")].rstrip(" "))
        return ChunkCount(chunk[: first.start()], self._closed(chunk[first.start() : last]), chunk[last:])

    def compose(self, a: ChunkCount, b: ChunkCount) -> ChunkCount:
        if a.counted is None:
            return ChunkCount(a.head + b.head, b.counted, b.tail)
        if b.counted is None:
            return ChunkCount(a.head, a.counted, a.tail + b.head)
        return ChunkCount(a.head, a.counted + self._closed(a.tail + b.head) + b.counted, b.tail)

    def _closed(self, text: str) -> int:
        """Tokens of a stretch of complete units, each led by its spaces."""
        if not text:
            return 0
        units = text.split(" ")[1:]
        if "" in units:
            units = [unit[1:] for unit in UNITS.findall(text)]
        if len(self._counted) > self._most:
            self._counted.clear()
        counted, total = self._counted, 0
        for unit in units:
            n = counted.get(unit)
            if n is None:
                # the model puts one space before any text it is given
                n = counted[unit] = len(self._model.encode(unit)) if unit else self._lone_space()
            total += n
        return total

    def _lone_space(self) -> int:
        """A space with nothing after it: what it adds behind a word."""
        return len(self._model.encode("a ")) - len(self._model.encode("a"))


def with_token_counts(df: DataFrame, model_path: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """``df`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each text.

    Null and empty texts have 0 bytes and tokens. No begin or end tokens are
    counted. Every row keeps its place and its other columns; columns of the
    three names are replaced.
    """

    def make():
        counter = TokenCounter(model_path)

        def count(value: str | None) -> tuple[int, int, bool]:
            n = counter.count(value)
            return len((value or "").encode()), n, n > limit

        return count

    return add_columns(df, [text], "n_bytes bigint, n_tokens bigint, over_limit boolean", make)
