"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.rows import add_columns

#: Split pattern that belongs to the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the split pattern runs from a visible character into a space, so cutting there changes nothing.
SAFE_CUT = re.compile(r"(?<=\S) ")
PIECE_CHARS = 100_000
#: White space too long for the split pattern, which looks ahead from each of its places.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@functools.cache
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (one base64 token and its rank per line), without special tokens."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, chars: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``chars`` characters that encode independently."""
    start = 0
    while len(text) - start > chars and (cut := SAFE_CUT.search(text, start + chars)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, ranks_path: str) -> list[int]:
    """Token ids of a text; none for null and empty texts.

    The split pattern takes white space before a word as one piece, less its last
    character, and white space at the end as a whole. Very long white space is cut
    out by that rule and encoded without the pattern.
    """
    encoder, text, start, ids = encoding(ranks_path), text or "", 0, []
    for gap in LONG_GAP.finditer(text):
        for piece in safe_pieces(text[start : gap.start()]):
            ids += encoder.encode_ordinary(piece)
        start = gap.end() - (gap.end() < len(text))
        ids += encoder._encode_single_piece(text[gap.start() : start])
    for piece in safe_pieces(text[start:]):
        ids += encoder.encode_ordinary(piece)
    return ids


def with_token_ids(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids``, the ids of each whole text (empty for null and empty texts).

    Text that looks like a special token is ordinary text. Every row keeps its
    other columns; a column named ``token_ids`` is replaced.
    """
    return add_columns(df, [text], "token_ids array<int>", lambda: lambda value: (encode(value, ranks_path),))


def with_decoded_bytes(df: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded``, the raw bytes that the ids stand for (empty for null).

    Bytes, not text: a cut list of ids may end inside a character.
    """
    decode = lambda value: (encoding(ranks_path).decode_bytes(value or []),)
    return add_columns(df, [ids], "decoded binary", lambda: decode)


def round_trip(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Encode each text, decode the ids, and keep the digests that prove both.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes); the text is dropped.
    """
    ids = with_token_ids(df, ranks_path, text).drop(text)
    both = with_decoded_bytes(ids, ranks_path)
    return both.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "ids_sha256": F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    ).drop("token_ids", "decoded")
