"""Byte-level BPE: text to token ids and back, without regular expressions in the splitter."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Pieces whose ids are remembered, and their greatest length; beyond that number the memory of a task starts anew.
CACHED_PIECES = 100_000
CACHED_LENGTH = 64


@lru_cache(1)
def code_classes() -> np.ndarray:
    """The class of each code point, as the tokenizer library's own patterns see it."""
    import tiktoken

    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        for begin in range(0, 0x110000, 0x800):
            if begin != 0xD800:  # surrogates
                text = "".join(map(chr, range(begin, begin + 0x800)))
                table[list(map(ord, bytes(found.encode_ordinary(text)).decode()))] = kind
    return table


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of a text start: contractions, and runs of letters, numbers or other characters with one space before.

    Scanned from left to right, a piece ends where a small state machine changes its state. Its transitions forget all but the
    last three characters, so their composition is known at every position at once: comparisons of shifted class arrays.
    """
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = code_classes()[code]
    start = np.ones(len(code), bool)
    start[1:] = kind[1:] != kind[:-1]
    # The last white space before other text stands alone, or leads the next piece if it is a plain space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    start[last] = True
    start[last[code[last] == 32] + 1] = False
    for at in np.flatnonzero((code == 39) & start):  # '
        after = text[at + 1 : at + 3]
        size = 2 if after[:1] in ("s", "t", "m", "d") else 3 if after in ("re", "ve", "ll") else 0
        if size:
            start[at + 1 : at + size] = False
            start[at + size : at + size + 1] = True
    return np.flatnonzero(start)


@lru_cache(2)
def merger(ranks_path: str):
    """The library's own merging of bytes by rank, for one piece at a time: its pattern takes any text as a whole."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})


class Pieces(dict):
    """The ids of each piece seen so far; a new one is merged, and remembered if it is short."""

    def __init__(self, ranks_path: str):
        super().__init__()
        self.merge = merger(ranks_path).encode_ordinary

    def __missing__(self, piece: str) -> list[int]:
        ids = self.merge(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def of(self, text: str) -> tuple[list[int], list[list[int]]]:
        """Where the pieces of ``text`` start, and the ids of each."""
        at = piece_starts(text).tolist()
        return at, list(map(self.__getitem__, map(text.__getitem__, map(slice, at, [*at[1:], len(text)]))))


def encode(docs: DataFrame, ranks_path: str, offsets: bool = False) -> DataFrame:
    """The columns of ``docs`` and ``ids`` (array of token ids of ``text``; empty for a null or empty text).

    ``ranks_path`` names a file of lines "base64-token rank" that every executor can open. ``ids`` replaces a column of that name.
    With ``offsets`` there are also ``starts``, the character where each piece of the text starts, and ``first_ids``, the place in
    ``ids`` where its tokens start; ``decode`` finds a part of a text by them.
    """
    kind = "ids array<int>, starts array<int>, first_ids array<int>" if offsets else "array<int>"

    @F.pandas_udf(kind)
    def coded(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces(ranks_path)
        for texts in frames:
            out = []
            for text in texts:
                if not text:
                    out.append((np.empty(0, np.int32),) * 3)
                    continue
                at, found = pieces.of(text)
                places = (np.array(at, np.int32), np.cumsum([0, *map(len, found[:-1])], dtype=np.int32)) if offsets else ()
                out.append((np.fromiter(chain.from_iterable(found), np.int32), *places))
            columns = [pd.Series([row[k] for row in out], dtype=object) for k in range(3 if offsets else 1)]
            yield pd.DataFrame(dict(zip(("ids", "starts", "first_ids"), columns))) if offsets else columns[0]

    if not offsets:
        return docs.withColumn("ids", coded("text"))
    return docs.withColumn("_coded", coded("text")).withColumns({c: F.col(f"_coded.{c}") for c in ("ids", "starts", "first_ids")}).drop("_coded")


def decode(tokens: DataFrame, ranks_path: str, part: tuple[int, int] | None = None) -> DataFrame:
    """The columns of ``tokens`` and ``decoded``: the bytes of ``ids`` (array of token ids; none for null).

    ``part`` = (begin, end) asks for these characters of each text only, counted from 0, without end. It needs the offsets of
    ``encode``; only the tokens of the pieces that hold the part are decoded.
    """
    if part is not None and not 0 <= part[0] <= part[1]:
        raise ValueError(f"not a part of a text: {part}")

    @F.pandas_udf("binary")
    def data(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoded = merger(ranks_path).decode_bytes
        for frame in frames:
            yield pd.Series([decoded(ids.tolist()) if ids is not None else b"" for ids in frame], dtype=object)

    if part is None:
        return tokens.withColumn("decoded", data(F.col("ids")))
    begin, end = map(F.lit, part)
    # Pieces before the part's first one, and up to its last one.
    before = F.greatest(F.size(F.filter("starts", lambda s: s <= begin)) - 1, F.lit(0))
    until = F.size(F.filter("starts", lambda s: s < end))
    first = F.coalesce(F.get("first_ids", before), F.lit(0))
    some = F.slice("ids", first + 1, F.greatest(F.coalesce(F.get("first_ids", until), F.size("ids")) - first, F.lit(0)))
    text = F.decode(data(some), "UTF-8")
    cut = F.substring(text, begin - F.coalesce(F.get("starts", before), F.lit(0)) + 1, end - begin)
    return tokens.withColumn("decoded", F.coalesce(F.encode(cut, "UTF-8"), F.lit(b"")))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The columns of ``docs``, n_tokens, and digests of the token ids of ``text`` and of the bytes decoded from them.

    Ids and bytes stay in the task that makes them, one text at a time. A null or empty text has no tokens. ``ids_sha256`` is taken from
    the decimal ids, joined by commas. The new columns replace those of the same name.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces, decoded = Pieces(ranks_path), merger(ranks_path).decode_bytes
        for texts in frames:
            out = []
            for text in texts:
                ids = list(chain.from_iterable(pieces.of(text)[1])) if text else []
                out.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(decoded(ids)).hexdigest()))
            yield pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = {c: F.col(f"_digests.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")}
    return docs.withColumn("_digests", digests("text")).withColumns(found).drop("_digests")


def byte_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document the number of its tokens, and digests of the ids and of the text decoded from them."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, ranks_path).drop("text")
