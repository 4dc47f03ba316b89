"""Token ids of a corpus in files of patched frame-of-reference blocks.

A block holds up to BLOCK ids: its smallest id, a bit width that fits most ids less that minimum, the packed ids, and a list of
the ids that don't fit with their places. A row of the file holds the blocks of consecutive documents, an index of
where each block starts, and the documents' ids and sizes. Rows lie in Parquet files, so Spark writes them to any store, commits
them as a whole, and reads only what a filter on ``part`` and ``start`` leaves.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.sinks.shared import shared_folder

BLOCK = 4096
#: Share of a block's ids that the packed width must fit.
FITTING = 0.95
ROW_IDS = 1 << 18
HEADER = struct.Struct("<IIBI")
CACHED_WORDS = 200_000
ROWS = "part int, start long, n_ids long, doc_ids array<long>, sizes array<int>, block_starts array<int>, blocks binary"


def pack(ids: np.ndarray) -> bytes:
    """One block: number of ids, minimum, width, number of exceptions, packed ids, places and values of the exceptions."""
    low = int(ids.min())
    rest = (ids - low).astype(np.uint32)
    width = int(np.sort(rest)[int(FITTING * (len(rest) - 1))]).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32) & 1).astype(np.uint8)
    return HEADER.pack(len(ids), low, width, len(odd)) + np.packbits(bits).tobytes() + odd.astype("<u2").tobytes() + rest[odd].astype("<u4").tobytes()


def unpack(data: bytes) -> np.ndarray:
    n, low, width, odd = HEADER.unpack_from(data)
    at, end = HEADER.size, HEADER.size + (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, end - at, at), count=n * width).reshape(n, width)
    ids = bits.astype(np.uint32) @ (1 << np.arange(width, dtype=np.uint32)) if width else np.zeros(n, np.uint32)
    ids[np.frombuffer(data, "<u2", odd, end)] = np.frombuffer(data, "<u4", odd, end + 2 * odd)
    return (ids + np.uint32(low)).astype(np.uint32)


@lru_cache(1)
def tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


class Words(dict):
    """Ids of space-separated words, as packed 32-bit integers. The tokenizer drops white space and never joins across it, so each word is encoded once."""

    def __init__(self, path: str):
        super().__init__()
        self.path = path

    def learn(self, texts: list[list[str]]) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
        new = list({word for words in texts for word in words if word not in self})
        for begin in range(0, len(new), 10_000):
            some = new[begin : begin + 10_000]
            self.update(zip(some, (array("I", e.ids).tobytes() for e in tokenizer(self.path).encode_batch_fast(some, add_special_tokens=False))))


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Writes the token ids of ``docs`` (doc_id, text) to the new folder ``path``, in ascending order of doc_id.

    ``end_id`` follows each document; a null or empty text has only that. Rows without doc_id come first; rows with equal
    ids are ordered by text. ``tokenizer_path``: a tokenizer file whose pieces never span white space, which every executor can open.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, start, end = Words(tokenizer_path), TaskContext.get().partitionId(), 0, array("I", [end_id]).tobytes()
        owners, held, total = [], [], 0

        def row() -> pd.DataFrame:
            flat = np.concatenate(held)
            blocks = [pack(flat[i : i + BLOCK]) for i in range(0, len(flat), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks[:-1])])
            return pd.DataFrame([(part, start, total, owners, [len(x) for x in held], starts, b"".join(blocks))], columns=["part", "start", "n_ids", "doc_ids", "sizes", "block_starts", "blocks"])

        for frame in frames:
            known = [None if number is None else int(number) for number in frame["doc_id"]]
            texts = frame["text"].tolist()
            for begin in range(0, len(texts), 500):
                split = [(text or "").replace("\n", " ").split(" ") for text in texts[begin : begin + 500]]
                words.learn(split)
                for owner, own in zip(known[begin:], split):
                    held.append(np.frombuffer(b"".join(map(words.__getitem__, own)) + end, np.uint32))
                    owners.append(owner)
                    total += len(held[-1])
                    if total >= ROW_IDS:
                        yield row()
                        start += total
                        owners, held, total = [], [], 0
        if held:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("doc_id").cast("long").alias("key"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text").drop("key")
    ordered.mapInPandas(run, ROWS).write.parquet(path)


def documents_in(spark: SparkSession, path: str, columns: str, describe: Callable[[list[np.ndarray]], dict]) -> DataFrame:
    """(doc_id, start) and what ``describe`` makes of the ids of each document, from a folder of write_tokens."""
    rows = spark.read.schema(ROWS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                edges = [*row.block_starts, len(row.blocks)]
                flat = np.concatenate([unpack(row.blocks[a:b]) for a, b in zip(edges, edges[1:])])
                ends = np.cumsum(row.sizes)
                owners = pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64")
                yield pd.DataFrame({"doc_id": owners, "start": row.offset + row.start + ends - row.sizes} | describe(np.split(flat, ends[:-1])))

    # One number per file is sent to the readers, instead of the files' content to the numbers.
    return rows.join(F.broadcast(parts), "part").mapInPandas(run, f"doc_id long, start long, {columns}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) from a folder of write_tokens; start counts the ids of all documents before."""
    return documents_in(spark, path, "ids array<long>", lambda ids: {"ids": ids})


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) from a folder of write_tokens, to compare two sets of files without moving their ids.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    sums = lambda ids: {"n_tokens": list(map(len, ids)), "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]}
    return documents_in(spark, path, "n_tokens long, ids_crc32 long", sums)


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as token files, reads them back and returns each document's place, size and checksum."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_folder(spark)
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path, 2, path)
    return read_checksums(spark, path)
