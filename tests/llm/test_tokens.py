"""Token ids against the tokenizer libraries, and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from linkgraph.llm.byte_bpe import byte_tokens, decode, encode
from linkgraph.llm.token_files import pack, read_checksums, read_tokens, token_file_digests, unpack, write_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_library(path):
    """The tokenizer library with its own splitting."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture()
def odd_texts(prose):
    pick = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'t", "a", "Z", "é", "9", "½", "!", "...", "\u00a0", "\u3000", "漢", "😀", "\u0301", "<|endoftext|>", "\x1c", "Σ"]
    made = ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(1500)]
    return [*made, "", None, "x" * 3000, " " * 500, "\n'stop 's' it''s", prose(3000, 1)]


def test_byte_tokens_equal_the_library(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = byte_library(path)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    for row in decode(encode(docs, path), path).collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or ""), repr(row["text"])
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert encode(docs.limit(0), path).count() == 0


def test_very_long_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    long = ["".join(random.Random(2).choices("abcdefgh", k=1_000_000)), "=" * 300_000 + "1" * 300_000, " " * 1_000_000]
    rows = decode(encode(spark.createDataFrame([(t,) for t in long], "text string"), path), path).collect()
    assert all(bytes(r["decoded"]).decode() == r["text"] for r in rows)
    # The library's own pattern gives up on a million spaces.
    assert all(r["ids"] == byte_library(path).encode_ordinary(r["text"]) for r in rows if r["text"][0] != " ")


def test_parts_of_texts_are_decoded_by_offsets(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    tokens = encode(docs, path, offsets=True)
    assert [r["ids"] for r in tokens.collect()] == [r["ids"] for r in encode(docs, path).collect()]
    for begin, end in ((0, 4), (3, 9), (5, 5), (200, 10_000)):
        for row in decode(tokens, path, (begin, end)).collect():
            assert bytes(row["decoded"]).decode() == (row["text"] or "")[begin:end], (begin, end, row["text"])


def test_digests_of_byte_tokens(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = byte_library(path)
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    for row in byte_tokens(spark, small_dir).collect():
        ids = library.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def library_ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    return [[*e.ids, 2] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_blocks_round_trip():
    pick = np.random.default_rng(1)
    for high in (1, 2, 300, 49408, 2**32):
        for n in (1, 7, 4096):
            ids = pick.integers(0, high, n)
            ids[pick.random(n) < 0.03] = 2**32 - 1
            assert (unpack(pack(ids)) == ids).all()


def test_token_files_hold_the_library_ids(spark, odd_texts, scratch_dir):
    docs = spark.createDataFrame([(None, "no id"), *((7 * i, t) for i, t in enumerate(odd_texts))], "doc_id long, text string")
    write_tokens(docs.repartition(5), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, f"{scratch_dir}/tokens")
    rows = sorted(read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, *(7 * i for i in range(len(odd_texts)))]
    want = library_ids(["no id", *odd_texts])
    assert [r["ids"] for r in rows] == want
    assert read_tokens(spark, f"{scratch_dir}/tokens").count() == read_checksums(spark, f"{scratch_dir}/tokens").count() == len(rows)
    write_tokens(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, f"{scratch_dir}/none")
    assert read_tokens(spark, f"{scratch_dir}/none").count() == 0
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, want[:-1])]).tolist()


def test_token_file_digests(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    want, start = {}, 0
    for doc, ids in zip(docs, library_ids([d["text"] for d in docs])):
        want[doc["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_file_digests(spark, small_dir).collect()} == want
