"""Repeated byte strings and passages against brute force over all windows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from linkgraph.llm.byte_dedup import byte_dedup, remove_repeated_bytes
from linkgraph.llm.passage_dedup import passage_dedup, remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string, `first` int"


@pytest.fixture()
def texts(prose):
    base, shared = prose(150, 1), prose(60, 2)
    return {
        1: base,
        2: base,
        3: prose(40, 3) + " " + shared + " " + prose(40, 4),
        4: prose(10, 5) + "\n" + shared[5:] + "\t" + prose(30, 6),
        5: shared[:230] + prose(20, 7) + shared[150:],
        6: "a" * 450,
        7: "ab " * 90,
        8: "",
        9: None,
        10: "word",
        11: base[:100] + "X" + base[101:],
        12: prose(3000, 8) + shared,
        13: " \n " + shared + " ",
    }


def bytes_by_brute_force(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[s : s + length] for d in data.values() for s in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        cover = bytearray(len(d))
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                cover[s : s + length] = b"\1" * length
        kept = bytes(b for b, c in zip(d, cover) if not c)
        out[i] = (len(d), sum(cover), len(re.findall(b"\1+", bytes(cover))), hashlib.sha256(kept).hexdigest())
    return out


def passages_by_brute_force(texts, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][s : s + length]), i)
    out = {}
    for i, w in words.items():
        cover = [False] * len(w)
        for s in range(len(w) - length + 1):
            if first[tuple(w[s : s + length])] < i:
                cover[s : s + length] = [True] * length
        kept = " ".join(x for x, c in zip(w, cover) if not c)
        out[i] = (len(w), sum(cover), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.fixture()
def folder(spark, texts, scratch_dir):
    spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string").write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    return scratch_dir


def test_bytes_match_brute_force(spark, texts, folder):
    rows = {r[0]: tuple(r)[1:] for r in byte_dedup(spark, folder).collect()}
    assert rows == bytes_by_brute_force(texts, 200)


def test_passages_match_brute_force(spark, texts, folder):
    rows = {r[0]: tuple(r)[1:] for r in passage_dedup(spark, folder).collect()}
    assert rows == passages_by_brute_force(texts, 13)


def test_given_documents_match_brute_force(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    assert {r[0]: tuple(r)[1:] for r in byte_dedup(spark, small_dir).collect()} == bytes_by_brute_force(texts, 200)
    assert {r[0]: tuple(r)[1:] for r in passage_dedup(spark, small_dir).collect()} == passages_by_brute_force(texts, 13)


def test_odd_rows(spark, prose):
    text = prose(60, 1)
    docs = spark.createDataFrame([(1, text, "x", 7), (1, text, "x", 7), (None, text, "y", None), (2, None, None, 1)], SCHEMA)
    cut = {(r["doc_id"], r["first"]): bytes(r["kept"]) for r in remove_repeated_bytes(docs).collect()}
    assert cut == {(1, 7): b"", (None, None): text.encode(), (2, 1): b""}
    rest = {(r["doc_id"], r["kept"]): r["text"] for r in remove_repeated_passages(docs).collect()}
    assert rest == {(1, "x"): text, (None, "y"): text, (2, None): ""}
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
    assert remove_repeated_passages(docs.limit(0)).count() == 0
