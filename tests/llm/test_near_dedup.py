"""Near-duplicate texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from linkgraph.operators.components import components
from linkgraph.llm.embedding_dedup import embedding_dedup, near_vectors
from linkgraph.llm.near_dedup import near_dedup, near_duplicates


def reached(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def texts_by_brute_force(texts, size, percent):
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    ids = sorted(i for i in sets if sets[i])
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[k + 1 :]
        if 4 * len(sets[a]) <= 5 * len(sets[b]) <= 7 * len(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    group = reached(list(sets), links)
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_components(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(pick.randint(200, 300), pick.randint(200, 300)) for _ in range(60)]
    rows = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    want = reached({i for x in links for i in x}, links)
    assert rows == {i: c for i, c in want.items() if i in rows}
    assert all(a == b for a, b in links if a not in rows)


def test_near_duplicates_match_brute_force(spark, prose):
    pick, texts = random.Random(1), {}
    for base in range(12):
        words = prose(pick.choice([3, 6, 12, 80, 400]), base).split()
        for _ in range(12):
            changed = [w if pick.random() > 0.04 else "new" + str(pick.random()) for w in words]
            texts[len(texts)] = " ".join(changed).upper() if pick.random() < 0.2 else " ".join(changed)
    texts |= {1000: "", 1001: None, 1002: "one", 1003: "One", 1004: " \n"}
    texts = {i: re.sub("[ÉSS]", "s", t) if t else t for i, t in texts.items()}
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2, 80).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == texts_by_brute_force(texts, 2, 80)


def test_given_documents_match_brute_force(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    assert {r[0]: tuple(r)[1:] for r in near_dedup(spark, small_dir).collect()} == texts_by_brute_force(texts, 2, 80)


def test_odd_documents(spark, prose):
    text = prose(30, 1)
    docs = spark.createDataFrame([(4, text, 1), (4, text, 2), (None, text, 3), (2, None, 4), (7, text, 5)], "doc_id long, text string, band int")
    rows = sorted(near_duplicates(docs).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in rows] == [(2, 2, True), (4, 4, True), (4, 4, True), (7, 4, False), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_stay_as_many(spark, prose):
    """Two near copies, five rows each, and an id with another text."""
    words = prose(60, 3).split()
    data = [(1, " ".join(words))] * 5 + [(2, " ".join([*words[:-1], "end"]))] * 5 + [(2, prose(60, 9)), (3, prose(60, 5))]
    found = near_duplicates(spark.createDataFrame(data, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) in ([(1, 1)] * 5 + [(2, 1)] * 6 + [(3, 3)], [(1, 1)] * 5 + [(2, 2)] * 6 + [(3, 3)])
    vectors = spark.createDataFrame([(1, [1.0, 0.0])] * 3 + [(2, [1.0, 0.1]), (4, None), (4, None)], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_vectors(vectors).collect())) == [(1, 3, 1, True)] * 3 + [(2, 3, 1, False)] + [(4, 0, 4, True)] * 2


def test_vectors_match_brute_force(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    good = {r["vec_id"]: np.array(r["embedding"], float) for r in rows if r["embedding"] and None not in r["embedding"]}
    good = {i: v / np.linalg.norm(v) for i, v in good.items() if np.isfinite(v).all() and v.any()}
    ids = list(good)
    near = np.stack([good[i] for i in ids])
    near = near @ near.T >= 0.9
    np.fill_diagonal(near, False)
    group = reached([r["vec_id"] for r in rows], [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    count = dict(zip(ids, near.sum(axis=1)))
    want = {i: (count.get(i, 0), group[i], group[i] == i) for i in group}
    assert {r[0]: tuple(r)[1:] for r in embedding_dedup(spark, small_dir).collect()} == want


def test_odd_vectors(spark):
    nan, big = float("nan"), 1e200
    data = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0]), (10, [big, big]), (11, [1.0, 1.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    rows = {r[0]: tuple(r)[1:] for r in near_vectors(vectors).collect()}
    alone = {i: (0, i, True) for i in (4, 5, 6, 7, 8, 9)}
    assert rows == alone | {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False), 10: (1, 10, True), 11: (1, 10, False), None: (0, None, True)}
    assert near_vectors(vectors.limit(0)).count() == 0


def test_lengths_with_one_distinct_vector(spark):
    judged = lambda data: {r[0]: tuple(r)[1:] for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    pair = {1: (1, 1, True), 2: (1, 1, False)}
    assert judged([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 2.0, 3.0])]) == pair | {3: (0, 3, True)}
    assert judged([(i, [1.0, 2.0, 3.0]) for i in (1, 2)]) == pair
    assert judged([(i, [1.0 * i, 2.0 * i, 3.0 * i]) for i in (1, 2)]) == pair
