"""Clusters and hard negatives against plain loops over all vectors."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from linkgraph.llm import hard_negatives as mining
from linkgraph.llm.hard_negatives import hard_negatives
from linkgraph.llm.vector_clusters import cluster_vectors, embedding_clusters

NAN = float("nan")
#: Made-up vectors that can't be used.
ODD = [(900, None, 1), (901, [NAN] * 4, 1), (902, [None, 1.0, 1.0, 1.0], 1), (903, [], 1), (904, [float("inf")] * 4, 2), (905, [1e300] * 4, 2)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def floors(vector):
    return [math.floor(256 * x) for x in vector]


def clusters_by_loops(vectors, k, rounds, seed):
    order = sorted((i for i, _ in vectors if i is not None), key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    known = dict(vectors)
    centroids = [known[i] for i in order[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in vectors:
            own[near(v)[1]].append(v)
        centroids = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    found = [(i, *reversed(near(v))) for i, v in vectors]
    inertia = [sum(d for _, c, d in found if c == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, inertia[c], sum(inertia), digest[c]) for i, c, d in found), key=str)


def test_clusters_match_loops(spark):
    pick = random.Random(1)
    data = [(i, [pick.choice([0.0, 0.5, -0.25, pick.random()]) for _ in range(4)], 0) for i in range(300)]
    data += [(i, [0.5] * 4, 0) for i in range(300, 400)] + [(None, [0.1] * 4, None), (7000, [1.0] * 3, 0)]
    frame = spark.createDataFrame([*data, *ODD], SCHEMA).withColumns({"x": F.lit(1), "cluster": F.lit("a")}).repartition(5)
    usable = [(i, floors(v)) for i, v, _ in data if len(v) == 4]
    for k, rounds in ((7, 5), (1, 1), (3, 0)):
        assert sorted(map(tuple, cluster_vectors(frame, k, rounds, 4, 9).collect()), key=str) == clusters_by_loops(usable, k, rounds, 9)
    assert cluster_vectors(frame.limit(0), 7, dims=4).count() == 0
    few = cluster_vectors(frame.where("vec_id < 3"), 7, dims=4).collect()
    assert {r["distance"] for r in few} == {0} and len(few) == 3


def test_given_embeddings_match_loops(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    usable = [(r["vec_id"], floors(r["embedding"])) for r in rows if r["embedding"] and len(r["embedding"]) == 64]
    assert sorted(map(tuple, embedding_clusters(spark, small_dir).collect()), key=str) == clusters_by_loops(usable, 40, 5, 2)


def negatives_by_loops(rows, is_anchor, positives=5, negatives=3):
    out = []
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, v, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-dot(v, w), i, other) for i, w, other in rows if i != anchor and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i, _) in enumerate(fitting[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [None, (20, 7, 5)])
def test_negatives_match_loops(spark, monkeypatch, sizes):
    """Also with cells so small that the rows are spread over many."""
    if sizes:
        for name, size in zip(("ROWS", "ANCHORS", "TOGETHER"), sizes):
            monkeypatch.setattr(mining, name, size)
    pick, data = random.Random(4), []
    centers = [[pick.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    for i in range(160):
        data.append((i, [x + pick.gauss(0, 0.1) for x in pick.choice(centers)], pick.randint(0, 3)))
    data += [(i, centers[0], i % 2) for i in range(200, 240)] + [(i, [0.0] * 20, 1) for i in range(250, 254)] + [(260, [0.5] * 3, 1), (265, [0.4] * 3, 1), (266, [0.3] * 3, 2)]
    frame = spark.createDataFrame([*data, *data[:9], *ODD, (None, centers[0], 1), (270, centers[0], None)], SCHEMA).withColumns({"id": F.lit("a"), "row": F.lit(1)})
    want = negatives_by_loops([(i, floors(v), label) for i, v, label in data], lambda i: i % 5 == 0)
    assert len(want) > 300
    assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 5 == 0).collect())) == want
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == hard_negatives(frame, F.lit(False)).count() == 0


def test_given_negatives_match_loops(spark, small_dir):
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    rows = [(r["vec_id"], floors(r["embedding"]), r["label"]) for r in vectors.collect() if r["embedding"] and r["label"] is not None]
    want = negatives_by_loops(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == want
