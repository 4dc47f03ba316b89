"""Look-ups in a written graph, and how close drugs are to a disease."""

from __future__ import annotations

import os
import shutil

import numpy as np
from linkgraph.plans import queries as q
from linkgraph.plans.lookup_job import find
from linkgraph.streaming.label_history import read_label_history, start_label_history


def walk_by_matrix(edges, disease, restart):
    ids = sorted({e for edge in edges for e in edge[:2]})
    joined = np.zeros((len(ids), len(ids)))
    for a, b, _ in edges:
        if a != b:
            joined[ids.index(a), ids.index(b)] = joined[ids.index(b), ids.index(a)] = 1
    home = np.array([float(i == disease) for i in ids])
    moves = joined / np.maximum(joined.sum(axis=0), 1)
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - (1 - restart) * moves, restart * home)))


def test_label_history_goes_on_after_a_stop(spark, small_dir, scratch_dir):
    arriving, history, progress = (os.path.join(scratch_dir, name) for name in ("arriving", "history", "progress"))
    spark.read.parquet(f"{small_dir}/term_lookups.parquet").repartition(2).write.parquet(os.path.join(scratch_dir, "given"))
    os.mkdir(arriving)
    parts = sorted(f for f in os.listdir(os.path.join(scratch_dir, "given")) if f.startswith("part-"))
    for part in parts:
        shutil.copy(os.path.join(scratch_dir, "given", part), arriving)
        for _ in range(2):  # the second run finds nothing new
            start_label_history(spark, arriving, history, progress).awaitTermination()
    want = q.label_history(spark, small_dir).collect()
    assert sorted(map(tuple, read_label_history(spark, history).collect()), key=str) == sorted(map(tuple, want), key=str)
    assert spark.read.parquet(history).count() == spark.read.parquet(f"{small_dir}/term_lookups.parquet").count()
