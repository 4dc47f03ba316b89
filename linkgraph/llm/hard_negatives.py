"""Hard negatives: for chosen vectors, rows of other labels that score somewhat less than rows of their own label.

Rows and anchors are dealt into the cells of a grid, and each cell searches its rows for its anchors. A search has a threshold that
falls until enough rows are found, so most pairs are given up after their first dimensions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.vector_clusters import matrix, whole
from linkgraph.sinks.shared import saved

#: Rows and anchors of a cell.
ROWS = 16_384
ANCHORS = 4096
#: Anchors that are searched for at once, and dimensions that are added at once.
TOGETHER = 64
STEP = 8
#: A search starts at this share of the highest score possible. Each time it comes up short the share is halved, until it is below LAST.
FIRST, LAST = 0.6, 0.1


class Postings:
    """An inverted index of whole-number vectors, by groups of dimensions; those that vary most come first."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
        self.rows, self.rest = self.turned(rows)

    def turned(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors in the order of the index, and the length of what remains of each from every group of dimensions on."""
        vectors = vectors[:, self.order]
        tails = np.sqrt(np.square(vectors)[:, ::-1].cumsum(axis=1)[:, ::-1][:, ::STEP])
        return vectors, np.column_stack([tails, np.zeros(len(vectors))])

    def at_least(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of each pair with a score of the anchor's ``least`` or more."""
        anchors, anchor_rest = self.turned(anchors)
        groups = self.rest.shape[1] - 1
        # The last dimensions of a row are left out of the index if they can't reach any threshold alone.
        indexed = np.minimum((self.rest * anchor_rest[:, 0].max() + 1 >= least.min()).sum(axis=1), groups)
        turn = np.argsort(-indexed, kind="stable")
        indexed = indexed[turn]
        score = np.zeros((len(anchors), len(turn)))
        for group in range(groups):
            rows = turn[: np.searchsorted(-indexed, -group)]
            part = slice(group * STEP, (group + 1) * STEP)
            score[:, : len(rows)] += anchors[:, part] @ self.rows[rows, part].T
        # What is left out adds no more than the product of the remaining lengths; 1 is for their rounding.
        i, j = np.nonzero(score + anchor_rest[:, indexed] * self.rest[turn, indexed] + 1 >= least[:, None])
        short, score, j = indexed[j] < groups, score[i, j], turn[j]
        for begin in range(0, len(i), 100_000):
            part = slice(begin, begin + 100_000)
            a, b = i[part][short[part]], j[part][short[part]]
            score[part][short[part]] = np.einsum("ij,ij->i", anchors[a], self.rows[b])
        on = score >= least[i]
        return i[on], j[on], score[on]


def best_in_windows(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int):
    """(anchor, window, row, score) of the ``wanted`` best rows in each window of an anchor: scores from ``low`` to ``high``.

    Higher scores come first, then smaller ids. ``low`` and ``high`` have a row for each anchor; a window with low > high is empty.
    """
    index, found = Postings(rows), [np.zeros((4, 0))]
    highest = np.sqrt(np.square(anchors).sum(axis=1)) * index.rest[:, 0].max()
    lowest = np.where(low <= high, low, np.inf).min(axis=1)
    for begin in range(0, len(anchors), TOGETHER):
        todo = begin + np.flatnonzero(lowest[begin : begin + TOGETHER] < np.inf)
        share = FIRST
        while len(todo):
            least = np.maximum(share * highest[todo] if share > LAST else -np.inf, lowest[todo])
            i, j, score = index.at_least(anchors[todo], least)
            order = np.lexsort((ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            done, held = np.ones(len(todo), bool), []
            for window in range(low.shape[1]):
                a, b = low[todo, window], high[todo, window]
                on = np.flatnonzero((score >= a[i]) & (score <= b[i]))
                n = np.bincount(i[on], minlength=len(todo))
                place = np.arange(len(on)) - np.repeat(np.cumsum(n) - n, n)
                held.append((window, on[place < wanted]))
                done &= (n >= wanted) | (least <= a) | (a > b)
            for window, on in held:
                on = on[done[i[on]]]
                found.append(np.stack([todo[i[on]], np.full(len(on), window), j[on], score[on]]))
            todo, share = todo[~done], share / 2
    return np.concatenate(found, axis=1).astype(np.int64)


def search(anchors: DataFrame, rows: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """(same, low, high, id, score): the ``wanted`` best rows in each window of an anchor, with its label or with others.

    ``anchors``: same (a name), label, x, windows (array of low and high); ``rows``: id, label, x.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    down, across = max(1, math.ceil(n_anchors / ANCHORS)), max(1, math.ceil(n_rows / ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    cells = anchors.select("same", F.lit(None).cast("long").alias("id"), "label", "x", "windows", dealt("same", down).alias("row"), every(across).alias("col"))
    cells = cells.union(rows.select(F.lit(None), "id", "label", "x", F.lit(None), every(down), dealt("id", across)))

    def run(cell: pa.Table) -> pa.Table:
        is_row = cell.column("id").is_valid().to_numpy()
        x, label = matrix(cell, "x").astype(float), cell.column("label").to_numpy()
        ids = cell.column("id").fill_null(0).to_numpy()
        names, windows = cell.column("same").to_pylist(), cell.column("windows").to_pylist()
        out = []
        for own in np.unique(label[~is_row]):
            asked = np.flatnonzero(~is_row & (label == own))
            given = np.flatnonzero(is_row & ((label == own) == same_label))
            if not len(given):
                continue
            limits = np.full((2, len(asked), max(len(windows[a]) for a in asked)), [[[np.inf]], [[-np.inf]]])
            for place, a in enumerate(asked):
                limits[:, place, : len(windows[a])] = np.array([(w["low"], w["high"]) for w in windows[a]], float).T
            for place, window, row, score in best_in_windows(x[asked], x[given], ids[given], *limits, wanted).T.tolist():
                name = asked[place]
                out.append((names[name], windows[name][window]["low"], windows[name][window]["high"], ids[given[row]], score))
        columns = zip(*out) if out else [[]] * 5
        types = (pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.int64())
        return pa.table({name: pa.array(list(c), t) for name, c, t in zip(("same", "low", "high", "id", "score"), columns, types)})

    found = cells.groupBy(F.size("x"), "row", "col").applyInArrow(run, "same string, low double, high double, id long, score long")
    best = Window.partitionBy("same", "low", "high").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and each of its positives.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and ``label`` (a whole number); ``is_anchor`` is a condition on
    them. Components are rounded down as in ``whole``. A row's score is its inner product with the anchor; higher scores come
    first, then smaller ids. Positives are the best ``positives`` other rows with the anchor's label. Negatives are the best
    ``negatives`` rows of other labels whose score is from ``low`` to ``high`` per cent of the positive's.

    Rows with a null id or label, an empty vector, or one that ``whole`` can't take have no part. Of rows that share an id, the one with
    the smallest label and vector counts. Vectors of different lengths are never compared. A negative positive score has no negatives.

    Of equal vectors with the same label only the smallest ids can be chosen, and anchors among them have the same neighbours. So a
    group of copies is searched once, with a few of its rows. All other rows are searched for each anchor.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), whole("embedding").alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(x) > 0")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("r")).select("id", "r.*")
    rows = saved(rows.withColumn("same", F.sha2(F.concat_ws(",", "label", F.col("x").cast("array<string>")), 256)))
    first = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    few = saved(rows.withColumn("place", first).where(F.col("place") <= max(positives + 1, negatives)).select("id", "label", "x"))
    anchors = rows.where("anchor").select("id", "same")
    kinds = saved(rows.where("anchor").groupBy("same").agg(F.min(F.struct("id", "label", "x")).alias("r")).select("same", "r.label", "r.x"))

    anything = F.expr("array(named_struct('low', double('-infinity'), 'high', double('infinity')))")
    # One more than asked for, as an anchor finds itself.
    own = saved(search(kinds.withColumn("windows", anything), few, True, positives + 1).select("same", "id", "score"))
    window = F.struct((F.col("score") * low / 100).alias("low"), (F.col("score") * high / 100).alias("high"))
    asked = own.where("score >= 0").groupBy("same").agg(F.collect_set(window).alias("windows"))
    others = search(kinds.join(asked, "same"), few, False, negatives)
    others = others.groupBy("same", "low", "high").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("negatives"))
    chosen = own.withColumns({"low": window["low"], "high": window["high"]}).join(others, ["same", "low", "high"], "left")
    chosen = chosen.groupBy("same").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "negatives"))).alias("chosen"))

    others_first = F.slice(F.filter("chosen", lambda c: c["id"] != F.col("anchor_id")), 1, positives)
    pairs = anchors.withColumnRenamed("id", "anchor_id").join(chosen, "same").select("anchor_id", F.explode(others_first).alias("p"))
    return pairs.select("anchor_id", "p", F.explode("p.negatives").alias("n")).select(
        "anchor_id",
        F.col("p.id").alias("positive_id"),
        F.col("n.place").alias("rank"),
        F.col("n.id").alias("negative_id"),
        (-F.col("p.order")).alias("positive_score"),
        F.col("n.score").alias("negative_score"),
    )
