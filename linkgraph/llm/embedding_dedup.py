"""Near-duplicate embeddings: all pairs in tiles, most of them settled by their leading principal components."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.local_links import local_roots
from linkgraph.operators.components import components
from linkgraph.sinks.shared import saved

TILE = 4096
CHUNK = 256
#: Rotated products differ from the original ones by less than this.
ROUNDING = 1e-9


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` (unit vectors) with a cosine of ``least`` or more.

    Both are turned so that the leading coordinates vary most. The products of the first coordinates are summed; the rest can
    add no more than the product of the remaining lengths, and pairs that this leaves below ``least`` are done.
    """
    x, y = a @ axes, b @ axes
    steps = [s for s in (12, 24, 48, 96, 192, 384, 768) if s < x.shape[1]] + [x.shape[1]]
    rest_x, rest_y = ([np.sqrt(np.maximum(0, 1 - (v[:, :s] ** 2).sum(axis=1))) for s in steps] for v in (x, y))
    found = []
    for at in range(0, len(x), CHUNK):
        some = slice(at, at + CHUNK)
        bound = x[some, : steps[0]] @ y[:, : steps[0]].T
        left, right = np.nonzero(bound + np.outer(rest_x[0][some], rest_y[0]) >= least - ROUNDING)
        for begin in range(0, len(left), 100_000):
            i, j = left[begin : begin + 100_000], right[begin : begin + 100_000]
            total = bound[i, j]
            i = i + at
            for k in range(1, len(steps)):
                part = slice(steps[k - 1], steps[k])
                total = total + np.einsum("ij,ij->i", x[i, part], y[j, part])
                go = total + rest_x[k][i] * rest_y[k][j] >= least - ROUNDING
                i, j, total = i[go], j[go], total[go]
            near = np.abs(total - least) <= 2 * ROUNDING
            total[near] = np.einsum("ij,ij->i", a[i[near]], b[j[near]])
            found.append((i[total >= least], j[total >= least]))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.empty(0, int) for k in (0, 1))


def tile_links(axes: np.ndarray, least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the two blocks of a tile: per linked vector its links, and one vector that stands for those it reaches."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        v = np.stack(tile["v"])
        v = v / np.abs(v).max(axis=1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        ids, n, block = (tile[c].to_numpy() for c in ("id", "n", "block"))
        row, col = tile["row"].iloc[0], tile["col"].iloc[0]
        a, b = np.flatnonzero(block == row), np.flatnonzero(block == col)
        i, j = linked_pairs(v[a], v[b], axes, least)
        i, j = a[i], b[j]
        if row == col:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, n[j], len(v)) + np.bincount(j, n[i], len(v))
        on = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[on], "links": links[on].astype(np.int64), "root": ids[local_roots(i, j, len(v))[on]]})

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept): which vectors have a cosine of ``least`` or more, in double precision.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers). n_links counts the vectors linked
    directly; component_id is the smallest id reachable by links. A vector that is null, zero, or holds a null or
    non-finite component links with nothing; so does a row without vec_id, whose component_id is null and which is kept.
    Vectors of different lengths are never linked. Repeated rows are vectors of their own; rows that share an id, but not the vector, count the
    links of all its vectors.

    Equal vectors are collapsed first, so that a group of copies counts as one. All pairs of the rest are compared, in tiles
    of about TILE by TILE: the work grows with the square of the number of distinct vectors.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    fit = "vec_id IS NOT NULL AND v IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x <> 0)"
    fits = F.coalesce(F.expr(fit), F.lit(False))
    usable = rows.where(fits).select("vec_id", F.expr("transform(v, x -> x + 0.0D)").alias("v"))
    keyed = usable.withColumn("same", F.sha2(F.col("v").cast("string"), 256))
    classes = keyed.groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v"))
    classes = saved(classes.withColumn("largest", F.expr("array_max(transform(v, x -> abs(x)))")))
    member = saved(keyed.select("vec_id", "same").join(classes.select("same", "id", "n"), "same").select("vec_id", "id", "n"))

    found = None
    for (length,) in classes.select(F.size("v")).distinct().collect():
        own = classes.where(F.size("v") == length)
        distinct = own.count()
        blocks = math.ceil(distinct / TILE)
        axes = np.eye(length)
        if length > 1 and distinct > 1:  # a single vector has no variance
            scaled = own.select(array_to_vector(F.expr("transform(v, x -> x / largest)")).alias("x"))
            axes = PCA(k=length, inputCol="x", outputCol="y").fit(scaled).pc.toArray()

        tiles = (
            own.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .select("id", "n", "v", "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"))
        )
        part = tiles.groupBy("row", "col").applyInPandas(tile_links(axes, least), "id long, links long, root long")
        found = part if found is None else found.union(part)
    if found is None:
        linked = member.select("id", F.lit(0).alias("links"), F.col("id").alias("component"))
    else:
        found = saved(found)
        groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
        linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("component_id", "component"), "id")
    component = F.coalesce("component", "id")
    judged = member.join(linked, "id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
    return judged.union(rows.where(~fits).select("vec_id", F.lit(0).cast("long"), "vec_id", F.lit(True)))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
