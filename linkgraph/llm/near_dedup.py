"""Near-duplicate documents by HyperMinHash signatures, banding and a check on the full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.local_links import local_roots
from linkgraph.llm.repeats import names
from linkgraph.operators.components import components
from linkgraph.sinks.shared import saved

BUCKETS = 256
#: Registers per band; 42 bands find a pair of similarity 0.8 with probability 0.999997.
BAND = 6
MANTISSA_BITS = 10
#: Two registers of different minima agree about so often (same leading zeros and mantissa).
CHANCE = 1 / (3 << MANTISSA_BITS)
#: An estimate is off by 0.025 at a similarity of 0.8; pairs are dropped unverified only if it is six times further away.
MARGIN = 0.15
SMALL_SET = 64
#: Documents of one bucket that are compared with each other at once.
BLOCK = 500

#: For each bucket, all buckets in a random order that starts with itself: an empty bucket borrows from the first that is filled.
ORDER = np.random.default_rng(7).random((BUCKETS, BUCKETS)) + 1
np.fill_diagonal(ORDER, 0)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct names of the ``size``-word shingles; a shorter text is one shingle, one without words none."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    return np.unique(names(pd.util.hash_array(np.array(words, dtype=object), categorize=False), {size})[size])


def registers(found: np.ndarray) -> bytes:
    """Per bucket the smallest name in it, as its number of leading zeros and the bits after them."""
    bucket = (found >> np.uint64(56)).astype(np.int64)
    head = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    fraction, exponent = np.frexp((found[head] << np.uint64(8)).astype(np.float64) + 1)
    kept = ((64 - exponent) << MANTISSA_BITS) + ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    donor = ORDER[:, bucket[head]].argmin(axis=1)
    return kept.astype(np.uint16)[donor].tobytes()


def signatures(docs: DataFrame, size: int) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text, text_id in zip(frame["doc_id"], frame["text"], frame["text_id"]):
                found = shingles(text, size)
                filled = len(found) > 0
                set_id = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if filled else None
                out.append((doc_id, text_id, len(found), set_id, registers(found) if filled else None))
            yield pd.DataFrame(out, columns=["doc_id", "text_id", "n_shingles", "set_id", "registers"])

    return docs.withColumn("text_id", F.xxhash64("text")).mapInPandas(run, "doc_id long, text_id long, n_shingles long, set_id binary, registers binary")


def one_per_id(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per doc_id; of ``repeated`` ids (doc_id, first) the row with the text that is named there."""
    several = rows.join(repeated, "doc_id").where("text_id = first").select(rows.columns).dropDuplicates(["doc_id"])
    return rows.join(repeated, "doc_id", "left_anti").union(several)


def verified(pairs: DataFrame, signed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar; only those with a fitting estimate are compared in full."""

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
        same = [np.mean(np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)) for x, y in zip(a, b)]
        return pd.Series((np.array(same, dtype=float) - CHANCE) / (1 - CHANCE))

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = shingles(x, size), shingles(y, size)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    def side(of: DataFrame, name: str, value: str) -> DataFrame:
        return of.select(F.col("doc_id").alias(name), F.col(value).alias(f"{value}_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in of.columns if c == "n_shingles"])

    likely = (
        pairs.join(side(signed, "a", "registers"), "a")
        .join(side(signed, "b", "registers"), "b")
        .where(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
        .withColumn("estimate", estimate("registers_a", "registers_b"))
        .where((F.col("estimate") >= percent / 100 - MARGIN) | (F.least("n_shingles_a", "n_shingles_b") < SMALL_SET))
        .select("a", "b")
    )
    return likely.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b").where(similar("text_a", "text_b")).select("a", "b")


def block_links(size: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the full sets of the ``strays`` of a block with all its rows; each linked row gets one that stands for its group."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(text, size) for text in block["text"]]
        n, ids = np.array([len(s) for s in sets]), block["doc_id"].to_numpy()
        known, code = np.unique(np.concatenate(sets), return_inverse=True)
        owner, ends = np.repeat(np.arange(len(sets)), n), np.cumsum(n)
        marked, left, right = np.zeros(len(known), bool), [], []
        for i in np.flatnonzero(block["stray"]):
            own = code[ends[i] - n[i] : ends[i]]
            marked[own] = True
            both = np.bincount(owner[marked[code]], minlength=len(sets))
            marked[own] = False
            near = np.flatnonzero(100 * both >= percent * (n + n[i] - both))
            left.append(np.full(len(near), i))
            right.append(near)
        root = local_roots(np.concatenate(left), np.concatenate(right), len(sets)) if left else np.arange(len(sets))
        on = np.flatnonzero(ids != ids[root])
        return pd.DataFrame({"a": ids[on], "b": ids[root[on]]})

    return compare


def missed_links(members: DataFrame, found: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) of documents that share a bucket (``members``: hub, doc_id) but not the component of its hub.

    The work is dealt out in blocks of about BLOCK strays and BLOCK members, so a large bucket is many tasks' work.
    """
    labels = found.withColumnRenamed("id", "doc_id")
    near = saved(members.select("hub", "doc_id").distinct().join(labels, "doc_id", "left").withColumn("part", F.coalesce("component_id", "doc_id")))
    main = near.where("doc_id = hub").select("hub", F.col("part").alias("main"))
    near = saved(near.join(saved(main), "hub").select("hub", "doc_id", (F.col("part") != F.col("main")).alias("stray")))
    sizes = near.groupBy("hub").agg(F.count_if("stray").alias("strays"), F.count("*").alias("n")).where("strays > 0 AND n > 2")
    sizes = saved(sizes.select("hub", F.ceil(F.col("strays") / BLOCK).alias("rows"), F.ceil(F.col("n") / BLOCK).alias("cols")))
    placed = near.join(sizes, "hub").join(texts, "doc_id")
    to = lambda many: F.explode(F.sequence(F.lit(0).cast("long"), F.col(many) - 1))
    place = lambda many: F.pmod(F.xxhash64("doc_id"), F.col(many))
    rows = placed.where("stray").select("hub", "doc_id", "text", "stray", place("rows").alias("row"), to("cols").alias("col"))
    cols = placed.select("hub", "doc_id", "text", F.lit(False).alias("stray"), to("rows").alias("row"), place("cols").alias("col"))
    return rows.union(cols).groupBy("hub", "row", "col").applyInPandas(block_links(size, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): which documents are near copies, directly or through others.

    ``docs`` has ``doc_id`` (long) and ``text``. Two documents are linked if their sets of ``size``-word shingles (ASCII
    lower case) share ``percent`` of their union. component_id is the smallest id reachable by links, and kept marks the document
    that has it. Documents without words, also null texts, link with nothing; neither do rows without doc_id, whose
    component_id is null and which are kept. Rows that share a doc_id share a component; only one of their texts is compared with others.

    Equal sets are collapsed first. In each band bucket every set is compared with the smallest id; then those that
    are not connected with it are compared with the whole bucket, in blocks. So no candidate pair is lost.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    given = saved(signatures(docs.where("doc_id IS NOT NULL"), size))
    repeated = saved(given.groupBy("doc_id").agg(F.min("text_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    signed, docs_once = given, docs
    if not repeated.isEmpty():
        signed, docs_once = saved(one_per_id(given, repeated)), one_per_id(docs.withColumn("text_id", F.xxhash64("text")), repeated)
    sets = saved(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1"))
    copies = saved(signed.join(sets, "set_id").where("doc_id > b").select(F.col("doc_id").alias("a"), "b"))
    single = signed.where("set_id IS NOT NULL").join(copies, signed["doc_id"] == copies["a"], "left_anti")

    bands = single.select(
        "doc_id",
        F.explode(F.expr(f"transform(sequence(0, {BUCKETS // BAND - 1}), i -> xxhash64(i, substring(registers, i * {2 * BAND} + 1, {2 * BAND})))")).alias("band"),
    )
    hubs = saved(bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").select("band", "hub"))
    members = saved(bands.join(hubs, "band"))
    texts = saved(docs_once.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
    pairs = members.where("doc_id > hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = saved(copies.union(verified(pairs, signed, texts, size, percent)))
    found = saved(components(links))

    more = saved(missed_links(members, found, texts, size, percent))
    if not more.isEmpty():
        found = saved(components(links.union(more)))
    label = F.coalesce("component_id", "doc_id")
    known = given.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", label.alias("component_id"), (label == F.col("doc_id")).alias("kept")
    )
    unknown = signatures(docs.where("doc_id IS NULL").select(F.lit(0).cast("long").alias("doc_id"), "text"), size)
    return known.union(unknown.select(F.lit(None).cast("long"), "n_shingles", F.lit(None).cast("long"), F.lit(True)))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=2)
