"""Windows of a fixed length that occur more than once in a corpus.

A document is a sequence of units (bytes or words). To say for every window of
``length`` units whether it occurs elsewhere, a plain prefix-doubling job sorts
one row per unit at every doubling. This module keeps the doubling and needs far
fewer rows:

* **Ranks by doubling.** A string of 2n units is named by the pair of names of
  its halves; a string of other lengths by its first and last 2^j units. Names are
  64-bit fingerprints, so each task extends them without a global table.
* **Anchors.** Of the short strings inside a window, the one with the smallest
  name is the window's anchor. Equal windows have equal anchors at equal places, so
  consecutive windows with one anchor are judged together, by one row.
* **Reranking.** Spark groups the rows by the part that all windows of a row share
  (the core), then by the string that they cover together (the hull). A row whose core
  occurs once is unique; a row whose hull is repeated is repeated as a whole. Only rows
  between the two go on to a finer block of windows with a longer core, until single
  windows are left.

Two names are compared together (core and hull), so that two different windows are
taken for equal only if 128 bits agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.sinks.shared import saved

#: Units that are fingerprinted at once: the arrays stay within the processor's cache.
BATCH_UNITS = 1 << 17
POSITION_BITS = 32

ROWS = "core long, hull long, doc_id long, first int, last int"


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of names."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def names(units: np.ndarray, lengths: set[int]) -> dict[int, np.ndarray]:
    """For each length, the name of the string that starts at each unit."""
    found, level, n = {}, units, 1
    while True:
        for length in lengths:
            if n <= length < 2 * n:
                found[length] = mix(level[: len(level) - (length - n)], level[length - n :]) if length > n else level
        if 2 * n > max(lengths):
            return found
        level, n = mix(level[:-n], level[n:]) if len(level) > n else level[:0], 2 * n


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units, judged in blocks of at most ``blocks[0]``, then ``blocks[1]``, ... windows.

    The anchor of a window is a string of ``length - blocks[0] + 1`` units; the last block size is 1.
    """

    length: int
    blocks: tuple[int, ...]

    def rows(self, units: np.ndarray, sizes: np.ndarray, level: int, chosen: list | None = None) -> tuple[np.ndarray, ...]:
        """Rows (core, hull, document number, first and last window start) of documents laid end to end.

        ``chosen``: per document an array of (first, last) window starts to which the rows are confined.
        """
        span, block = self.blocks[0], self.blocks[level]
        core = self.length - block + 1
        if len(units) < self.length:
            return tuple(np.empty(0, np.int64) for _ in range(5))
        name = names(units, {self.length - span + 1, core, self.length})
        # The smallest name within each window; the position in the low bits settles ties.
        low = name[self.length - span + 1] >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)
        low |= np.arange(len(low), dtype=np.uint64)
        n = 1
        while n < span:
            step = min(n, span - n)
            low = np.minimum(low[:-step], low[step:])
            n += step
        ends = np.cumsum(sizes)
        starts = ends - sizes
        doc = np.repeat(np.arange(len(sizes)), sizes)[: len(low)]
        at = np.arange(len(low))
        use = at + self.length <= ends[doc]
        if chosen is not None:
            edge = np.zeros(len(units) + 1, np.int64)
            for start, spans in zip(starts, chosen):
                np.add.at(edge, start + spans[:, 0], 1)
                np.add.at(edge, start + spans[:, 1] + 1, -1)
            use &= np.cumsum(edge)[: len(low)] > 0
        at = at[use]
        if not len(at):
            return tuple(np.empty(0, np.int64) for _ in range(5))
        anchor = (low[at] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        part = (anchor - at) // block
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(anchor) != 0) | (np.diff(part) != 0) | (np.diff(at) != 1) | (np.diff(doc[at]) != 0)
        head = np.flatnonzero(new)
        tail = np.r_[head[1:], len(at)] - 1
        first, last, anchor, part = at[head], at[tail], anchor[head], part[head]
        place = ((anchor - first) << 20 | (anchor - last)).astype(np.uint64)
        hull = mix(mix(name[self.length][first], name[self.length][last]), place)
        inner = mix(name[core][anchor - part * block], part.astype(np.uint64))
        owner = doc[first]
        return inner.view(np.int64), hull.view(np.int64), owner, first - starts[owner], last - starts[owner]


def in_batches(texts: pd.Series, to_units: Callable) -> Iterator[tuple]:
    """(first document, units laid end to end, sizes) of consecutive documents, about BATCH_UNITS at once."""
    held, total, begin = [], 0, 0
    for i, text in enumerate(texts):
        held.append(to_units(text))
        total += len(held[-1])
        if total >= BATCH_UNITS:
            yield begin, np.concatenate(held), np.array([len(x) for x in held])
            held, total, begin = [], 0, i + 1
    if held:
        yield begin, np.concatenate(held), np.array([len(x) for x in held])


def window_rows(docs: DataFrame, windows: Windows, to_units: Callable, level: int) -> DataFrame:
    """Rows of all documents (doc_id, text), or of those windows that a column ``chosen`` lists."""
    confined = "chosen" in docs.columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy()
            for begin, units, sizes in in_batches(frame["text"], to_units):
                chosen = None
                if confined:
                    chosen = [np.stack(x) for x in frame["chosen"][begin : begin + len(sizes)]]
                core, hull, owner, first, last = windows.rows(units, sizes, level, chosen)
                yield pd.DataFrame({"core": core, "hull": hull, "doc_id": ids[begin + owner], "first": first, "last": last})

    return docs.mapInPandas(run, ROWS)


def repeated_spans(docs: DataFrame, windows: Windows, to_units: Callable, after_smaller_id: bool) -> DataFrame:
    """Rows (doc_id, first, last): runs of window starts whose windows are repeated.

    ``docs``: distinct non-null ``doc_id`` (long) and ``text``. With ``after_smaller_id`` a window counts only if it also
    starts in a document with a smaller id; otherwise if it starts anywhere else, the same document included.
    Runs may touch or overlap. No group of equal windows is gathered in one task: groups are counted
    with partial aggregation, and the counts are joined back.
    """
    found, todo = [], docs
    for level in range(len(windows.blocks)):
        rows = window_rows(todo, windows, to_units, level)
        if after_smaller_id:
            cores = rows.groupBy("core").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
        else:
            cores = rows.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
        # Counts are saved before they are joined: both sides of a join are then plain shuffles, which Spark splits at hot keys.
        rows = saved(rows.join(saved(cores.select("core")), "core"))
        hulls = rows.groupBy("core", "hull").agg(
            F.count("*").alias("n"), F.min("doc_id").alias("a"), F.min(F.struct("doc_id", "first")).alias("witness")
        )
        several = saved(hulls.groupBy("core").agg(F.count("*").alias("hulls")).where("hulls > 1"))
        judged = rows.join(saved(hulls.join(several, "core", "left")), ["core", "hull"]).withColumn(
            "repeated", F.col("a") < F.col("doc_id") if after_smaller_id else F.col("n") > 1
        )
        if level + 1 == len(windows.blocks):
            found.append(judged.where("repeated").select("doc_id", "first", "last"))
            break
        judged = saved(
            judged.withColumn("open", F.expr("hulls > 1 AND (NOT repeated OR witness = struct(doc_id, first))"))
            .where("repeated OR open")
            .select("doc_id", "first", "last", "repeated", "open")
        )
        found.append(judged.where("repeated").select("doc_id", "first", "last"))
        chosen = judged.where("open").groupBy("doc_id").agg(F.collect_list(F.array("first", "last")).alias("chosen"))
        todo = docs.join(chosen, "doc_id")
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def merged(spans, longer: int) -> list[list[int]]:
    """Maximal covered runs [start, end) of windows that start in ``spans`` and reach ``longer`` units on."""
    runs: list[list[int]] = []
    for first, last in sorted((int(a), int(b)) for a, b in spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + longer)
        else:
            runs.append([first, last + longer])
    return runs


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each row of ``docs`` as (row, text, spans): the whole row, its text ("" for null) and its spans, or null."""
    own = spans.groupBy("doc_id").agg(F.collect_list(F.array("first", "last")).alias("spans"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(*docs.columns).alias("row"))
    return rows.join(own, "doc_id", "left").select("row", "text", "spans")


def with_results(rows: DataFrame, result: str, fields: list[str]) -> DataFrame:
    """The columns of ``row`` and the fields of the column ``result``, which replace columns of the same name."""
    kept = [c for c in rows.schema["row"].dataType.names if c.lower() not in {f.lower() for f in fields}]
    return rows.select(*[F.col("row")[c].alias(c) for c in kept], *[F.col(result)[f].alias(f) for f in fields])
