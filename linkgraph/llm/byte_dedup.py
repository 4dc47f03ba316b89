"""Removal of long byte strings that occur more than once in a corpus (suffix-array deduplication)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.repeats import Windows, merged, repeated_spans, with_results, with_spans


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8).astype(np.uint64)


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cuts every byte that is covered by a ``length``-byte string starting at two places or more.

    ``docs`` has ``doc_id`` (long) and ``text``. Strings never cross documents, and are judged on the input. Returns all
    columns and n_bytes, removed (array of [start, end) byte offsets, maximal runs) and kept (the remaining bytes, which may
    split a character); these replace input columns of the same name. A null text counts as empty. Repeated rows are copies
    of each other. A row without doc_id stays whole and is compared with nothing. If different texts share a doc_id, what is
    cut from one is cut at the same offsets from the others; ids should be distinct.
    """
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    blocks = tuple(dict.fromkeys(max(1, length * 16 // 25 // n) for n in (1, 8, length)))
    spans = repeated_spans(known, Windows(length, blocks), text_bytes, after_smaller_id=False)

    @F.pandas_udf("n_bytes long, removed array<array<long>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            data, kept, at = text.encode(), [], 0
            runs = merged(own, length) if own is not None else []
            for start, end in runs:
                kept.append(data[at:start])
                at = end
            out.append((len(data), runs, b"".join([*kept, data[at:]])))
        return pd.DataFrame(out, columns=["n_bytes", "removed", "kept"])

    rows = with_spans(docs, spans).withColumn("cut", cut("text", "spans"))
    return with_results(rows, "cut", ["n_bytes", "removed", "kept"])


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes repeat elsewhere in strings of 200 bytes, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(removed, 0L, (n, run) -> n + run[1] - run[0])").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
