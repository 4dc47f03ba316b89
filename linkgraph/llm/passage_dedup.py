"""Removal of passages that an earlier document already has (substring deduplication on words)."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.repeats import Windows, merged, repeated_spans, with_results, with_spans

WORD_AND_GAP = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def word_names(text: str) -> np.ndarray:
    """A 64-bit fingerprint for each word; words are what ASCII white space separates."""
    return pd.util.hash_array(np.array(text.encode().split(), dtype=object), categorize=False)


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Cuts every word in a window of ``length`` words that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` (long) and ``text``. Windows are judged on the input. Returns all columns, with the cut text, and
    n_words and n_removed, which replace input columns of the same name. Words go with the white space after them; a
    text without such windows stays as it is. A null text has no words and becomes "". Repeated rows share an id, so neither
    is the earlier one. A row without doc_id stays whole and is compared with nothing. If different texts share a doc_id,
    what is cut from one is cut at the same words from the others; ids should be distinct.
    """
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    blocks = tuple(dict.fromkeys((max(1, length - 2), 1)))
    spans = repeated_spans(known, Windows(length, blocks), word_names, after_smaller_id=True)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            if own is None:
                out.append((text, len(text.encode().split()), 0))
                continue
            words = WORD_AND_GAP.findall(text)
            n = len(words)
            for start, end in reversed(merged(own, length)):
                del words[start:end]
            out.append(("".join(words), n, n - len(words)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    rows = with_spans(docs, spans).withColumn("cut", cut("text", "spans"))
    return with_results(rows, "cut", ["text", "n_words", "n_removed"])


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in 13-word windows of earlier documents, and a digest of the other words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    one_space = F.regexp_replace(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(one_space, 256).alias("kept_sha256"))
