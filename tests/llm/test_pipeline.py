"""The corpus pipeline on rows whose doc_id is null or repeated."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def rows(prose):
    """Made-up documents: two without an id, one that is there three times, and two that share an id."""
    data = [(None, 1, "a"), (None, 2, "b"), *[(7, 3, "a")] * 3, (8, 4, "b"), (8, 5, "c"), *((i, i, "c") for i in range(10, 30))]
    return [(i, text := prose(60 + seed, seed), "xx", source, len(text)) for i, seed, source in data]


def test_rows_are_numbered_by_doc_id(spark, rows):
    for parts in (1, 5):
        found = sorted(corpus_pipeline.numbered(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect(), key=lambda r: r[corpus_pipeline.ROW])
        assert [r[corpus_pipeline.ROW] for r in found] == list(range(len(rows)))
        assert [r["doc_id"] for r in found] == [7, 7, 7, 8, 8, *range(10, 30), None, None]


def test_stages_with_null_and_repeated_ids(spark, rows):
    docs, seen = spark.createDataFrame(rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.saved(stage(spark, docs, ""))
        seen.append(Counter((r["doc_id"], r["text"]) for r in docs.collect()))
    every = Counter((r[0], r[1]) for r in rows)
    assert seen == [every, Counter(set(every)), Counter(set(every))]


def test_extra_columns_stay(spark, rows):
    """Also those with names that the stages use themselves."""
    extra = ["size", "start", "place", "copy", "row_id", "part", "taken", "kept", "spans", "cut", "n_words", "n_removed"]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.concat(F.lit(name), F.col("source")) for name in extra})
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, ""))
        assert docs.count() > 0 and [c for c in docs.columns if c != corpus_pipeline.ROW] == [*(c.split()[0] for c in SCHEMA.split(", ")), *extra]
        assert docs.where(" AND ".join(f"{name} = concat('{name}', source)" for name in extra)).count() == docs.count()
    assert corpus_pipeline.to_tokens(spark, docs.limit(0), "").count() == 0


def test_copies_of_repeated_rows_stay_within_their_limit(spark, rows):
    docs = corpus_pipeline.saved(corpus_pipeline.numbered(spark.createDataFrame(rows, SCHEMA)))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    words = Counter()
    for r in mixed.collect():
        words[r["doc_id"], r["source"]] += len(r["text"].split())
    size = Counter()
    for doc_id, text, _, source, _ in rows:
        size[doc_id, source] += len(text.split())
    assert mixed.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(words[k] <= 3 * size[k] for k in words) and words[7, "a"] > 2 * size[7, "a"] and words[None, "a"] > 0
