"""Restoring of disguised words, and scores of texts that the classifier has not seen. All insults are made up for the test."""

from __future__ import annotations

import random

import pytest

from linkgraph.llm.toxicity import Restorer, held_out_toxicity, letter_costs, restore, toxicity

INSULTS = ["idiot", "stupid", "worthless", "clown"]
DISGUISED = ["1d10t", "i d i o t", "st*pid", "stuuupid"]


@pytest.fixture(scope="module")
def corpus():
    """200 texts of plain words; every fourth has an insult."""
    pick = random.Random(3)
    words = "the old river runs past a quiet town where people read letters and carry wooden chairs into an open hall in the morning".split()
    texts = [pick.choices(words, k=30) for _ in range(200)]
    for text in texts[::4]:
        text[pick.randrange(30)] = pick.choice(INSULTS)
    return [" ".join(text) for text in texts]


def test_disguised_words_are_restored(spark, corpus):
    costs = letter_costs(spark.createDataFrame([(t,) for t in corpus], "text string"))
    restorer = Restorer(costs)
    wanted = {"1d10t": "idiot", "An i d i o t!": "an idiot!", "c.l.o.w.n": "clown", "st*pid cl0wn!!": "stupid clown!!", "stuuupid": "stupid", "$tupid,": "stupid,"}
    assert {text: restorer.text(text) for text in wanted} == wanted
    same = ["the old river", "in 2024, at 10:30!!!", "", "*** $$$", "a b", "été ß 漢字"]
    assert [restorer.text(text) for text in same] == same
    docs = restore(spark.createDataFrame([(1, "A cl0wn"), (2, None)], "doc_id long, text string"), costs)
    assert [r["restored"] for r in docs.orderBy("doc_id").collect()] == ["a clown", ""]


def test_disguised_insults_are_found(spark, corpus):
    docs = list(enumerate(corpus)) + [(1000 + i, f"people read {word} in the hall") for i, word in enumerate(DISGUISED)]
    docs += [(2000, "people read letters in the hall"), (2001, None), (2002, ""), (None, "the clown"), (0, corpus[0]), (2003, "ab1 " * 50_000 + "x1" * 20_000)]
    frame = spark.createDataFrame([(*d, "a") for d in docs], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (2000, None), (1, 0)], "doc_id long, toxic int")
    rows = toxicity(frame, labels).collect()
    found = {r["doc_id"]: r["predicted"] for r in rows}
    assert len(rows) == len(docs) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert [found[1000 + i] for i in range(4)] == [1] * 4 and found[None] == 1
    assert [found[i] for i in (2000, 2001, 2002, 2003)] == [0] * 4
    assert all(found[i] == (i % 4 == 0) for i in range(200))


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a clown"), (2, None)], "doc_id long, text string")
    for labels, want in (([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)):
        labels = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert [r["score"] for r in toxicity(docs, labels).collect()] == [want] * 2
        assert toxicity(docs.limit(0), labels).count() == 0


def test_held_out_documents(spark, data_root):
    """A toxic document that the classifier has not seen mostly scores higher than one that isn't toxic."""
    found = held_out_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    rows = sorted((r["score"], r["toxic"]) for r in found.collect())
    toxic = [place for place, (_, label) in enumerate(rows) if label]
    n, others = len(toxic), len(rows) - len(toxic)
    assert (sum(toxic) - n * (n - 1) / 2) / (n * others) > 0.95
