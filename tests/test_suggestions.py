"""Proposals for curators on rows made up for the tests."""

from __future__ import annotations

import random

from linkgraph.operators.suggestions import mapping_proposals, near_spellings
from linkgraph.plans import queries as q


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_spellings_match_all_pairs(spark):
    pick = random.Random(2)
    words = sorted({"".join(pick.choices("AB1é😀", k=pick.randint(1, 5))) for _ in range(400)})
    keys, symbols = words[::2] + ["x" * 5000, ""], words[1::2]
    found = near_spellings(spark.createDataFrame([(k,) for k in keys], "key string"), spark.createDataFrame([(s,) for s in symbols], "symbol string"))
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in keys if a for b in symbols if one_edit(a, b))
    assert near_spellings(found.select("key"), found.select("symbol").limit(0)).count() == 0


def test_mapping_proposals(spark):
    predicates = spark.createDataFrame([("positive modulator", "x:raises"), ("inhibitor", "x:lowers"), ("vaccine", None)], "source_relationship string, predicate string")
    vocabulary = spark.createDataFrame([("predicate", "x:binds_to"), ("category", "x:Gene")], "kind string, term string")
    claims = [("inhibitor", "A", "g1"), ("Inhibitors", "A", "g1"), ("Inhibitors", "B", "g2"), ("positive-modulator", "A", "g1"), ("vaccine", "A", "g1"), ("bind", "C", "g3"), ("qqq", "A", "g1"), ("漢", "C", "g3")]
    claims = spark.createDataFrame(claims, "interaction_type string, drug_name string, gene_id string")
    mapped = spark.createDataFrame([("A", "g1", "x:lowers"), ("A", "g1", "x:lowers")], "drug_name string, gene_id string, predicate string")
    rows = {r["interaction_type"]: r for r in mapping_proposals(claims, mapped, predicates, vocabulary).collect()}
    assert {t: r["predicate"] for t, r in rows.items()} == {"inhibitors": "x:lowers", "positive-modulator": "x:raises", "bind": "x:binds_to", "qqq": "x:lowers", "漢": "x:binds_to"}
    assert rows["inhibitors"]["score"] == rows["positive-modulator"]["score"] == 1.0
    assert (rows["inhibitors"]["n_claims"], [tuple(s) for s in rows["inhibitors"]["seen_with"]]) == (2, [("x:lowers", 1)])
    assert 0 < rows["qqq"]["score"] < rows["bind"]["score"] < 1 and rows["漢"]["score"] == 0 and rows["漢"]["seen_with"] == []


def test_proposals_for_given_claims(spark, medium_dir):
    rows = q.mapping_proposals(spark, medium_dir).collect()
    missing = {r["source_relationship"] for r in q.unmapped_type_counts(spark, medium_dir).where("NOT in_map").collect()}
    assert {r["interaction_type"] for r in rows} == missing and len(rows) == len(missing)
    assert all(r["predicate"] and 0 <= r["score"] <= 1 for r in rows)


def test_claims_are_summed_up_once_for_all_steps(spark, small_dir):
    """What the steps share is stored, so the result no longer reads the claims."""
    assert "gene_symbol" not in q.mapping_proposals(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
