"""Answers of term lookups that are not plain JSON."""

from __future__ import annotations

from linkgraph.operators.labels import resolve_candidates

# Made up for this test.
ANSWER = '{"_embedded": {"terms": [{"label": "fever", "ontology_name": "x", "iri": "x:1"}]}}'


def test_only_whole_json_counts_as_an_answer(spark):
    bodies = {
        ANSWER: "ok",
        f" {ANSWER}\n": "ok",
        f"{ANSWER} and more": "not_found",
        ANSWER + "}": "not_found",
        ANSWER + "]": "not_found",
        f"{ANSWER},{ANSWER}": "not_found",
        f"{ANSWER} {ANSWER}": "not_found",
        ANSWER[:-1]: "not_found",
        ANSWER.replace('"', "'"): "not_found",
        "": "not_found",
        None: "not_found",
    }
    rows = [(str(i), 200, body) for i, body in enumerate(bodies)]
    lookups = spark.createDataFrame(rows, "curie string, http_status int, body string").selectExpr("*", "timestamp'2025-01-01' AS fetched_at")
    got = {int(r["curie"]): r["status"] for r in resolve_candidates(lookups).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())
