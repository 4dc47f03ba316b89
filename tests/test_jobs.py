"""Jobs that write: graph build, gate, label cache versions, and the lookup stream."""

from __future__ import annotations

import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from linkgraph.operators import labels, mapping, naming
from linkgraph.plans import queries as q
from linkgraph.plans.build_job import read_graph, run_build
from linkgraph.plans.gate_job import gate_passed, run_gate
from linkgraph.plans.graph import BuildOptions
from linkgraph.plans.label_job import run_label_refresh
from linkgraph.sinks.versions import latest_version, version_paths
from linkgraph.sources.inputs import GraphInputs, read_label_cache, read_term_lookups


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_build_writes_graph_equal_to_queries(spark, small_dir, scratch_dir):
    stats = run_build(spark, small_dir, scratch_dir)
    nodes, edges = read_graph(spark, scratch_dir)
    assert rows(nodes) == rows(q.graph_build_nodes(spark, small_dir))
    assert rows(edges) == rows(q.graph_build_edges(spark, small_dir))
    # node ids are unique and every edge endpoint is a node
    assert nodes.count() == nodes.select("id").distinct().count()
    ends = edges.select(F.col("subject").alias("id")).union(edges.select(F.col("object").alias("id"))).distinct()
    assert ends.join(nodes, "id", "left_anti").count() == 0
    assert edges.count() == q.build_edges(spark, small_dir).count()
    assert stats["synonyms"]["n_rows"] == q.alias_stats(spark, small_dir).first()["n_rows"]
    assert set(stats["written"]) >= {"nodes", "edges", "naming_report"}


def test_build_without_ontology_keeps_edges(spark, small_dir, scratch_dir):
    run_build(spark, small_dir, scratch_dir, BuildOptions(use_ontology=False, use_label_cache=False))
    nodes, edges = read_graph(spark, scratch_dir)
    assert rows(edges) == rows(q.build_edges(spark, small_dir))
    assert rows(nodes) == rows(q.build_nodes(spark, small_dir))


def test_empty_edge_table_keeps_columns(spark, small_dir, scratch_dir):
    from linkgraph.sources.inputs import load_inputs

    full = load_inputs(spark, small_dir)
    inputs = GraphInputs(
        claims=full.claims.limit(0),
        associations=full.associations.limit(0),
        crosswalk=full.crosswalk,
        predicate_map=full.predicate_map,
    )
    run_build(spark, inputs, scratch_dir)
    nodes, edges = read_graph(spark, scratch_dir)
    assert edges.columns == mapping.EDGE_COLUMNS and edges.count() == 0
    assert nodes.count() == 0


def test_gate_reads_written_graph(spark, small_dir, scratch_dir):
    run_build(spark, small_dir, scratch_dir)
    gate = run_gate(spark, scratch_dir, os.path.join(small_dir, "model_terms.parquet"))
    assert rows(gate) == rows(q.quality_gate(spark, small_dir))
    assert gate_passed(gate) == q.quality_gate(spark, small_dir).first()["passed"]


def test_label_cache_versions_resume(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "cache")
    seed = os.path.join(small_dir, "label_cache.parquet")
    g = q.graph(spark, small_dir)
    unlabeled = g.unlabeled_diseases
    lookups = read_term_lookups(spark, os.path.join(small_dir, "term_lookups.parquet"))
    first = run_label_refresh(spark, root, unlabeled, lookups, seed_path=seed)
    got = spark.read.parquet(first)
    assert rows(got) == rows(q.label_cache_refresh(spark, small_dir))
    curies = [r.curie for r in got.collect()]
    assert curies == sorted(curies), "written sorted by id"
    # A half-written version is ignored and the next refresh adds nothing new.
    os.makedirs(os.path.join(root, "v000002"))
    assert latest_version(root) == first
    second = run_label_refresh(spark, root, unlabeled, lookups, seed_path=seed)
    assert second.endswith("v000003")
    assert rows(spark.read.parquet(second)) == rows(got)
    assert [n for n, _ in version_paths(root)] == [1, 3]
    rebuilt = run_label_refresh(spark, root, unlabeled, lookups, rebuild=True)
    assert rows(spark.read.parquet(rebuilt)) == rows(q.label_cache_rebuild(spark, small_dir))


def test_label_stream_resumes_from_checkpoint(spark, small_dir, scratch_dir):
    from linkgraph.streaming import start_label_enrichment

    lookups = read_term_lookups(spark, os.path.join(small_dir, "term_lookups.parquet"))
    arrivals = os.path.join(scratch_dir, "arrivals")
    early = lookups.where(F.col("fetched_at") < "2025-12-01")
    late = lookups.where(F.col("fetched_at") >= "2025-12-01")
    early.write.mode("append").parquet(arrivals)
    unlabeled = q.graph(spark, small_dir).unlabeled_diseases
    root = os.path.join(scratch_dir, "cache")
    ckpt = os.path.join(scratch_dir, "stream-checkpoint")
    seed = os.path.join(small_dir, "label_cache.parquet")
    start_label_enrichment(spark, arrivals, root, unlabeled, ckpt, seed_cache_path=seed).awaitTermination()
    after_first = {r.curie for r in spark.read.parquet(latest_version(root)).collect()}
    late.write.mode("append").parquet(arrivals)
    start_label_enrichment(spark, arrivals, root, unlabeled, ckpt, seed_cache_path=seed).awaitTermination()
    final = spark.read.parquet(latest_version(root))
    assert final.count() == final.select("curie").distinct().count()
    cache = read_label_cache(spark, seed)
    pending = labels.labels_pending(unlabeled, cache)
    answered = lookups.where("http_status = 200")
    reachable = {r.curie for r in labels.resolve_candidates(answered).join(pending, "curie", "left_semi").collect()}
    seeded = {r.curie for r in cache.collect()}
    assert after_first <= {r.curie for r in final.collect()}
    assert {r.curie for r in final.collect()} == seeded | reachable


def test_inputs_and_cache_versions_by_uri(spark, small_dir, scratch_dir):
    from linkgraph.plans.queries import type_histogram

    assert type_histogram(spark, f"file://{small_dir}").count() > 0
    answer = '{"_embedded": {"terms": [{"label": "made-up label %d"}]}}'
    ids = spark.createDataFrame([("X:1",), ("X:2",)], "id string")
    root = f"file://{scratch_dir}/labels"
    for n in (1, 2):
        lookups = spark.createDataFrame([(f"X:{n}", 200, answer % n)], "curie string, http_status int, body string").selectExpr("*", "timestamp'2025-01-01' AS fetched_at")
        run_label_refresh(spark, root, ids, lookups)
    assert [r.label for r in spark.read.parquet(latest_version(root)).orderBy("curie").collect()] == ["made-up label 1", "made-up label 2"]


def test_stream_keeps_failed_ids_pending(spark, scratch_dir):
    """Made-up lookups: a failure, then an answer, in two batches."""
    import datetime

    from linkgraph.streaming.label_enrichment import start_label_enrichment

    ids = spark.createDataFrame([("X:1",)], "id string")
    at, answer = datetime.datetime(2025, 1, 1), '{"_embedded": {"terms": [{"label": "found"}]}}'
    for status, body in ((503, None), (200, answer)):
        rows = spark.createDataFrame([("X:1", at, status, body)], "curie string, fetched_at timestamp, http_status int, body string")
        rows.write.mode("append").parquet(f"{scratch_dir}/arrivals")
        start_label_enrichment(spark, f"{scratch_dir}/arrivals", f"{scratch_dir}/labels", ids, f"{scratch_dir}/progress").awaitTermination()
    assert [(r.label, r.status) for r in spark.read.parquet(latest_version(f"{scratch_dir}/labels")).collect()] == [("found", "ok")]
