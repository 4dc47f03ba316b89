"""A stored graph after updates, compared with whole builds of the same deliveries."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkgraph.plans.build_job import EDGES, read_graph
from linkgraph.plans.graph import GraphBuild
from linkgraph.plans.update_job import row_steps, run_update
from linkgraph.sinks.versions import version_paths
from linkgraph.sources.inputs import GraphInputs, load_inputs


def rows(df):
    return Counter(map(tuple, df.collect()))


def delivery(spark, folder, remainder):
    """All source rows but those of every third drug name and disease id."""
    full = load_inputs(spark, folder)
    other = lambda c: F.coalesce(F.pmod(F.xxhash64(c), F.lit(3)) != remainder, F.lit(True))
    return GraphInputs(
        claims=full.claims.where(other("drug_name")),
        associations=full.associations.where(other("disease_id")),
        crosswalk=full.crosswalk,
        predicate_map=full.predicate_map,
        ontology=full.ontology,
        label_cache=full.label_cache,
    )


@pytest.mark.parametrize("size, deliveries", [("sf0.001", (0, 1)), ("odd", (0, 1, 0))])
def test_updates_equal_whole_builds(spark, data_root, scratch_dir, size, deliveries):
    folder, before = os.path.join(data_root, size), Counter()
    for number, remainder in enumerate(deliveries, 1):
        inputs = delivery(spark, folder, remainder)
        changes = run_update(spark, inputs, scratch_dir)
        full = GraphBuild(inputs)
        nodes, edges = read_graph(spark, version_paths(scratch_dir, EDGES)[-1][1])
        assert rows(nodes) == rows(full.final_nodes)
        after = rows(full.final_edges.select(edges.columns))
        assert rows(edges) == after
        want = {(*edge, before[edge], after[edge]) for edge in before | after if before[edge] != after[edge]}
        assert want and rows(changes) == Counter(want)
        assert len(version_paths(scratch_dir, EDGES)) == number
        before = after


def test_known_delivery_and_other_references(spark, small_dir, scratch_dir):
    inputs = delivery(spark, small_dir, 0)
    run_update(spark, inputs, scratch_dir)
    names = sorted(os.walk(scratch_dir))
    assert run_update(spark, inputs, scratch_dir).count() == 0
    assert sorted(os.walk(scratch_dir)) == names
    fewer = GraphInputs(inputs.claims, inputs.associations, inputs.crosswalk.where("entrez_id > 5"), inputs.predicate_map, inputs.ontology, inputs.label_cache)
    with pytest.raises(ValueError, match="^crosswalk changed"):
        run_update(spark, fewer, scratch_dir)


def test_rows_are_compared_while_repeats_are_removed(spark):
    """All source rows are moved once, repeats included."""
    given = spark.createDataFrame([("new",), ("new",), ("kept",), ("kept",), (None,), (None,)], "name string")
    log = spark.createDataFrame([("kept", 1), ("gone", 1), ("back", 1), ("back", -1)], "name string, step int")
    steps = row_steps(given, log)
    assert steps._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows(steps) == Counter([("new", 1), (None, 1), ("gone", -1)])
    assert rows(row_steps(given, None)) == Counter([("new", 1), ("kept", 1), (None, 1)])
