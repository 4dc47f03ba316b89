"""Components and build comparison on made-up graphs and against a plain search."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from linkgraph.operators.components import graph_components, named_components
from linkgraph.operators.curation import graph_diff
from linkgraph.plans import queries as q

KIND = {"biolink:ChemicalEntity": 0, "biolink:Gene": 1, "biolink:Disease": 2}


def search(nodes, edges):
    """Components by walking from each node."""
    near, kind = defaultdict(set), {n.id: n.category for n in nodes}
    for e in edges:
        near[e.subject].add(e.object)
        near[e.object].add(e.subject)
    root = {}
    for start in sorted(kind):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = start
                todo.extend(near[at])
    sizes = defaultdict(lambda: [0, 0, 0, 0])
    for i, c in kind.items():
        sizes[root[i]][KIND[c]] += 1
    for e in edges:
        sizes[root[e.subject]][3] += 1
    return {(c, *n) for c, n in sizes.items()}


def test_components_of_the_graph(spark, small_dir):
    got = {tuple(r) for r in q.graph_components(spark, small_dir).collect()}
    assert got == search(q.graph_build_nodes(spark, small_dir).collect(), q.graph_build_edges(spark, small_dir).collect())


def test_components_of_a_long_chain_and_single_nodes(spark):
    gene = "biolink:Gene"
    nodes = spark.createDataFrame([(f"n{i:02}", gene) for i in range(40)] + [("alone", gene)], "id string, category string")
    links = [(f"n{i * 7 % 39:02}", f"n{(i + 1) * 7 % 39:02}") for i in range(38)] * 2 + [("n39", "n39")]
    edges = spark.createDataFrame(links, "subject string, object string")
    assert {tuple(r) for r in graph_components(nodes, edges).collect()} == {("n00", 0, 39, 0, 76), ("n39", 0, 1, 0, 1), ("alone", 0, 1, 0, 0)}
    assert graph_components(nodes.limit(0), edges.limit(0)).count() == 0


def test_components_are_named_by_their_smallest_id_even_if_numbers_clash(spark):
    links = spark.createDataFrame([("b", "cc"), ("cc", "dd"), ("é", "a1"), ("x", "x"), ("b", None), (None, "a1")], "a string, b string")
    want = {("b", "b"), ("cc", "b"), ("dd", "b"), ("é", "a1"), ("a1", "a1")}
    assert {tuple(r) for r in named_components(links).collect()} == want
    assert {tuple(r) for r in named_components(links, F.length).collect()} == want


def test_graph_diff(spark):
    nodes = lambda rows: spark.createDataFrame(rows, "id string, name string")
    edges = lambda rows: spark.createDataFrame(rows, "subject string, object string")
    old = nodes([("a", "A"), ("b", "B"), ("c", None), ("gone", "G")]), edges([("a", "gone"), ("a", "b"), ("b", "b")])
    new = nodes([("a", "A"), ("b", "B2"), ("c", None), ("here", None)]), edges([("a", "b"), ("a", "b"), ("a", "a")])
    assert Counter(tuple(r) for r in graph_diff(*old, *new).collect()) == Counter(
        [("a", "changed", "A", "A", 2, 3), ("b", "changed", "B", "B2", 2, 2), ("gone", "removed", "G", None, 1, 0), ("here", "added", None, None, 0, 0)]
    )
    assert graph_diff(*new, *new).count() == 0
