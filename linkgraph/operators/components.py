"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.mapping import CHEMICAL, DISEASE, GENE
from linkgraph.sinks.shared import saved


def star(links: DataFrame) -> DataFrame:
    """For links (a, b) with a > b: every id that a touches, and a itself, now points at a's smallest id."""
    least = saved(links.groupBy("a").agg(F.min("b").alias("low")))
    near = links.join(least, "a")
    return near.select("a", F.col("low").alias("b")).union(near.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b): the smallest id that it reaches.

    Ids are numbers or strings. Alternates two steps until nothing changes: each id hands its larger neighbours to its
    smallest one, then its smaller ones. The number of links never grows beyond the ids plus the links given, whatever
    the size of a component. A link of an id with itself says nothing and gives no row.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        links = saved(star(larger).where("a > b").distinct())


def named_components(links: DataFrame, number: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """``components`` for ids that are texts. Links are followed between 64-bit numbers of the ids, which cost far less to sort and send.

    If two ids ever get the same ``number``, the texts themselves are followed.
    """
    links = links.dropna()
    ids = saved(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", number("id").alias("number")))
    if not ids.groupBy("number").count().where("count > 1").isEmpty():
        return components(links)
    found = components(links.select(number("a").alias("a"), number("b").alias("b")))
    members = saved(ids.join(found.select(F.col("id").alias("number"), F.col("component_id").alias("part")), "number"))
    names = members.groupBy("part").agg(F.min("id").alias("component_id"))
    return members.join(names, "part").select("id", "component_id")


def graph_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per connected part of the graph, named by its smallest node id, with its drugs, genes, diseases and edges.

    A node without edges is a part of its own. Repeated edges are counted, but traced once.
    """
    edges = saved(edges.groupBy("subject", "object").agg(F.count("*").alias("n")))
    found = saved(named_components(edges.select(F.col("subject").alias("a"), F.col("object").alias("b"))))
    of = {c: F.count_if(F.col("category") == c) for c in (CHEMICAL, GENE, DISEASE)}
    component = F.coalesce("component_id", "id").alias("component")
    members = nodes.join(found, "id", "left").groupBy(component).agg(
        of[CHEMICAL].alias("n_drugs"), of[GENE].alias("n_genes"), of[DISEASE].alias("n_diseases")
    )
    links = edges.groupBy(F.col("subject").alias("id")).agg(F.sum("n").alias("n"))
    links = links.join(found, "id", "left").groupBy(component).agg(F.sum("n").alias("n_edges"))
    return members.join(links, "component", "left").select(
        "component", "n_drugs", "n_genes", "n_diseases", F.coalesce("n_edges", F.lit(0).cast("long")).alias("n_edges")
    )
