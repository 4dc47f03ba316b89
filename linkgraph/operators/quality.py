"""Quality gates and summaries of a built graph.

The vocabulary check lists node categories and edge predicates that the target
model does not allow; the naming check measures how many nodes of a category
still show an identifier instead of a name. The gate passes only if both pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import is_unlabeled, strip_ws
from linkgraph.operators.mapping import DISEASE


def vocab_violations(nodes: DataFrame, edges: DataFrame, model_terms: DataFrame) -> DataFrame:
    """Distinct used categories and predicates absent from the model vocabulary (kind, term)."""

    def allowed(kind: str) -> DataFrame:
        return model_terms.where(F.col("kind") == kind).select("term").distinct()

    cats = (
        nodes.where(F.col("category").isNotNull())
        .select(F.col("category").alias("term"))
        .distinct()
        .join(allowed("category"), "term", "left_anti")
        .select(F.lit("category").alias("kind"), "term")
    )
    preds = (
        edges.where(F.col("predicate").isNotNull())
        .select(F.col("predicate").alias("term"))
        .distinct()
        .join(allowed("predicate"), "term", "left_anti")
        .select(F.lit("predicate").alias("kind"), "term")
    )
    return cats.unionByName(preds)


def graph_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: node and edge counts, sorted distinct categories and predicates with their counts."""
    node_part = nodes.agg(
        F.count(F.lit(1)).alias("n_nodes"), F.array_sort(F.collect_set("category")).alias("categories")
    )
    edge_part = edges.agg(
        F.count(F.lit(1)).alias("n_edges"), F.array_sort(F.collect_set("predicate")).alias("predicates")
    )
    n_edges = edge_part.select("n_edges").scalar()
    predicates = edge_part.select("predicates").scalar()
    return node_part.select(
        "n_nodes",
        n_edges.alias("n_edges"),
        F.size("categories").cast("bigint").alias("n_categories"),
        F.size(predicates).cast("bigint").alias("n_predicates"),
        "categories",
        predicates.alias("predicates"),
    )


def edge_predicate_counts(edges: DataFrame) -> DataFrame:
    """Edges per (knowledge_source, predicate), repeats counted."""
    return edges.groupBy("knowledge_source", "predicate").agg(F.count(F.lit(1)).alias("n"))


def naming_gate(nodes: DataFrame, allow: int = 0, category: str | None = DISEASE) -> DataFrame:
    """One row: nodes of the category (None: of all), unnamed and named counts, named percentage, pass/fail."""
    n = nodes if category is None else nodes.where(F.col("category") == category)
    unnamed_id = F.when(is_unlabeled("id", "name"), strip_ws("id"))
    return n.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(unnamed_id).alias("n_unnamed")
    ).select(
        "n_rows",
        "n_unnamed",
        (F.col("n_rows") - F.col("n_unnamed")).alias("n_named"),
        F.when(F.col("n_rows") == 0, F.lit(100.0))
        .otherwise(F.round(100.0 * (F.col("n_rows") - F.col("n_unnamed")) / F.col("n_rows"), 1))
        .alias("pct"),
        F.lit(int(allow)).cast("bigint").alias("allow"),
        (F.col("n_unnamed") <= F.lit(int(allow))).alias("passed"),
    )


def naming_by_category(nodes: DataFrame, allow: int = 0) -> DataFrame:
    """The naming check for each category, and for all nodes together as category 'all'; an empty graph has only that row."""
    rows = nodes.select("category", F.when(is_unlabeled("id", "name"), strip_ws("id")).alias("unnamed"))
    counts = [F.count("*").alias("n_rows"), F.count_distinct("unnamed").alias("n_unnamed")]
    total = rows.agg(*counts).select(F.lit("all").alias("category"), "n_rows", "n_unnamed")
    named = F.col("n_rows") - F.col("n_unnamed")
    return rows.groupBy("category").agg(*counts).unionByName(total).select(
        "category",
        "n_rows",
        "n_unnamed",
        named.alias("n_named"),
        F.when(F.col("n_rows") == 0, 100.0).otherwise(100.0 * named / F.col("n_rows")).alias("pct"),
        (F.col("n_unnamed") <= allow).alias("passed"),
    )


def quality_gate(violations: DataFrame, gate: DataFrame) -> DataFrame:
    """One row: terms_ok, naming_ok and passed (both)."""
    terms_ok = violations.select(F.count(F.lit(1)) == 0).scalar()
    return gate.select(terms_ok.alias("terms_ok"), F.col("passed").alias("naming_ok")).select(
        "terms_ok", "naming_ok", (F.col("terms_ok") & F.col("naming_ok")).alias("passed")
    )


def dangling_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge endpoints that are not node ids: (end, id, n edges). Empty for a well-formed graph."""
    ends = edges.select(F.lit("subject").alias("end"), F.col("subject").alias("id")).unionByName(
        edges.select(F.lit("object").alias("end"), F.col("object").alias("id"))
    )
    return (
        ends.groupBy("end", "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(nodes.select("id"), "id", "left_anti")
        .select("end", "id", "n")
    )
