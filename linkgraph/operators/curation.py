"""Other views of a built graph for curators and consumers; none of them changes the graph itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import WHITESPACE_CLASS, strip_ws
from linkgraph.operators.evidence import LOWERS, RAISES
from linkgraph.operators.mapping import DISEASE, DRUG_PREFIX

PHENOTYPE = "biolink:PhenotypicFeature"
PROCESS = "biolink:BiologicalProcessOrActivity"
#: Id prefixes of terms that arrive among the diseases but are something else.
CATEGORY_OF_PREFIX = {"GO": PROCESS, "HP": PHENOTYPE, "MP": PHENOTYPE, "OBA": PHENOTYPE}
#: Predicates for a gene and a process, the most specific first. A phenotype may keep the predicate of a disease.
PROCESS_PREDICATES = ("biolink:associated_with", "biolink:related_to")

AFFECTS = "biolink:affects"
#: Predicates that the qualifier style states as AFFECTS with a direction.
GENERALIZED = (LOWERS, RAISES, "biolink:regulates", AFFECTS)
#: How a drug acts, by the source's interaction type.
MECHANISMS = {
    "activator": "activation",
    "agonist": "agonism",
    "antagonist": "antagonism",
    "blocker": "molecular_channel_blockage",
    "cleavage": "cleavage",
    "inhibitor": "inhibition",
    "inverse agonist": "inverse_agonism",
    "modulator": "modulation",
    "negative modulator": "negative_modulation",
    "partial agonist": "partial_agonism",
    "positive modulator": "positive_modulation",
    "potentiator": "potentiation",
}


def _lookup(values: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[key]


def _true_category(node_id: str, category: str) -> Column:
    """The category that the id's prefix stands for if the node counts as a disease, else the one it has."""
    prefix = F.when(F.col(node_id).contains(":"), F.substring_index(node_id, ":", 1))
    return F.when(F.col(category) == DISEASE, F.coalesce(_lookup(CATEGORY_OF_PREFIX, prefix), category)).otherwise(F.col(category))


def split_node_categories(nodes: DataFrame) -> DataFrame:
    """Nodes with phenotypes and processes taken out of the disease category."""
    return nodes.withColumn("category", _true_category("id", "category"))


def split_edge_categories(edges: DataFrame, model_terms: DataFrame) -> DataFrame:
    """Edges that fit ``split_node_categories``: the object's category, and for processes a predicate that the model has."""
    known = model_terms.where(F.col("kind") == "predicate").where(F.col("term").isin(*PROCESS_PREDICATES))
    known = {row["term"] for row in known.select("term").distinct().collect()}  # at most as many as PROCESS_PREDICATES
    predicate = next((F.lit(p) for p in PROCESS_PREDICATES if p in known), F.col("predicate"))
    moved = edges.withColumn("_new", _true_category("object", "object_category"))
    to_process = (F.col("_new") == PROCESS) & (F.col("object_category") == DISEASE)
    return moved.withColumns(
        {"predicate": F.when(to_process, predicate).otherwise(F.col("predicate")), "object_category": F.col("_new")}
    ).select(edges.columns)


def qualified_edges(drug_gene: DataFrame) -> DataFrame:
    """Drug-gene edges as one general predicate with direction, aspect and mechanism; other predicates stay unqualified."""
    general = F.col("predicate").isin(*GENERALIZED)
    direction = F.when(F.col("predicate") == LOWERS, "decreased").when(F.col("predicate") == RAISES, "increased")
    return drug_gene.select(
        "subject",
        F.when(general, AFFECTS).otherwise(F.col("predicate")).alias("predicate"),
        "object",
        direction.alias("direction"),
        F.when(direction.isNotNull(), "activity").alias("aspect"),
        F.when(general, _lookup(MECHANISMS, F.col("source_relationship"))).alias("mechanism"),
        "source_relationship",
    )


def drug_spellings(drug_gene: DataFrame) -> DataFrame:
    """Spellings (upper case, single blanks) that several drug nodes share, with the nodes, their edges and their genes."""
    name = strip_ws(F.expr(f"substring(subject, {len(DRUG_PREFIX) + 1})"))
    links = drug_gene.groupBy("subject", "object").agg(F.count("*").alias("n"))
    return (
        links.withColumn("spelling", F.upper(F.regexp_replace(name, WHITESPACE_CLASS + "+", " ")))
        .groupBy("spelling")
        .agg(
            F.array_sort(F.collect_set("subject")).alias("ids"),
            F.sum("n").alias("n_edges"),
            F.count_distinct("object").alias("n_genes"),
        )
        .where(F.size("ids") > 1)
    )


def graph_diff(old_nodes: DataFrame, old_edges: DataFrame, new_nodes: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Nodes that only one of two builds has, or whose name or number of edges differs, with both names and numbers."""

    def build(nodes: DataFrame, edges: DataFrame, age: str) -> DataFrame:
        ends = edges.select(F.explode(F.array_distinct(F.array("subject", "object"))).alias("id"))
        counts = ends.groupBy("id").agg(F.count("*").alias("n"))
        return nodes.join(counts, "id", "left").select(
            "id", F.col("name").alias(f"{age}_name"), F.coalesce("n", F.lit(0).cast("long")).alias(f"{age}_edges")
        )

    both = build(old_nodes, old_edges, "old").join(build(new_nodes, new_edges, "new"), "id", "full")
    change = F.when(F.col("old_edges").isNull(), "added").when(F.col("new_edges").isNull(), "removed").otherwise("changed")
    same = F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_edges").eqNullSafe(F.col("new_edges"))
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return both.where(~same).select("id", change.alias("change"), "old_name", "new_name", count("old_edges"), count("new_edges"))
