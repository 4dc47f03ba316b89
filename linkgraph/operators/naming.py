"""Name graph nodes from prioritised label sources, with an audit report.

Pass 1 gives disease-ontology nodes the label of their live ontology term.
Pass 2 looks up every node that still shows an identifier where a name
belongs (any category) in the label cache. Categories are never changed; a
category that the prefix suggests is only reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import is_unlabeled, prefix_or_empty, strip_ws
from linkgraph.operators.xref import ONTOLOGY_PREFIX

PRIMARY_SOURCE = "mondo_release"
PRIMARY_ONTOLOGY = "mondo"
FALLBACK_SOURCE = "ols4"

# Categories that an id prefix suggests for nodes typed as disease (report only).
PROCESS_CATEGORY = "biolink:BiologicalProcessOrActivity"
PHENOTYPE_CATEGORY = "biolink:PhenotypicFeature"
SUGGESTED_CATEGORY_BY_PREFIX = {
    "GO": PROCESS_CATEGORY,
    "HP": PHENOTYPE_CATEGORY,
    "MP": PHENOTYPE_CATEGORY,
    "OBA": PHENOTYPE_CATEGORY,
}


def suggested_category(prefix):
    expr = F.lit(None).cast("string")
    for p, cat in reversed(list(SUGGESTED_CATEGORY_BY_PREFIX.items())):
        expr = F.when(prefix == p, cat).otherwise(expr)
    return expr


def label_cache_scan(label_cache: DataFrame) -> DataFrame:
    """Usable cache labels: curie, label, ontology trimmed; obsolete as boolean; blank labels dropped."""
    def txt(c):
        return strip_ws(F.coalesce(F.col(c), F.lit("")))

    return label_cache.select(
        txt("curie").alias("curie"),
        txt("label").alias("label"),
        txt("ontology").alias("ontology"),
        (F.lower(txt("obsolete")) == "true").alias("obsolete"),
    ).where(F.col("label") != "")


def unlabeled_flag(nodes: DataFrame) -> DataFrame:
    """Every node with its id, name and whether the name is really an identifier."""
    return nodes.select("id", "name", is_unlabeled("id", "name").alias("unlabeled"))


def name_primary(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Nodes whose 'MONDO:' id has a live ontology label take that label as name."""
    lab = labels.select(F.col("id").alias("_lid"), F.col("label").alias("_label"))
    return (
        nodes.join(lab, nodes["id"] == F.col("_lid"), "left")
        .select(
            "id",
            "category",
            F.when(F.col("id").startswith(ONTOLOGY_PREFIX) & F.col("_label").isNotNull(), F.col("_label"))
            .otherwise(F.col("name"))
            .alias("name"),
        )
    )


def _with_cache_label(nodes: DataFrame, cache: DataFrame) -> DataFrame:
    c = cache.select(
        F.col("curie").alias("_curie"),
        F.col("label").alias("_label"),
        F.col("ontology").alias("_ontology"),
        F.col("obsolete").alias("_obsolete"),
    )
    return nodes.join(c, strip_ws(nodes["id"]) == F.col("_curie"), "left")


def name_fallback(primary: DataFrame, cache: DataFrame) -> DataFrame:
    """Nodes still unlabeled after pass 1 whose trimmed id is in the label cache take its label."""
    return _with_cache_label(primary, cache).select(
        "id",
        "category",
        F.when(is_unlabeled("id", "name") & F.col("_label").isNotNull(), F.col("_label"))
        .otherwise(F.col("name"))
        .alias("name"),
    )


REPORT_COLUMNS = [
    "id",
    "prefix",
    "previous_name",
    "label",
    "label_source",
    "label_ontology",
    "obsolete_term",
    "matched",
    "current_category",
    "suggested_category",
]


def naming_report(normalized: DataFrame, labels: DataFrame, primary: DataFrame, cache: DataFrame) -> DataFrame:
    """Audit rows of both naming passes; a node examined by both has two rows.

    Each pass contributes rows only when its label source has rows.
    """
    has_labels = labels.select(F.count(F.lit(1)) > 0).scalar()
    has_cache = cache.select(F.count(F.lit(1)) > 0).scalar()
    lab = labels.select(F.col("id").alias("_lid"), F.col("label").alias("_label"))
    pass1 = (
        normalized.where(F.col("id").startswith(ONTOLOGY_PREFIX) & has_labels)
        .join(lab, F.col("id") == F.col("_lid"), "left")
        .select(
            "id",
            F.lit("MONDO").alias("prefix"),
            F.col("name").alias("previous_name"),
            F.col("_label").alias("label"),
            F.lit(PRIMARY_SOURCE).alias("label_source"),
            F.lit(PRIMARY_ONTOLOGY).alias("label_ontology"),
            F.lit(None).cast("boolean").alias("obsolete_term"),
            F.col("_label").isNotNull().alias("matched"),
            F.col("category").alias("current_category"),
            F.lit(None).cast("string").alias("suggested_category"),
        )
    )
    todo = primary.where(is_unlabeled("id", "name") & has_cache)
    pass2 = _with_cache_label(todo, cache).select(
        strip_ws("id").alias("id"),
        prefix_or_empty(strip_ws("id")).alias("prefix"),
        F.col("name").alias("previous_name"),
        F.col("_label").alias("label"),
        F.lit(FALLBACK_SOURCE).alias("label_source"),
        F.col("_ontology").alias("label_ontology"),
        F.col("_obsolete").alias("obsolete_term"),
        F.col("_label").isNotNull().alias("matched"),
        F.col("category").alias("current_category"),
        suggested_category(prefix_or_empty(strip_ws("id"))).alias("suggested_category"),
    )
    return pass1.unionByName(pass2)


def naming_coverage(report: DataFrame) -> DataFrame:
    """Per label source: examined rows and rows that got a label."""
    return report.groupBy("label_source").agg(
        F.count_if("matched").alias("n_matched"), F.count(F.lit(1)).alias("n_rows")
    )


def category_suggestions(report: DataFrame) -> DataFrame:
    """Report rows with a suggested category, counted by prefix."""
    return (
        report.where(F.col("suggested_category").isNotNull())
        .groupBy("prefix")
        .agg(F.min("suggested_category").alias("suggested_category"), F.count(F.lit(1)).alias("n"))
    )


def find_unlabeled(nodes: DataFrame, category: str | None = "biolink:Disease") -> DataFrame:
    """Distinct trimmed ids of nodes (of ``category``, all when None) still named by their id."""
    n = nodes if category is None else nodes.where(F.col("category") == category)
    return n.where(is_unlabeled("id", "name")).select(strip_ws("id").alias("id")).distinct()


def unnamed_by_prefix(unlabeled_ids: DataFrame) -> DataFrame:
    """Unlabeled ids counted by prefix ('' when an id has no ':')."""
    return unlabeled_ids.groupBy(prefix_or_empty("id").alias("prefix")).agg(F.count(F.lit(1)).alias("n"))
