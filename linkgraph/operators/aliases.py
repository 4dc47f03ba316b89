"""Alias table shipped beside the graph: alternate symbols of each gene node.

Aliases are output only and never used to resolve genes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.mapping import GENE


def gene_synonyms(nodes: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per (gene node, alternate symbol): id, primary_symbol, synonym."""
    genes = nodes.where(F.col("category") == GENE).select(
        "id", F.col("name").alias("primary_symbol"), F.regexp_replace("id", "^[^:]*:", "").alias("_key")
    )
    a = aliases.select(F.col("entrez_id").cast("string").alias("_key"), "synonyms")
    return genes.join(a, "_key", "inner").select(
        "id", "primary_symbol", F.explode("synonyms").alias("synonym")
    )


def alias_stats(synonyms: DataFrame) -> DataFrame:
    """One row: synonym rows and distinct genes (0 and 0 when empty)."""
    return synonyms.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_genes"))
