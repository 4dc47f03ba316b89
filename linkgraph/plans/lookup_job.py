"""Look-ups in a written graph: tables sorted for searching beside it, and the questions that they answer.

``run_index`` writes ``name_index`` in the order of its terms and ``edges_by_gene`` in the order of its genes, with a Bloom filter for these
columns in each file. A search then opens the few files that may hold its key, and no source table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions import search_key
from linkgraph.operators import paths
from linkgraph.operators.crosswalk import crosswalk_by_accession, crosswalk_by_symbol
from linkgraph.operators.lookup import edges_by_gene, name_index
from linkgraph.operators.mapping import DRUG_GENE_SOURCE
from linkgraph.plans.build_job import NORMALIZATION_REPORT, SYNONYMS, read_graph
from linkgraph.sources.files import exists

NAME_INDEX = "name_index"
BY_GENE = "edges_by_gene"
SYNONYM_SCHEMA = "id string, primary_symbol string, synonym string"


def write_sorted(df: DataFrame, key: str, path: str) -> None:
    """``df`` in ranges of ``key``, each sorted by it, with Bloom filters."""
    option = f"parquet.bloom.filter.enabled#{key}"
    df.repartitionByRange(key).sortWithinPartitions(key).write.option(option, "true").parquet(path)


def run_index(spark: SparkSession, graph_dir: str, crosswalk: DataFrame) -> None:
    """Writes both tables beside the graph in ``graph_dir``; the symbols and Ensembl ids of its genes are taken from ``crosswalk``."""
    nodes, edges = read_graph(spark, graph_dir)
    written = {name: os.path.join(graph_dir, name) for name in (SYNONYMS, NORMALIZATION_REPORT)}
    tables = {name: spark.read.parquet(path) if exists(spark, path) else None for name, path in written.items()}
    synonyms = tables[SYNONYMS] if tables[SYNONYMS] is not None else spark.createDataFrame([], SYNONYM_SCHEMA)
    index = name_index(nodes, synonyms, crosswalk_by_symbol(crosswalk), crosswalk_by_accession(crosswalk), tables[NORMALIZATION_REPORT])
    write_sorted(index, "term", os.path.join(graph_dir, NAME_INDEX))
    write_sorted(edges_by_gene(edges, nodes), "gene", os.path.join(graph_dir, BY_GENE))


def find(spark: SparkSession, graph_dir: str, text: str) -> DataFrame:
    """The index rows of ``text``: each node known by it, whatever its case and white space."""
    term = spark.range(1).select(search_key(F.lit(text))).first()[0]
    return spark.read.parquet(os.path.join(graph_dir, NAME_INDEX)).where(F.col("term") == term)


def stored_neighborhood(spark: SparkSession, graph_dir: str, gene: str, max_drugs: int = 8, max_diseases: int = 10) -> DataFrame:
    """What ``paths.neighborhood`` gives for ``gene``, from the written tables."""
    own = spark.read.parquet(os.path.join(graph_dir, BY_GENE)).where(F.col("gene") == gene)
    is_drug = F.col("knowledge_source") == DRUG_GENE_SOURCE
    ends = own.select(
        F.when(is_drug, F.col("node_id")).otherwise(F.col("gene")).alias("subject"),
        "predicate",
        F.when(is_drug, F.col("gene")).otherwise(F.col("node_id")).alias("object"),
        "knowledge_source",
    )
    names = own.select(F.col("node_id").alias("id"), F.col("node_name").alias("name")).distinct()
    return paths.neighborhood(ends, names, gene, max_drugs, max_diseases)
