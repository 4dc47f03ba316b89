"""The graph build job: read the inputs once, write the graph and its reports.

Outputs under ``out_dir``: ``nodes`` and ``edges`` (always; an empty edge
table keeps its seven columns), and ``normalization_report``,
``naming_report`` and ``gene_synonyms`` when they have rows. The statistics
(mapping, normalization, naming coverage, synonyms) are one-row aggregates
returned as a dict. The written node and edge tables are the hand-over to
every later job (gate, queries): reading them back cuts the lineage of the
build.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators import aliases, mapping, naming
from linkgraph.plans.graph import BuildOptions, GraphBuild
from linkgraph.plans.materialize import cut_lineage
from linkgraph.sinks.tables import write_if_rows, write_table
from linkgraph.sources.inputs import GraphInputs, load_inputs

NODES = "nodes"
EDGES = "edges"
NORMALIZATION_REPORT = "normalization_report"
NAMING_REPORT = "naming_report"
SYNONYMS = "gene_synonyms"


def _one_row(df: DataFrame | None) -> dict:
    if df is None:
        return {}
    rows = df.collect()
    return rows[0].asDict(recursive=True) if rows else {}


def run_build(
    spark: SparkSession,
    inputs: GraphInputs | str,
    out_dir: str,
    options: BuildOptions | None = None,
) -> dict:
    """Build the graph from ``inputs`` (or a folder of inputs) and write it to ``out_dir``."""
    if isinstance(inputs, str):
        inputs = load_inputs(spark, inputs)
    references = {name: cut_lineage(getattr(inputs, name)) for name in ("crosswalk", "ontology") if inputs.has(name)}
    inputs = GraphInputs(
        claims=inputs.claims,
        associations=inputs.associations,
        predicate_map=inputs.predicate_map,
        label_cache=inputs.label_cache,
        **references,
    )
    g = GraphBuild(inputs, options)
    # Source and publication only tell repeated claims apart.
    g.__dict__["resolved_claims"] = g.resolved_claims.select("gene_id", "gene_symbol", "drug_name", "interaction_type")
    # Each of these feeds several outputs and statistics, and is computed once, in this order.
    shared = ["resolved_claims", "resolved_pairs", *["normalize_report"] * g.has_ontology, "normalized_nodes", "naming_report"]
    for name in shared:
        g.__dict__[name] = cut_lineage(getattr(g, name))

    edges_path = write_table(g.final_edges.select(*mapping.EDGE_COLUMNS), os.path.join(out_dir, EDGES))
    nodes_path = write_table(g.final_nodes.select(*mapping.NODE_COLUMNS), os.path.join(out_dir, NODES))
    written = {"nodes": nodes_path, "edges": edges_path}
    if g.normalize_report is not None and write_if_rows(
        g.normalize_report, os.path.join(out_dir, NORMALIZATION_REPORT)
    ):
        written["normalization_report"] = os.path.join(out_dir, NORMALIZATION_REPORT)
    if write_if_rows(g.naming_report, os.path.join(out_dir, NAMING_REPORT)):
        written["naming_report"] = os.path.join(out_dir, NAMING_REPORT)

    nodes = spark.read.parquet(nodes_path)
    synonyms = aliases.gene_synonyms(nodes, g.aliases)
    if write_if_rows(synonyms, os.path.join(out_dir, SYNONYMS)):
        written["gene_synonyms"] = os.path.join(out_dir, SYNONYMS)

    stats = {
        "mapping": _one_row(g.mapping_stats),
        "normalization": _one_row(g.normalize_stats),
        "naming": [r.asDict() for r in naming.naming_coverage(g.naming_report).collect()],
        "synonyms": _one_row(aliases.alias_stats(synonyms)),
        "written": written,
    }
    for kept in (*references.values(), *[getattr(g, name) for name in shared]):
        kept.unpersist()
    return stats


def read_graph(spark: SparkSession, graph_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written (nodes, edges) of a build."""
    return (
        spark.read.parquet(os.path.join(graph_dir, NODES)),
        spark.read.parquet(os.path.join(graph_dir, EDGES)),
    )
