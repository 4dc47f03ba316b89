"""Writes the graph with phenotypes and processes taken out of the disease category."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from linkgraph.operators import curation
from linkgraph.plans.build_job import EDGES, NODES, read_graph
from linkgraph.sinks.tables import write_table


def run_category_split(nodes: DataFrame, edges: DataFrame, model_terms: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the retyped ``nodes`` and ``edges`` next to each other in ``out_dir``; returns both as written."""
    write_table(curation.split_node_categories(nodes), os.path.join(out_dir, NODES))
    write_table(curation.split_edge_categories(edges, model_terms), os.path.join(out_dir, EDGES))
    return read_graph(nodes.sparkSession, out_dir)
