"""Quality gate over a written graph: vocabulary and naming checks.

``run_gate`` returns the one-row gate; ``gate_passed`` turns it into the
boolean a pipeline step exits on (status 1 when the gate fails).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.operators import mapping, quality
from linkgraph.plans.build_job import read_graph
from linkgraph.sources.inputs import read_model_terms


def run_gate(
    spark: SparkSession,
    graph_dir: str,
    model_terms_path: str,
    allow: int = 0,
    category: str = mapping.DISEASE,
) -> DataFrame:
    """One row (terms_ok, naming_ok, passed) over the nodes and edges written in ``graph_dir``."""
    nodes, edges = read_graph(spark, graph_dir)
    violations = quality.vocab_violations(nodes, edges, read_model_terms(spark, model_terms_path))
    return quality.quality_gate(violations, quality.naming_gate(nodes, allow, category))


def gate_passed(gate: DataFrame) -> bool:
    """The gate's ``passed`` value (collects its single row)."""
    return bool(gate.select("passed").first()[0])
