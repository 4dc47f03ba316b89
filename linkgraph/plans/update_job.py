"""Updates of a stored graph: a new delivery of both sources changes only what its new and missing rows support.

Each update writes a new version of the graph, a folder ``v000001``, ``v000002`` ... with

* ``nodes`` and ``edges``, equal to those of a whole build, so that every job for a written graph takes the folder;
* ``edge_changes``, the edges whose number differs from the version before;
* ``claims_log``, ``pairs_log`` and ``support_log``: cleaned source rows, and reasons for a node to exist, that came (step 1) or
  went (step -1). The sum over the logs of all versions is the present state, so a log is never written again.

Edges are written last and commit the version: an update that stopped half way is skipped by readers and done anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import ingest, mapping, normalize
from linkgraph.operators.mapping import EDGE_COLUMNS, NODE_COLUMNS
from linkgraph.plans.build_job import EDGES, NODES
from linkgraph.plans.graph import BuildOptions, GraphBuild
from linkgraph.sinks.shared import saved
from linkgraph.sinks.tables import write_table
from linkgraph.sinks.versions import next_version_path, version_paths
from linkgraph.sources.inputs import GraphInputs, load_inputs

CLAIMS_LOG, PAIRS_LOG, SUPPORT_LOG = "claims_log", "pairs_log", "support_log"
EDGE_CHANGES = "edge_changes"
REFERENCES = "references"
SUPPORT = ["node_id", "kind", "id", "name"]
#: Repeats of one edge that are written from one array.
REPEATS = 100_000


def reference_digests(g: GraphBuild) -> DataFrame:
    """(name, digest) of each table that the build looks things up in."""
    used = ["crosswalk", "predicate_map", *["ontology"] * g.has_ontology, *["label_cache"] * g.has_label_cache]
    digest = F.sum(F.xxhash64("*").cast("decimal(20,0)")).cast("string").alias("digest")
    parts = [getattr(g.inputs, name).agg(digest).select(F.lit(name).alias("name"), "digest") for name in used]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_steps(rows: DataFrame, log: DataFrame | None) -> DataFrame:
    """The ``rows`` that ``log`` doesn't hold (step 1), and those that only ``log`` holds (step -1), each once.

    ``rows`` may repeat: repeats are removed and rows compared in the one pass that deals out both.
    """
    both = rows.withColumns({"given": F.lit(1), "known": F.lit(0)})
    if log is not None:
        both = both.unionByName(log.select(*rows.columns, F.lit(0).alias("given"), F.col("step").alias("known")))
    both = both.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *rows.columns)
    return both.groupBy(*rows.columns).agg((F.max("given") - F.sum("known")).cast("int").alias("step")).where("step <> 0")


def derived_steps(g: GraphBuild, claims: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What source rows with a ``step`` add to and take from the number of each final edge and of each node's reasons."""
    claims = mapping.resolve_by_symbol(claims, g.by_symbol)
    pairs = mapping.resolve_by_accession(pairs, g.by_accession)
    mapped = mapping.map_predicates(claims, g.predicates, "step")
    drug_gene = mapping.edges_drug_gene(mapped, "step")
    gene_disease = mapping.edges_gene_disease(pairs, "step")
    reason = lambda rows, kind, node, name: rows.select(F.lit(kind).alias("kind"), F.col(node).alias("id"), name.alias("name"), "step")
    support = (
        reason(claims, "symbol", "gene_id", F.upper("gene_symbol"))
        .unionByName(reason(pairs, "accession", "gene_id", F.col("target_id")))
        .unionByName(reason(drug_gene, "drug", "subject", F.lit("")))
        .unionByName(reason(gene_disease, "disease", "object", F.lit("")))
        .groupBy("kind", "id", "name")
        .agg(F.sum("step").alias("step"))
        .where("step <> 0")
    )
    node_id = F.col("id")
    edges = gene_disease
    if g.has_ontology:
        report = normalize.normalize_report(mapping.disease_nodes(gene_disease), g.xref_unique)
        edges = normalize.normalize_edges(edges, report)
        support = support.join(report.where("normalized").select(F.col("source_id").alias("id"), "mondo_id"), "id", "left")
        node_id = F.coalesce("mondo_id", "id")
    # Claims are summed up before they become edges, so that what all edges have in common is not moved with each.
    step = F.sum("step").alias("step")
    mapped = mapped.groupBy(*[c for c in mapped.columns if c != "step"]).agg(step)
    edges = mapping.edges_drug_gene(mapped, "step").unionByName(edges.groupBy(*EDGE_COLUMNS).agg(step)).where("step <> 0")
    return edges, support.withColumn("node_id", node_id).select(*SUPPORT, "step")


def edge_changes(steps: DataFrame, old: DataFrame | None) -> DataFrame:
    """The edges in ``steps`` with their number before (old_edges) and after (new_edges)."""
    before = F.lit(0).cast("long")
    if old is not None:
        counts = old.join(steps, EDGE_COLUMNS, "left_semi").groupBy(*EDGE_COLUMNS).agg(F.count("*").alias("n"))
        steps, before = steps.join(counts, EDGE_COLUMNS, "left"), F.coalesce("n", before)
    return steps.select(*EDGE_COLUMNS, before.alias("old_edges"), (before + F.col("step")).alias("new_edges"))


def changed_edges(changes: DataFrame, old: DataFrame | None) -> DataFrame:
    """``old`` with the edges in ``changes`` replaced by their new number of rows."""
    begins = changes.where("new_edges > 0").withColumn("begin", F.explode(F.expr(f"sequence(1L, new_edges, {REPEATS}L)")))
    new = begins.select(*EDGE_COLUMNS, F.explode(F.expr(f"sequence(begin, least(new_edges, begin + {REPEATS - 1}))"))).select(*EDGE_COLUMNS)
    return new if old is None else old.join(changes, EDGE_COLUMNS, "left_anti").select(*EDGE_COLUMNS).unionByName(new)


def changed_nodes(g: GraphBuild, steps: DataFrame, log: DataFrame | None, old: DataFrame | None) -> DataFrame:
    """``old`` with those nodes derived anew that gained or lost a reason."""
    zero = F.lit(0).cast("long")
    reasons = steps.select(*SUPPORT, zero.alias("before"), F.col("step").alias("after"))
    if log is not None:
        reasons = reasons.unionByName(log.select(*SUPPORT, F.col("step").alias("before"), F.col("step").alias("after")))
    reasons = saved(reasons.groupBy(*SUPPORT).agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    touched = reasons.where("(before > 0) <> (after > 0)").select("node_id").distinct()
    present = reasons.where("after > 0").join(touched, "node_id", "left_semi")
    of = lambda kind, **names: present.where(F.col("kind") == kind).select(*[F.col(c).alias(name) for c, name in names.items()])
    part = GraphBuild(g.inputs, g.options)
    part.__dict__.update(
        resolved_claims=of("symbol", id="gene_id", name="gene_symbol"),
        resolved_pairs=of("accession", id="gene_id", name="target_id"),
        drug_gene_edges=of("drug", id="subject"),
        gene_disease_edges=of("disease", id="object"),
    )
    new = part.final_nodes.select(*NODE_COLUMNS)
    return new if old is None else old.join(touched.withColumnRenamed("node_id", "id"), "id", "left_anti").select(*NODE_COLUMNS).unionByName(new)


def run_update(spark: SparkSession, inputs: GraphInputs | str, root: str, options: BuildOptions | None = None) -> DataFrame:
    """Brings the graph under ``root`` up to the delivery ``inputs``, and returns the edges whose number changed.

    ``inputs`` (or a folder of inputs) holds both sources as a whole. The first delivery starts the graph. One that is stored already changes
    no file and returns no rows. The crosswalk, the predicate map, the ontology and the label cache must be those that the graph was
    started with, as they bear on every row; with others, start a graph under a new ``root``.
    """
    g = GraphBuild(load_inputs(spark, inputs) if isinstance(inputs, str) else inputs, options)
    versions = [path for _, path in version_paths(root, EDGES)]
    last = lambda name: spark.read.parquet(os.path.join(versions[-1], name)) if versions else None
    log = lambda name: spark.read.parquet(*[os.path.join(path, name) for path in versions]) if versions else None

    references = {row["name"]: row["digest"] for row in reference_digests(g).collect()}  # one row per table
    if versions:
        known = {row["name"]: row["digest"] for row in last(REFERENCES).collect()}
        changed = sorted(name for name in known.keys() | references.keys() if known.get(name) != references.get(name))
        if changed:
            raise ValueError(f"{', '.join(changed)} changed since {root} was started; start a graph in a new folder")

    claims = row_steps(ingest.cleaned_claims(g.inputs.claims), log(CLAIMS_LOG))
    pairs = row_steps(ingest.cleaned_pairs(g.inputs.associations), log(PAIRS_LOG))
    if versions:  # a new graph has no need to look before it writes
        claims, pairs = saved(claims), saved(pairs)
        if claims.isEmpty() and pairs.isEmpty():
            return last(EDGE_CHANGES).limit(0)

    path = next_version_path(root)
    stored = lambda name, rows: spark.read.parquet(write_table(rows, os.path.join(path, name)))
    stored(REFERENCES, spark.createDataFrame(list(references.items()), "name string, digest string"))
    edges, support = derived_steps(g, stored(CLAIMS_LOG, claims), stored(PAIRS_LOG, pairs))
    support = stored(SUPPORT_LOG, support)
    changes = stored(EDGE_CHANGES, edge_changes(saved(edges) if versions else edges, last(EDGES)))
    write_table(changed_nodes(g, support, log(SUPPORT_LOG), last(NODES)), os.path.join(path, NODES))
    write_table(changed_edges(changes, last(EDGES)), os.path.join(path, EDGES))
    return changes
