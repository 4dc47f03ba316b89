"""The connected sampling job: anchor genes, capped samples of both sources, checks.

Writes ``claims`` and ``associations`` samples under ``out_dir`` and returns
the interaction type counts of the claim sample and the number of sampled
genes linked on both sides.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from linkgraph.operators import crosswalk, sampling
from linkgraph.sinks.tables import write_table
from linkgraph.sources.inputs import read_associations, read_claims, read_crosswalk


def run_sampling(
    spark: SparkSession,
    claims_path: str,
    associations_path: str,
    crosswalk_path: str,
    out_dir: str,
    n: int = sampling.DEFAULT_KEYS,
    seed: int = sampling.DEFAULT_SEED,
    claim_cap: int = sampling.CLAIM_CAP,
    association_cap: int = sampling.ASSOCIATION_CAP,
) -> dict:
    claims = read_claims(spark, claims_path)
    associations = read_associations(spark, associations_path)
    genes = read_crosswalk(spark, crosswalk_path)
    anchors = sampling.sample_keys(sampling.shared_keys(crosswalk.claimed_accessions(claims, genes), associations), n, seed)
    fan = crosswalk.crosswalk_fanout(crosswalk.claims_of(claims, genes, anchors), genes)
    claims_out = write_table(sampling.sample_claims(fan, anchors, claim_cap, seed), os.path.join(out_dir, "claims"))
    assoc_out = write_table(
        sampling.sample_associations(associations, anchors, association_cap, seed),
        os.path.join(out_dir, "associations"),
    )
    claims_sample = spark.read.parquet(claims_out)
    assoc_sample = spark.read.parquet(assoc_out)
    return {
        "claims": claims_out,
        "associations": assoc_out,
        "interaction_types": [r.asDict() for r in sampling.interaction_type_counts(claims_sample).collect()],
        "connected_genes": sampling.sample_connectivity(claims_sample, assoc_sample).count(),
    }
