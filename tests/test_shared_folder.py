"""Where intermediate tables go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from linkgraph.plans.materialize import cut_lineage
from linkgraph.sinks.shared import saved, shared_folder


def test_a_cluster_needs_a_shared_folder(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = lambda folder: SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: folder), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session(None))
    assert shared_folder(session("hdfs:///shared")).startswith("hdfs:///shared/")
    assert saved(spark.range(3)).count() == 3


def test_tables_of_a_build_are_kept_by_column(spark):
    kept = cut_lineage(spark.range(3).selectExpr("id", "CAST(NULL AS string) AS name"))
    assert kept.inputFiles() and sorted(r["id"] for r in kept.select("id").collect()) == [0, 1, 2]
