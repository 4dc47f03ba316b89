"""Claims are cleaned without holding whole input files in memory."""

from __future__ import annotations

from linkgraph.operators.ingest import CLAIM_COLUMNS, ingest_interactions

SCHEMA = ", ".join(f"{c} {'long' if c == 'pmid' else 'string'}" for c in CLAIM_COLUMNS)


def test_rows_are_dealt_out_before_repeats_are_removed(spark):
    rows = [(" TP53", "A　", "", "N/A", "db", 1), ("TP53", "A", None, None, "db", 1), ("É", "é", "x", "e", "db", None), (" ", "A", "x", "e", "db", 1)]
    clean = ingest_interactions(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, clean.collect())) == [("TP53", "A", "other/unknown", None, "db", 1), ("É", "é", "x", "e", "db", None)]
    plan = clean._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange", 1)[1]


def test_rows_go_to_all_partitions(spark):
    """A few large partitions would take much memory each."""
    rows = spark.range(1000).selectExpr(*[f"{'id' if c == 'pmid' else 'string(id)'} AS {c}" for c in CLAIM_COLUMNS])
    assert ingest_interactions(rows).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
