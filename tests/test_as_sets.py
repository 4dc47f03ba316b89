"""Questions that repeated edges don't change get the same answer without removing repeated claims first."""

from __future__ import annotations

import re

import pytest

from linkgraph.plans import queries


def test_edges_and_nodes_are_the_same(spark, small_dir):
    g = queries.graph(spark, small_dir)
    for whole, quick in ((g.final_edges, g.as_sets.final_edges), (g.final_nodes, g.as_sets.final_nodes)):
        assert set(quick.collect()) == set(whole.collect())


@pytest.mark.parametrize("name", ["quality_gate", "category_suggestions", "gene_synonyms"])
def test_only_columns_of_the_answer_are_read(spark, small_dir, name):
    """Publications would tell repeated claims apart; here they aren't needed."""
    plan = getattr(queries, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "pmid" not in re.sub(r"(?m)^.*Relation .*$", "", plan)


def test_types_with_a_predicate_are_left_out_before_claims_are_dealt_out(spark, small_dir):
    plan = queries.unmapped_type_counts(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan.split("RepartitionByExpression", 1)[1]
