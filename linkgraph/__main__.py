"""Command line: ``python -m linkgraph <build|update|gate|sample|labels|index|find|neighborhood> ...``."""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _session(app: str) -> SparkSession:
    return SparkSession.builder.appName(app).getOrCreate()


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="linkgraph")
    sub = p.add_subparsers(dest="cmd", required=True)

    b = sub.add_parser("build", help="build the graph from a folder of inputs")
    b.add_argument("--inputs", required=True, help="folder with interaction_claims, disease_associations, ...")
    b.add_argument("--out", required=True, help="output folder for nodes, edges and reports")
    b.add_argument("--no-ontology", action="store_true", help="skip normalization and the first naming pass")
    b.add_argument("--no-label-cache", action="store_true", help="skip the second naming pass")

    u = sub.add_parser("update", help="bring a stored graph up to a new delivery of both sources")
    u.add_argument("--inputs", required=True, help="folder with the new delivery and the same lookup tables as before")
    u.add_argument("--root", required=True, help="folder of the graph's versions; the first update starts it")

    g = sub.add_parser("gate", help="check a written graph; exit status 1 when it fails")
    g.add_argument("--graph", required=True)
    g.add_argument("--model-terms", required=True)
    g.add_argument("--allow", type=int, default=0)

    s = sub.add_parser("sample", help="draw a connected sample of both sources")
    s.add_argument("--claims", required=True)
    s.add_argument("--associations", required=True)
    s.add_argument("--crosswalk", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--n", type=int, default=150)
    s.add_argument("--seed", type=int, default=42)

    lab = sub.add_parser("labels", help="refresh the versioned label cache from term lookups")
    lab.add_argument("--graph", required=True, help="written graph whose unnamed disease ids need labels")
    lab.add_argument("--lookups", required=True)
    lab.add_argument("--cache-root", required=True)
    lab.add_argument("--seed-cache", default=None)
    lab.add_argument("--rebuild", action="store_true")

    i = sub.add_parser("index", help="write the tables for look-ups beside a written graph")
    i.add_argument("--graph", required=True)
    i.add_argument("--crosswalk", required=True)

    f = sub.add_parser("find", help="find nodes of an indexed graph by any name or id")
    f.add_argument("--graph", required=True)
    f.add_argument("text")

    n = sub.add_parser("neighborhood", help="show drugs and diseases of one gene of an indexed graph")
    n.add_argument("--graph", required=True)
    n.add_argument("--drugs", type=int, default=8)
    n.add_argument("--diseases", type=int, default=10)
    n.add_argument("gene", help="the gene's id, as find gives it")

    args = p.parse_args(argv)
    spark = _session(f"linkgraph-{args.cmd}")
    if args.cmd == "build":
        from linkgraph.plans.build_job import run_build
        from linkgraph.plans.graph import BuildOptions

        stats = run_build(
            spark, args.inputs, args.out, BuildOptions(not args.no_ontology, not args.no_label_cache)
        )
        print(json.dumps(stats, default=str, indent=2))
        return 0
    if args.cmd == "update":
        from linkgraph.plans.update_job import run_update

        print(json.dumps({"changed_edges": run_update(spark, args.inputs, args.root).count()}))
        return 0
    if args.cmd == "gate":
        from linkgraph.plans.gate_job import gate_passed, run_gate

        gate = run_gate(spark, args.graph, args.model_terms, args.allow)
        gate.show()
        return 0 if gate_passed(gate) else 1
    if args.cmd == "sample":
        from linkgraph.plans.sampling_job import run_sampling

        print(json.dumps(run_sampling(spark, args.claims, args.associations, args.crosswalk, args.out, args.n, args.seed), indent=2))
        return 0
    if args.cmd == "index":
        from linkgraph.plans.lookup_job import run_index
        from linkgraph.sources.inputs import read_crosswalk

        run_index(spark, args.graph, read_crosswalk(spark, args.crosswalk))
        return 0
    if args.cmd in ("find", "neighborhood"):
        from linkgraph.plans.lookup_job import find, stored_neighborhood

        rows = find(spark, args.graph, args.text) if args.cmd == "find" else stored_neighborhood(spark, args.graph, args.gene, args.drugs, args.diseases)
        for row in rows.toLocalIterator():
            print(json.dumps(row.asDict(), ensure_ascii=False))
        return 0
    if args.cmd == "labels":
        from linkgraph.operators import naming
        from linkgraph.plans.build_job import read_graph
        from linkgraph.plans.label_job import run_label_refresh
        from linkgraph.sources.inputs import read_term_lookups

        nodes, _ = read_graph(spark, args.graph)
        path = run_label_refresh(
            spark,
            args.cache_root,
            naming.find_unlabeled(nodes),
            read_term_lookups(spark, args.lookups),
            rebuild=args.rebuild,
            seed_path=args.seed_cache,
        )
        print(path)
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
