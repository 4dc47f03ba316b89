"""Readers: header variants, delimiters, formats and required columns."""

from __future__ import annotations

import os

import pytest

from linkgraph.operators.ingest import CLAIM_COLUMNS, claims_with_publications, ingest_interactions
from linkgraph.sources import read_associations, read_claims, read_crosswalk
from linkgraph.sources.tables import canonical_header, format_of, resolve_roles, sniff_delimiter


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_canonical_header_and_format():
    assert canonical_header("  Gene Name ") == "gene_name"
    assert format_of("/x/a.parquet") == "parquet"
    assert format_of("/x/a.TSV") == "tsv"
    assert format_of("/x/a.txt") == "tsv"
    assert format_of("/x/a.csv") == "csv"


def test_claims_csv_with_header_variants(spark, scratch_dir):
    path = write(
        os.path.join(scratch_dir, "claims.csv"),
        'Gene Name,DRUG,Interaction Types,notes\n'
        ' tp53 ,ASPIRIN,inhibitor,"a, quoted ""note"""\n'
        "BRCA1,Olaparib,,\n",
    )
    df = read_claims(spark, path)
    assert df.columns == ["gene_symbol", "drug_name", "interaction_type", "ensembl_id", "claim_source", "pmid"]
    rows = sorted(df.collect(), key=lambda r: r.drug_name)
    assert rows[0].gene_symbol == " tp53 "
    assert rows[0].interaction_type == "inhibitor"
    assert rows[1].ensembl_id is None and rows[1].pmid is None


def test_missing_required_column_fails_before_reading(spark, scratch_dir):
    path = write(os.path.join(scratch_dir, "claims.csv"), "gene_name,interaction_type\nTP53,inhibitor\n")
    with pytest.raises(ValueError, match="drug_name"):
        read_claims(spark, path)


def test_resolve_roles_by_substring():
    from linkgraph.sources.inputs import CROSSWALK_ROLES

    found = resolve_roles(["Approved Symbol", "NCBI Entrez Gene ID", "Ensembl ID(supplied by Ensembl)"], CROSSWALK_ROLES)
    assert found["symbol"] == "Approved Symbol"
    assert found["entrez_id"] == "NCBI Entrez Gene ID"
    assert found["ensembl_gene_id"] == "Ensembl ID(supplied by Ensembl)"
    assert found["alias_symbol"] is None


def test_tsv_crosswalk_and_sniffed_delimiter(spark, scratch_dir):
    tsv = write(
        os.path.join(scratch_dir, "xw.tsv"),
        "symbol\tentrez_id\tensembl_gene_id\talias_symbol\n TP53\t7157\tENSG00000141510\tp53|LFS1\n",
    )
    df = read_crosswalk(spark, tsv)
    row = df.collect()[0]
    assert row.entrez_id == 7157 and row.alias_symbol == "p53|LFS1" and row.symbol == " TP53"
    semi = write(os.path.join(scratch_dir, "assoc.txt.csv"), "targetId;diseaseId;score\nENSG1;EFO_1;0.5\n")
    assert sniff_delimiter(spark, semi) == ";"
    a = read_associations(spark, semi).collect()[0]
    assert (a.target_id, a.disease_id, a.association_score) == ("ENSG1", "EFO_1", 0.5)


def test_missing_tokens_and_lists_in_numeric_columns(spark, scratch_dir):
    from linkgraph.sources.inputs import read_associations, read_claims

    claims = write(os.path.join(scratch_dir, "claims.tsv"), "gene_name\tdrug_name\tPMIDs\nA\tB\t123,456\nA\tC\tNA\nA\tD\t\nA\tE\t 7\n")
    assert [r.pmid for r in read_claims(spark, claims).collect()] == [123, None, None, 7]
    scores = write(os.path.join(scratch_dir, "scores.csv"), "targetId,diseaseId,score\nE1,EFO_1,NA\nE1,EFO_2,0.5\n")
    assert [r.association_score for r in read_associations(spark, scores).collect()] == [None, 0.5]


def test_gene_map_with_any_delimiter_and_no_entrez(spark, scratch_dir):
    from linkgraph.sources.inputs import read_crosswalk

    for name, sep in (("a.txt", ";"), ("b.tsv", ","), ("c.csv", "\t")):
        path = write(os.path.join(scratch_dir, name), f"symbol{sep}ensembl_gene_id\nTP53{sep}ENSG1\n")
        assert [(r.symbol, r.entrez_id, r.ensembl_gene_id) for r in read_crosswalk(spark, path).collect()] == [("TP53", None, "ENSG1")]


def test_all_publications_of_text_claims_stand_behind_an_edge(spark, scratch_dir):
    from linkgraph.plans import queries as q

    tables = {
        "interaction_claims": "gene_name\tdrug_name\tinteraction_type\tPMIDs\nA\tD\tinhibitor\t123,456\nA\tD\tinhibitor\t123;789|\nA\tD\tinhibitor\tNA\n",
        "disease_associations": "target_id\tdisease_id\nE1\tEFO_1\n",
        "gene_crosswalk": "symbol\tentrez_id\tensembl_gene_id\nA\t1\tE1\n",
        "predicate_map": "source_relationship\tbiolink_predicate\ninhibitor\tbiolink:affects\n",
    }
    for name, text in tables.items():
        write(os.path.join(scratch_dir, f"{name}.tsv"), text)
    rows = {r.knowledge_source: (r.n_edges, r.publications) for r in q.edge_evidence(spark, scratch_dir).collect()}
    # The first two claims are equal in all six columns, so they are one edge with the publications of both.
    assert rows == {"DGIdb": (2, [123, 456, 789]), "OpenTargets": (1, [])}


def test_parquet_is_read_with_the_declared_types(spark, scratch_dir):
    for kind, value in (("int", 7), ("bigint", 7), ("string", "7"), ("string", " ")):
        path = os.path.join(scratch_dir, f"{kind}{value}.parquet")
        spark.createDataFrame([("A", "x", value, 1.5)], f"`Gene Name` string, drug string, pmid {kind}, other double").write.parquet(path)
        claims = read_claims(spark, path)
        assert dict(claims.dtypes)["pmid"] == "bigint"
        assert [tuple(r) for r in claims.select("gene_symbol", "drug_name", "pmid").collect()] == [("A", "x", None if value == " " else 7)]


def test_publications_of_repeated_text_claims_are_united(spark, scratch_dir):
    rows = ["A,x,inhibitor,123", "A, x ,inhibitor,\"123,456\"", "A,x,inhibitor,9"]
    claims = read_claims(spark, write(os.path.join(scratch_dir, "c.csv"), "gene,drug,interaction_type,pmids\n" + "\n".join(rows) + "\n"))
    assert ingest_interactions(claims).columns == CLAIM_COLUMNS
    assert sorted(r["pmid"] for r in ingest_interactions(claims).collect()) == [9, 123]
    assert sorted((r["pmid"], r["pmids"]) for r in claims_with_publications(claims).collect()) == [(9, [9]), (123, [123, 456])]
