"""Column functions on hand-made rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkgraph.functions import (
    clean_text,
    disease_curie,
    id_prefix,
    is_missing,
    is_unlabeled,
    prefix_or_empty,
    strip_ws,
    token_to_curie,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_any_white_space(spark):
    values = ["  a b  ", "\ta\t", " a　", "  x  ", "", None, "a"]
    assert one_col(spark, values, strip_ws) == ["a b", "a", "a", "x", "", None, "a"]


def test_strip_one_sided_and_inner_white_space(spark):
    values = ["a ", " a", "\u00a0a", "a\u2028", "\x1c a \x1f", "a\tb", " \t ", "\u3000", "é ", "\U0001F600 "]
    want = ["a", "a", "a", "a", "a", "a\tb", "", "", "é", "\U0001F600"]
    assert one_col(spark, values, strip_ws) == want


def test_strip_looks_at_whole_characters(spark):
    # "à" and "\u0120" end in the same byte as a no-break space.
    values = ["xà", "à", "x\u0120", "x\u0120\u00a0", "x~", "x\x7f", "x\x85"]
    assert one_col(spark, values, strip_ws) == ["xà", "à", "x\u0120", "x\u0120", "x~", "x\x7f", "x"]


def test_strip_matches_python_strip_on_random_text(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "b", " ", "\t", "\n", "\u00a0", "\u2003", "\u3000", "_", "é"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    assert one_col(spark, values, strip_ws) == [v.strip() for v in values]


def test_missing_tokens_after_trim(spark):
    values = [None, "", "  ", " NA ", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "none", "na", "x"]
    got = one_col(spark, values, is_missing)
    assert got == [True] * 12 + [False, False, False]
    assert one_col(spark, [" nan ", " x\t"], clean_text) == [None, "x"]


@pytest.mark.parametrize(
    "raw,curie",
    [
        ("A_B_C", "A:B_C"),
        ("EFO:1_2", "EFO:1_2"),
        ("MONDO_0000001", "MONDO:0000001"),
        ("plain", "plain"),
        ("efo_1", "efo:1"),
        ("_1", ":1"),
        ("A_", "A:"),
        ("", ""),
    ],
)
def test_disease_curie(spark, raw, curie):
    assert one_col(spark, [raw], disease_curie) == [curie]


@pytest.mark.parametrize(
    "token,curie",
    [
        ("http://purl.obolibrary.org/obo/HP_0001", "HP:0001"),
        ("http://www.ebi.ac.uk/efo/EFO_0000195", "EFO:0000195"),
        ("http://www.ebi.ac.uk/EFO/efo_0000195", "efo:0000195"),
        ("http://x.org/efo/efo_12", "efo:12"),
        ("http://www.orpha.net/ORDO/123/", "Orphanet:123"),
        ("http://www.orpha.net/ORDO/123//", "Orphanet:123"),
        ("http://www.orpha.net/ORDO/Orphanet_123", None),
        ("http://rare.example.net/orphanet/77", "Orphanet:77"),
        ("http://x.org/1", None),
        ("HTTP://x.org/obo/HP_1", "HTTP://x.org/obo/HP_1"),
        ("abc", None),
        ("  ", None),
        (" DOID:1 ", "DOID:1"),
        ("OTAR_00000001", "OTAR:00000001"),
    ],
)
def test_token_to_curie(spark, token, curie):
    assert one_col(spark, [token], token_to_curie) == [curie]


def test_prefixes(spark):
    assert one_col(spark, ["EFO:1", "abc", "A:B:C"], id_prefix) == ["EFO", "abc", "A"]
    assert one_col(spark, ["EFO:1", "abc", "A:B:C"], prefix_or_empty) == ["EFO", "", "A"]


def test_is_unlabeled(spark):
    rows = [
        ("EFO:1", None, True),
        ("EFO:1", "  ", True),
        ("EFO:1", " EFO:1 ", True),
        ("MONDO:5", "EFO_123", True),
        ("MONDO:5", "HP:0001", True),
        ("DRUG_NAME:ABC_123", "ABC_123", True),
        ("MONDO:5", "EFO_12a", False),
        ("MONDO:5", "anemia 2", False),
        ("NCBIGene:1", "TP53", False),
    ]
    df = spark.createDataFrame(rows, "id string, name string, expected boolean")
    got = df.select(is_unlabeled("id", "name").alias("u"), "expected").collect()
    assert [r.u for r in got] == [r.expected for r in got]
