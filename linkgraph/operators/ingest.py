"""Ingest and clean the two relationship exports.

Cleaning trims every text value (any white space), turns missing values into
nulls, drops rows that cannot form a triple and removes repeated rows. The
interaction type default is applied before the repeat removal, so an empty
type and an explicit 'other/unknown' collapse into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import is_missing_trimmed, is_null_token, null_if_missing, strip_ws

DEFAULT_INTERACTION_TYPE = "other/unknown"

CLAIM_COLUMNS = ["gene_symbol", "drug_name", "interaction_type", "ensembl_id", "claim_source", "pmid"]


def ingest_interactions(claims: DataFrame) -> DataFrame:
    """Cleaned drug-gene claims, one row per distinct cleaned row over all six columns.

    Few rows repeat, so looking for repeats in each input file first would only fill memory: the rows are dealt out before it.
    In memory they take about ten times their compressed size, so they go to all shuffle partitions, however small these are.
    """
    partitions = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cleaned_claims(claims).repartition(partitions, *CLAIM_COLUMNS).distinct()


def claim_links(claims: DataFrame) -> DataFrame:
    """Symbol, drug and type of each cleaned claim, repeats kept: for results that repeats don't change."""
    return cleaned_claims(claims).select("gene_symbol", "drug_name", "interaction_type")


def claims_with_publications(claims: DataFrame) -> DataFrame:
    """The rows of ``ingest_interactions`` and pmids, all publications of the claims that became one row.

    Only claims from text files have such lists (``pmids``).
    """
    lists = F.array_sort(F.array_distinct(F.flatten(F.collect_list("pmids"))))
    return cleaned_claims(claims, "pmids").groupBy(*CLAIM_COLUMNS).agg(lists.alias("pmids"))


def cleaned_claims(claims: DataFrame, *lists: str) -> DataFrame:
    """The rows of ``ingest_interactions``, repeats kept.

    Each text column is trimmed once; the missing tests and the cleaned value both read the trimmed column.
    """
    text = [c for c in CLAIM_COLUMNS if c != "pmid"]
    return (
        claims.select(*[strip_ws(c).alias(c) for c in text], F.col("pmid").cast("bigint").alias("pmid"), *lists)
        .where(~is_missing_trimmed("gene_symbol") & ~is_missing_trimmed("drug_name"))
        .select(
            "gene_symbol",
            "drug_name",
            F.coalesce(null_if_missing("interaction_type"), F.lit(DEFAULT_INTERACTION_TYPE)).alias(
                "interaction_type"
            ),
            null_if_missing("ensembl_id").alias("ensembl_id"),
            null_if_missing("claim_source").alias("claim_source"),
            "pmid",
            *lists,
        )
    )


def ingest_associations(associations: DataFrame) -> DataFrame:
    """Distinct trimmed (target_id, disease_id) pairs; rows missing either are dropped."""
    return cleaned_pairs(associations).distinct()


def cleaned_pairs(associations: DataFrame) -> DataFrame:
    """The rows of ``ingest_associations``, repeats kept."""
    return associations.select(strip_ws("target_id").alias("target_id"), strip_ws("disease_id").alias("disease_id")).where(
        ~is_missing_trimmed("target_id") & ~is_missing_trimmed("disease_id")
    )


def present_associations(associations: DataFrame) -> DataFrame:
    """Association rows whose target and disease are present (not null, not a null token), untrimmed."""
    return associations.where(~is_null_token("target_id") & ~is_null_token("disease_id"))


def type_histogram(clean_claims: DataFrame) -> DataFrame:
    """Rows per interaction type of the cleaned claims (case kept)."""
    return clean_claims.groupBy("interaction_type").agg(F.count(F.lit(1)).alias("n"))
