"""Gene crosswalk lookups: symbol and Ensembl id to the numeric gene id, and alternate symbols.

A key that appears on several crosswalk rows with different gene ids resolves
to the smallest id, which does not depend on row order; such keys are listed by
``lookup_key_conflicts``. Alternate and previous symbols are never lookup keys:
one gene's alias can be another gene's approved symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import is_null_token, strip_ws


def _symbol_keyed(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.where(F.col("entrez_id").isNotNull() & (strip_ws("symbol") != "")).select(
        F.upper(strip_ws("symbol")).alias("key"), "entrez_id"
    )


def _accession_keyed(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.where(
        F.col("entrez_id").isNotNull() & (strip_ws("ensembl_gene_id") != "")
    ).select(strip_ws("ensembl_gene_id").alias("key"), "entrez_id")


def crosswalk_by_symbol(crosswalk: DataFrame) -> DataFrame:
    """symbol (trimmed, upper case) -> entrez_id, the smallest id when a key repeats."""
    return (
        _symbol_keyed(crosswalk)
        .groupBy("key")
        .agg(F.min("entrez_id").alias("entrez_id"))
        .select(F.col("key").alias("symbol"), "entrez_id")
    )


def crosswalk_by_accession(crosswalk: DataFrame) -> DataFrame:
    """ensembl_id (trimmed, case kept) -> entrez_id, the smallest id when a key repeats."""
    return (
        _accession_keyed(crosswalk)
        .groupBy("key")
        .agg(F.min("entrez_id").alias("entrez_id"))
        .select(F.col("key").alias("ensembl_id"), "entrez_id")
    )


def lookup_key_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk keys carrying two or more distinct gene ids, per lookup, with the chosen id."""
    keyed = _symbol_keyed(crosswalk).withColumn("lookup", F.lit("symbol")).unionByName(
        _accession_keyed(crosswalk).withColumn("lookup", F.lit("accession"))
    )
    return (
        keyed.groupBy("lookup", "key")
        .agg(F.array_sort(F.collect_set("entrez_id")).alias("entrez_ids"))
        .where(F.size("entrez_ids") >= 2)
        .select("lookup", "key", "entrez_ids", F.element_at("entrez_ids", 1).alias("chosen"))
    )


def _split_items(c: str):
    return F.coalesce(F.split(F.col(c), r"\|"), F.array().cast("array<string>"))


def alias_sets(crosswalk: DataFrame) -> DataFrame:
    """entrez_id -> sorted distinct alternate symbols (alias and previous symbols, upper case)."""
    own = F.upper(strip_ws("symbol"))
    items = F.transform(
        F.concat(_split_items("alias_symbol"), _split_items("prev_symbol")),
        lambda x: F.upper(strip_ws(x)),
    )
    return (
        crosswalk.where(F.col("entrez_id").isNotNull())
        .select("entrez_id", F.explode(items).alias("synonym"), own.alias("own"))
        .where((F.col("synonym") != "") & ~F.col("synonym").eqNullSafe(F.col("own")))
        .groupBy("entrez_id")
        .agg(F.array_sort(F.collect_set("synonym")).alias("synonyms"))
    )


def symbol_collisions(crosswalk: DataFrame, by_symbol: DataFrame) -> DataFrame:
    """Alternate symbols of a gene that are the approved symbol of another gene.

    One row per (symbol, entrez_id, kind, owner_entrez_id): ``symbol`` (trimmed,
    upper case) is listed by gene ``entrez_id`` as an alias (``kind`` 'alias')
    or a former symbol ('previous'), and looks up to gene ``owner_entrez_id``
    through the symbol lookup. Such symbols are why alternates are never used
    as lookup keys: a claim naming one would land on the wrong gene. Both sides
    are the size of the crosswalk.
    """
    own = F.upper(strip_ws("symbol"))

    def listed(col: str, kind: str) -> DataFrame:
        items = F.transform(_split_items(col), lambda x: F.upper(strip_ws(x)))
        return crosswalk.where(F.col("entrez_id").isNotNull()).select(
            F.explode(items).alias("symbol"), "entrez_id", own.alias("_own"), F.lit(kind).alias("kind")
        )

    alternates = (
        listed("alias_symbol", "alias")
        .unionByName(listed("prev_symbol", "previous"))
        .where((F.col("symbol") != "") & ~F.col("symbol").eqNullSafe(F.col("_own")))
        .drop("_own")
    )
    owners = by_symbol.select("symbol", F.col("entrez_id").alias("owner_entrez_id"))
    return (
        alternates.join(owners, "symbol", "inner")
        .where(F.col("owner_entrez_id") != F.col("entrez_id"))
        .select("symbol", "entrez_id", "kind", "owner_entrez_id")
        .distinct()
    )


def crosswalk_pairs(crosswalk: DataFrame) -> DataFrame:
    """Distinct (symbol trimmed upper case, ensembl_id) pairs where both are present."""
    return (
        crosswalk.where(~is_null_token("symbol") & ~is_null_token("ensembl_gene_id"))
        .select(F.upper(strip_ws("symbol")).alias("symbol"), F.col("ensembl_gene_id").alias("ensembl_id"))
        .distinct()
    )


def claimed_accessions(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct Ensembl ids that ``crosswalk_fanout`` gives to any claim; only the claims' distinct symbols are joined."""
    symbols = (
        claims.where(~is_null_token("gene_symbol") & ~is_null_token("drug_name"))
        .select(F.upper(strip_ws("gene_symbol")).alias("symbol"))
        .distinct()
    )
    return crosswalk_pairs(crosswalk).join(symbols, "symbol", "left_semi").select("ensembl_id").distinct()


def claims_of(claims: DataFrame, crosswalk: DataFrame, genes: DataFrame) -> DataFrame:
    """Claims whose symbol maps to one of ``genes`` (ensembl_id)."""
    symbols = crosswalk_pairs(crosswalk).join(genes, "ensembl_id", "left_semi").select(F.col("symbol").alias("_symbol"))
    return claims.join(symbols, F.upper(strip_ws("gene_symbol")) == F.col("_symbol"), "left_semi")


def crosswalk_fanout(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Claims joined to every Ensembl id their symbol maps to; claims without one keep a null id.

    Claims are projected to symbol, drug and type, rows whose symbol or drug is
    null or a null token are dropped (blanks are kept), repeats removed, and the
    symbol is then trimmed and upper-cased before the join.
    """
    c = (
        claims.where(~is_null_token("gene_symbol") & ~is_null_token("drug_name"))
        .select("gene_symbol", "drug_name", "interaction_type")
        .distinct()
        .select(
            F.upper(strip_ws("gene_symbol")).alias("gene_symbol"), "drug_name", "interaction_type"
        )
    )
    pairs = crosswalk_pairs(crosswalk).withColumnRenamed("symbol", "gene_symbol")
    return c.join(pairs, "gene_symbol", "left").select(
        "gene_symbol", "drug_name", "interaction_type", "ensembl_id"
    )
