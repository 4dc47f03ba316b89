"""Proposals for curators: what an unknown gene key, interaction type or disease id may stand for. Nothing is rewritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions import search_key
from linkgraph.operators.mapping import GENE_DISEASE_SOURCE, gene_id
from linkgraph.sinks.shared import saved

#: Characters of the pieces by which two interaction types are compared.
GRAM = 3


def _shortened(text: str) -> Column:
    """``text`` and every version of it with one character left out."""
    at = F.sequence(F.lit(1), F.length(text))
    cut = F.transform(at, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), cut))


def _one_edit(a: str, b: str) -> Column:
    """Whether one character inserted, removed or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    part = lambda begin, n: F.substr(a, begin, n)
    swapped = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), F.substr(a, i + 2))
    # The last character has no neighbour; for it, nothing is swapped.
    swap = F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: swapped(i) == F.col(b))
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (F.levenshtein(a, b) == 2) & swap)


def near_spellings(keys: DataFrame, symbols: DataFrame) -> DataFrame:
    """(key, symbol) for each ``key`` that one edit turns into a ``symbol``.

    Two words that are one edit apart have a shortened version in common, so words are only compared where they share one.
    """
    longest = symbols.agg(F.max(F.length("symbol"))).scalar()
    some = keys.select("key").distinct().where((F.length("key") > 0) & (F.length("key") <= longest + 1))
    left = some.select("key", F.explode(_shortened("key")).alias("_short"))
    right = symbols.where("symbol <> ''").select("symbol", F.explode(_shortened("symbol")).alias("_short"))
    return left.join(right, "_short").select("key", "symbol").distinct().where(_one_edit("key", "symbol"))


def gene_key_suggestions(
    unresolved: DataFrame, claims: DataFrame, aliases: DataFrame, by_symbol: DataFrame, by_accession: DataFrame
) -> DataFrame:
    """(source, key, gene_id, reasons, n): the genes that a key without a gene may stand for, with every reason for each.

    A claim's key may be a synonym, one edit away from a symbol, or come with an Ensembl id that is known. An association's key may
    be the Ensembl id of claims whose symbol is known. ``claims`` are cleaned.
    """
    symbols = by_symbol.select("symbol", gene_id().alias("gene_id"))
    accessions = by_accession.select("ensembl_id", gene_id().alias("gene_id"))
    missing = unresolved.where("source = 'claims'").select("key")
    pairs = claims.where("ensembl_id IS NOT NULL").select(F.upper("gene_symbol").alias("symbol"), "ensembl_id").distinct()

    def found(source: str, reason: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), "key", "gene_id", F.lit(reason).alias("reason"))

    synonyms = aliases.select(gene_id().alias("gene_id"), F.explode("synonyms").alias("key"))
    reasons = (
        found("claims", "synonym", missing.join(synonyms, "key"))
        .union(found("claims", "spelling", near_spellings(missing, by_symbol).join(symbols, "symbol")))
        .union(found("claims", "accession", pairs.withColumnRenamed("symbol", "key").join(missing, "key", "left_semi").join(accessions, "ensembl_id")))
        .union(found("associations", "symbol", pairs.withColumnRenamed("ensembl_id", "key").join(symbols, "symbol")))
    )
    grouped = reasons.groupBy("source", "key", "gene_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    return grouped.join(unresolved, ["source", "key"]).select("source", "key", "gene_id", "reasons", "n")


def _skeleton(term: Column) -> Column:
    """A term without hyphens, white space and a plural s at the end of its words."""
    return F.regexp_replace(F.regexp_replace(search_key(term), r"S(?=[\s-]|$)", ""), r"[\s-]+", "")


def _vectors(terms: DataFrame, rarity: DataFrame) -> DataFrame:
    """(term, gram, weight): the pieces of each term, weighted by how rare they are, with length 1 in all."""
    weighed = _grams(terms).join(rarity, "gram")
    length = F.sqrt(F.sum(F.col("idf") * F.col("idf")).over(Window.partitionBy("term")))
    return weighed.select("term", "gram", (F.col("idf") / length).alias("weight"))


def _grams(terms: DataFrame) -> DataFrame:
    padded = F.concat(F.lit(" "), _skeleton(F.col("term")), F.lit(" "))
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - GRAM + 1, F.lit(1))), lambda i: F.substr(padded, i, F.lit(GRAM)))
    return terms.select("term", F.explode(F.array_distinct(pieces)).alias("gram"))


def mapping_proposals(resolved_claims: DataFrame, mapped_claims: DataFrame, predicates: DataFrame, model_terms: DataFrame) -> DataFrame:
    """(interaction_type, n_claims, seen_with, predicate, score): a predicate for each interaction type that the map doesn't list.

    ``seen_with`` tells which predicates mapped claims have for the same drugs and genes, and for how many pairs. The proposal is the
    predicate whose own name, or one of whose terms in the map, is most like the type: by shared pieces of GRAM characters, rare ones counting
    more. The score is three quarters likeness and one quarter share of the pairs seen; 1 where the terms differ only by hyphens, white
    space or a plural s. Without any likeness the predicate seen most is proposed, and failing that the first of the vocabulary.
    """
    kind = F.lower("interaction_type").alias("term")
    listed = predicates.select(F.col("source_relationship").alias("_type"))
    claims = resolved_claims.join(listed, F.lower("interaction_type") == F.col("_type"), "left_anti").select(kind, "drug_name", "gene_id")
    # Both have few rows, and each is read several times.
    unknown = saved(claims.groupBy("term").agg(F.count("*").alias("n_claims")))
    seen = saved(
        claims.distinct()
        .join(mapped_claims.select("drug_name", "gene_id", "predicate").distinct(), ["drug_name", "gene_id"])
        .groupBy("term", "predicate")
        .agg(F.count("*").alias("n_pairs"))
    )
    listed = F.array_sort(F.collect_list(F.struct("predicate", "n_pairs")))
    total = seen.groupBy("term").agg(listed.alias("seen_with"), F.sum("n_pairs").alias("n_seen"))

    known = predicates.where("predicate IS NOT NULL").select(F.col("source_relationship").alias("known"), "predicate")
    allowed = model_terms.where("kind = 'predicate'").select(F.regexp_replace(F.substring_index("term", ":", -1), "_", " ").alias("known"), F.col("term").alias("predicate"))
    examples = known.union(allowed).distinct()
    terms = unknown.select("term").union(examples.select("known")).distinct()
    n = terms.count()
    rarity = _grams(terms).groupBy("gram").agg(F.log(F.lit(n + 1) / F.count("*")).alias("idf"))
    ours = _vectors(unknown.select("term"), rarity)
    theirs = _vectors(examples.select(F.col("known").alias("term")).distinct(), rarity).withColumnsRenamed({"term": "known", "weight": "other"})
    alike = ours.join(theirs, "gram").groupBy("term", "known").agg(F.sum(F.col("weight") * F.col("other")).alias("alike"))
    by_name = alike.join(examples, "known").withColumn("same", (_skeleton(F.col("term")) == _skeleton(F.col("known"))) & F.lit(True))
    # The map's own terms decide before names of the vocabulary.
    by_name = by_name.join(known.select("known", "predicate", F.lit(True).alias("mapped")), ["known", "predicate"], "left")
    by_name = by_name.groupBy("term", "predicate").agg(F.max("alike").alias("alike"), F.coalesce(F.bool_or(F.col("same") & F.col("mapped")), F.lit(False)).alias("same"))
    both = by_name.join(seen, ["term", "predicate"], "full").join(total.select("term", "n_seen"), "term", "left")
    score = (3 * F.least(F.coalesce("alike", F.lit(0.0)), F.lit(1.0)) + F.coalesce(F.col("n_pairs") / F.col("n_seen"), F.lit(0.0))) / 4
    scored = both.select("term", F.struct(F.when(F.col("same"), 1.0).otherwise(score).alias("score"), "same", "predicate").alias("p"))
    best = scored.groupBy("term").agg(F.max("p").alias("p"))
    first = examples.agg(F.min("predicate")).scalar()
    return (
        unknown.join(total, "term", "left")
        .join(best, "term", "left")
        .select(
            F.col("term").alias("interaction_type"),
            "n_claims",
            F.coalesce("seen_with", F.array().cast("array<struct<predicate:string,n_pairs:bigint>>")).alias("seen_with"),
            F.coalesce("p.predicate", first).alias("predicate"),
            F.coalesce("p.score", F.lit(0.0)).alias("score"),
        )
    )


def disease_match_candidates(
    report: DataFrame, ambiguous: DataFrame, labels: DataFrame, unnamed: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """(source_id, mondo_id, by_xref, by_name, n_genes, shared_genes, similarity): terms that an unmapped disease id may equal.

    A term is a candidate if it cross-references the id together with other terms, or if it has the id's name (case and white space don't
    matter). ``similarity`` is the share of the genes of either that both have.
    """
    unmapped = report.where("status = 'unmapped'").select("source_id")
    by_xref = ambiguous.select(F.col("curie").alias("source_id"), F.explode("mondo_ids").alias("mondo_id")).join(unmapped, "source_id", "left_semi")
    named = nodes.join(unmapped, nodes["id"] == unmapped["source_id"]).join(unnamed.select("id"), "id", "left_anti")
    terms = labels.select(F.col("id").alias("mondo_id"), search_key("label").alias("_name")).distinct()
    by_name = named.select("source_id", search_key("name").alias("_name")).join(terms, "_name")
    candidates = (
        by_xref.select("source_id", "mondo_id", F.lit(True).alias("x"), F.lit(False).alias("n"))
        .union(by_name.select("source_id", "mondo_id", F.lit(False), F.lit(True)))
        .groupBy("source_id", "mondo_id")
        .agg(F.bool_or("x").alias("by_xref"), F.bool_or("n").alias("by_name"))
    )
    genes = edges.where(F.col("knowledge_source") == GENE_DISEASE_SOURCE).select(F.col("object").alias("disease"), F.col("subject").alias("gene")).distinct()
    size = genes.groupBy("disease").agg(F.count("*").alias("n"))
    own, other = (genes.withColumnRenamed("disease", name) for name in ("source_id", "mondo_id"))
    shared = candidates.join(own, "source_id").join(other, ["mondo_id", "gene"]).groupBy("source_id", "mondo_id").agg(F.count("*").alias("shared_genes"))
    joined = candidates.join(shared, ["source_id", "mondo_id"], "left")
    for end, n in (("source_id", "n_genes"), ("mondo_id", "_other")):
        joined = joined.join(size.select(F.col("disease").alias(end), F.col("n").alias(n)), end, "left")
    joined = joined.fillna(0, ["shared_genes", "n_genes", "_other"])
    either = F.col("n_genes") + F.col("_other") - F.col("shared_genes")
    similarity = F.when(either > 0, F.col("shared_genes") / either).otherwise(0.0)
    return joined.select("source_id", "mondo_id", "by_xref", "by_name", "n_genes", "shared_genes", similarity.alias("similarity"))
