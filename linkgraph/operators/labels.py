"""Incremental label enrichment from remote term lookups.

Lookup answers arrive as a log (one row per request, with its JSON body). The
best candidate term of an answer is chosen inside the row with array
functions (no shuffle): candidates with a blank label are dropped, then live
terms come before obsolete ones, defining-ontology terms first, then array
position. Every lookup becomes a cache record ('ok' or 'not_found'); the
newest record per id is merged into the label cache, which is written as a
new version sorted by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions import strip_ws
from linkgraph.sources.inputs import TERM_ANSWER_SCHEMA

CACHE_COLUMNS = ["curie", "label", "ontology", "obsolete", "iri", "status"]
OK = "ok"
NOT_FOUND = "not_found"


def _best_term(body):
    terms = F.from_json(body, TERM_ANSWER_SCHEMA)["_embedded"]["terms"]
    ranked = F.transform(
        terms,
        lambda t, i: F.struct(
            F.coalesce(t["is_obsolete"], F.lit(False)).alias("obsolete_rank"),
            (~F.coalesce(t["is_defining_ontology"], F.lit(False))).alias("defining_rank"),
            i.alias("candidate_no"),
            strip_ws(t["label"]).alias("label"),
            strip_ws(t["ontology_name"]).alias("ontology"),
            t["iri"].alias("iri"),
            t["is_obsolete"].alias("is_obsolete"),
        ),
    )
    labelled = F.filter(ranked, lambda s: F.coalesce(s["label"], F.lit("")) != "")
    return F.array_min(labelled)


def _is_json(body):
    # The JSON reader ignores text after the first value. As the first of two list entries, such text breaks the list or its length.
    entries = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.size(entries) == 2


def _scored(lookups: DataFrame) -> DataFrame:
    body = F.col("body")
    best = F.when((F.col("http_status") == 200) & _is_json(body), _best_term(body))
    return lookups.select(strip_ws("curie").alias("curie"), "fetched_at", best.alias("_best"))


def pick_best_term(lookups: DataFrame) -> DataFrame:
    """Per successful lookup row with a labelled candidate: the best candidate."""
    return (
        _scored(lookups)
        .where(F.col("_best").isNotNull())
        .select(
            "curie",
            "fetched_at",
            F.col("_best.label").alias("label"),
            F.col("_best.ontology").alias("ontology"),
            F.col("_best.candidate_no").cast("int").alias("candidate_no"),
        )
    )


def resolve_candidates(lookups: DataFrame) -> DataFrame:
    """Every lookup row as a cache record: the best term ('ok') or an empty 'not_found' record."""
    found = F.col("_best").isNotNull()

    def field(expr):
        return F.when(found, F.coalesce(expr, F.lit(""))).otherwise(F.lit(""))

    return _scored(lookups).select(
        "curie",
        field(F.col("_best.label")).alias("label"),
        field(F.col("_best.ontology")).alias("ontology"),
        field(F.when(F.col("_best.is_obsolete"), F.lit("true")).otherwise(F.lit("false"))).alias("obsolete"),
        field(strip_ws(F.col("_best.iri"))).alias("iri"),
        F.when(found, F.lit(OK)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        "fetched_at",
    )


def _preferred():
    """Order of records of the same time: 'ok' before 'not_found', then the smallest label, ontology and so on."""
    return [F.when(F.col("status") == OK, 0).otherwise(1), *[F.col(c).asc_nulls_last() for c in ("label", "ontology", "obsolete", "iri")]]


def latest_records(records: DataFrame) -> DataFrame:
    """The newest record per curie; ties: 'ok' before 'not_found', then the smallest label, ontology and so on."""
    w = Window.partitionBy("curie").orderBy(F.col("fetched_at").desc_nulls_last(), *_preferred())
    return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*CACHE_COLUMNS)


def label_versions(records: DataFrame) -> DataFrame:
    """(curie, valid_from, valid_to, label, ontology, obsolete, iri, status): which label each id had from when to when.

    A record opens a version if it differs from the one before it in time; valid_to is null for the last version.
    """
    same_time = Window.partitionBy("curie", "fetched_at").orderBy(*_preferred())
    by_time = Window.partitionBy("curie").orderBy("fetched_at")
    one = records.withColumn("_n", F.row_number().over(same_time)).where("_n = 1")
    value = F.struct(*CACHE_COLUMNS[1:])
    opened = one.withColumn("_before", F.lag(value).over(by_time)).where(F.col("_before").isNull() | (F.col("_before") != value))
    return opened.select("curie", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"), *CACHE_COLUMNS[1:])


def labels_pending(unlabeled_ids: DataFrame, cache: DataFrame) -> DataFrame:
    """Unlabeled ids that no cache row covers ('not_found' rows count as covered)."""
    covered = cache.select(strip_ws("curie").alias("curie"))
    return unlabeled_ids.select(F.col("id").alias("curie")).join(covered, "curie", "left_anti")


def _cache_rows(cache: DataFrame) -> DataFrame:
    return cache.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CACHE_COLUMNS])


def label_cache_refresh(cache: DataFrame, pending: DataFrame, records: DataFrame) -> DataFrame:
    """The cache unchanged plus the newest lookup record of each pending id that has one."""
    new = latest_records(records.join(pending.select("curie"), "curie", "left_semi"))
    return _cache_rows(cache).unionByName(new)


def label_cache_rebuild(unlabeled_ids: DataFrame, records: DataFrame) -> DataFrame:
    """A cache of only the newest lookup record of each currently unlabeled id."""
    ids = unlabeled_ids.select(F.col("id").alias("curie"))
    return latest_records(records.join(ids, "curie", "left_semi"))
