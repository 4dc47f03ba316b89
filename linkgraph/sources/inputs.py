"""The graph's inputs, each read once with an explicit schema.

Two relationship exports (drug-gene interaction claims, gene-disease
associations), a gene nomenclature crosswalk, a disease ontology dump, a label
cache, a log of remote term lookups, a predicate map and the target model's
vocabulary. Column roles accept the header variants the exports are known to
use; required roles fail fast with the list of columns that were found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linkgraph.sources.files import exists
from linkgraph.sources.tables import Role, read_table

CLAIM_ROLES = [
    Role("gene_symbol", names=("gene_symbol", "gene_name", "gene", "gene_claim_name"), required=True),
    Role("drug_name", names=("drug_name", "drug", "drug_claim_name"), required=True),
    Role("interaction_type", names=("interaction_type", "interaction_types"), contains="interaction_type"),
    Role("ensembl_id", names=("ensembl_id", "ensembl_gene_id")),
    Role("claim_source", names=("claim_source", "source", "interaction_source_db_name")),
    Role("pmid", LongType(), names=("pmid", "pmids"), first_of_list=True),
]

ASSOCIATION_ROLES = [
    Role("target_id", names=("target_id", "targetid", "ensembl_id", "gene_id"), required=True),
    Role("disease_id", names=("disease_id", "diseaseid", "disease_efo_id", "efo_id"), required=True),
    Role("association_score", DoubleType(), names=("association_score", "score"), contains="score"),
    Role("evidence_count", IntegerType(), names=("evidence_count",)),
    Role("datatype", names=("datatype", "datatype_id")),
]

CROSSWALK_ROLES = [
    Role("symbol", names=("symbol", "approved_symbol"), required=True),
    Role("entrez_id", LongType(), names=("entrez_id",), contains="entrez"),
    Role("ensembl_gene_id", names=("ensembl_gene_id",), contains="ensembl", required=True),
    Role("alias_symbol", names=("alias_symbol",)),
    Role("prev_symbol", names=("prev_symbol",)),
    Role("status", names=("status",)),
]

ONTOLOGY_ROLES = [
    Role("id", required=True),
    Role("name", required=True),
    Role("xref"),
    Role("same_as"),
    Role("deprecated"),
]

LABEL_CACHE_ROLES = [
    Role("curie", required=True),
    Role("label", required=True),
    Role("ontology"),
    Role("obsolete"),
    Role("iri"),
    Role("status"),
]

TERM_LOOKUP_ROLES = [
    Role("curie", required=True),
    Role("fetched_at", TimestampType(), required=True),
    Role("http_status", IntegerType(), required=True),
    Role("body", required=True),
]

PREDICATE_MAP_ROLES = [
    Role("source_relationship", required=True),
    Role("biolink_predicate", names=("biolink_predicate", "predicate"), required=True),
    Role("mapping_type"),
    Role("notes"),
]

MODEL_TERM_ROLES = [
    Role("kind", required=True),
    Role("term", required=True),
]

# The six columns of a label cache record, all strings, never null.
LABEL_CACHE_SCHEMA = StructType(
    [StructField(n, StringType(), False) for n in ("curie", "label", "ontology", "obsolete", "iri", "status")]
)

# One candidate term of a lookup answer, as the term service returns it.
TERM_SCHEMA = StructType(
    [
        StructField("label", StringType()),
        StructField("ontology_name", StringType()),
        StructField("iri", StringType()),
        StructField("is_obsolete", BooleanType()),
        StructField("is_defining_ontology", BooleanType()),
        StructField("obo_id", StringType()),
    ]
)


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """Drug-gene interaction claims: gene_symbol, drug_name, interaction_type, ensembl_id, claim_source, pmid.

    From text files with publications also pmids, the array of all ids in the cell; pmid is the first.
    """
    return read_table(spark, path, CLAIM_ROLES, "interaction claims")


def read_associations(spark: SparkSession, path: str) -> DataFrame:
    """Gene-disease associations: target_id, disease_id, association_score, evidence_count, datatype."""
    return read_table(spark, path, ASSOCIATION_ROLES, "disease associations")


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Gene crosswalk: symbol, entrez_id, ensembl_gene_id, alias_symbol, prev_symbol, status."""
    return read_table(spark, path, CROSSWALK_ROLES, "gene crosswalk")


def read_ontology(spark: SparkSession, path: str) -> DataFrame:
    """Ontology dump: id, name, xref, same_as, deprecated."""
    return read_table(spark, path, ONTOLOGY_ROLES, "ontology terms")


def read_label_cache(spark: SparkSession, path: str) -> DataFrame:
    """Label cache: curie, label, ontology, obsolete, iri, status."""
    return read_table(spark, path, LABEL_CACHE_ROLES, "label cache")


def read_term_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Term lookup log: curie, fetched_at, http_status, body."""
    return read_table(spark, path, TERM_LOOKUP_ROLES, "term lookups")


def read_predicate_map(spark: SparkSession, path: str) -> DataFrame:
    """Predicate map with file order: source_relationship, biolink_predicate, mapping_type, notes, _row."""
    return read_table(spark, path, PREDICATE_MAP_ROLES, "predicate map", with_row_order=True)


def read_model_terms(spark: SparkSession, path: str) -> DataFrame:
    """Target model vocabulary: kind ('category' or 'predicate'), term."""
    return read_table(spark, path, MODEL_TERM_ROLES, "model terms")


def empty_label_cache(spark: SparkSession) -> DataFrame:
    """A label cache with no rows, for a first run without a cache file."""
    return spark.createDataFrame([], LABEL_CACHE_SCHEMA)


class GraphInputs:
    """All inputs of one graph build; ``ontology`` and ``label_cache`` are optional.

    Give DataFrames directly, or use ``GraphInputs.from_dir`` to read each table
    of a folder on first use, so a query reads only the inputs it needs.
    """

    NAMES = {
        "claims": ("interaction_claims", read_claims, True),
        "associations": ("disease_associations", read_associations, True),
        "crosswalk": ("gene_crosswalk", read_crosswalk, True),
        "predicate_map": ("predicate_map", read_predicate_map, True),
        "ontology": ("ontology_terms", read_ontology, False),
        "label_cache": ("label_cache", read_label_cache, False),
        "model_terms": ("model_terms", read_model_terms, False),
        "term_lookups": ("term_lookups", read_term_lookups, False),
    }

    def __init__(
        self,
        claims: DataFrame | None = None,
        associations: DataFrame | None = None,
        crosswalk: DataFrame | None = None,
        predicate_map: DataFrame | None = None,
        ontology: DataFrame | None = None,
        label_cache: DataFrame | None = None,
        model_terms: DataFrame | None = None,
        term_lookups: DataFrame | None = None,
    ):
        self._frames = {
            "claims": claims,
            "associations": associations,
            "crosswalk": crosswalk,
            "predicate_map": predicate_map,
            "ontology": ontology,
            "label_cache": label_cache,
            "model_terms": model_terms,
            "term_lookups": term_lookups,
        }
        self._spark: SparkSession | None = None
        self._dir: str | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "GraphInputs":
        """Inputs found in ``data_dir`` as ``<name>.parquet``, ``.tsv`` or ``.csv``, read on first use."""
        inputs = cls()
        inputs._spark, inputs._dir = spark, data_dir
        for attr, (name, _, required) in cls.NAMES.items():
            if required and _table_path(spark, data_dir, name) is None:
                raise FileNotFoundError(f"{name} not found in {data_dir}")
        return inputs

    def _get(self, attr: str) -> DataFrame | None:
        df = self._frames[attr]
        if df is None and self._dir is not None:
            name, reader, _ = self.NAMES[attr]
            path = _table_path(self._spark, self._dir, name)
            if path is not None:
                df = reader(self._spark, path)
                self._frames[attr] = df
        return df

    def has(self, attr: str) -> bool:
        if self._frames[attr] is not None:
            return True
        return self._dir is not None and _table_path(self._spark, self._dir, self.NAMES[attr][0]) is not None

    @property
    def claims(self) -> DataFrame:
        return self._get("claims")

    @property
    def associations(self) -> DataFrame:
        return self._get("associations")

    @property
    def crosswalk(self) -> DataFrame:
        return self._get("crosswalk")

    @property
    def predicate_map(self) -> DataFrame:
        return self._get("predicate_map")

    @property
    def ontology(self) -> DataFrame | None:
        return self._get("ontology")

    @property
    def label_cache(self) -> DataFrame | None:
        return self._get("label_cache")

    @property
    def model_terms(self) -> DataFrame | None:
        return self._get("model_terms")

    @property
    def term_lookups(self) -> DataFrame | None:
        return self._get("term_lookups")

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        for df in self._frames.values():
            if df is not None:
                return df.sparkSession
        raise ValueError("no inputs given")


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    for ext in (".parquet", ".tsv", ".csv"):
        p = os.path.join(data_dir, name + ext)
        if exists(spark, p):
            return p
    return None


def load_inputs(spark: SparkSession, data_dir: str) -> GraphInputs:
    """The inputs of ``data_dir`` (``<name>.parquet``, ``.tsv`` or ``.csv``), each read on first use."""
    return GraphInputs.from_dir(spark, data_dir)


# A lookup answer: ``{"_embedded": {"terms": [...]}}``.
TERM_ANSWER_SCHEMA = StructType(
    [StructField("_embedded", StructType([StructField("terms", ArrayType(TERM_SCHEMA))]))]
)
