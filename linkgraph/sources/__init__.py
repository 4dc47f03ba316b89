"""Readers for the graph's inputs: format dispatch, header roles, explicit schemas."""

from linkgraph.sources.tables import (
    Role,
    canonical_header,
    format_of,
    read_table,
    resolve_roles,
    sniff_delimiter,
)
from linkgraph.sources.inputs import (
    GraphInputs,
    load_inputs,
    read_associations,
    read_claims,
    read_crosswalk,
    read_label_cache,
    read_model_terms,
    read_ontology,
    read_predicate_map,
    read_term_lookups,
)

__all__ = [
    "GraphInputs",
    "Role",
    "canonical_header",
    "format_of",
    "load_inputs",
    "read_associations",
    "read_claims",
    "read_crosswalk",
    "read_label_cache",
    "read_model_terms",
    "read_ontology",
    "read_predicate_map",
    "read_table",
    "read_term_lookups",
    "resolve_roles",
    "sniff_delimiter",
]
