"""Compact identifiers (CURIEs, ``PREFIX:local``) as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkgraph.functions.text import WHITESPACE_CLASS, strip_ws

# A name that is an identifier in disguise: letter, letters/digits, ':' or '_', digits.
ID_SHAPED_NAME = r"^[A-Za-z][A-Za-z0-9]*[:_][0-9]+$"

# Cross-reference IRI shapes.
OBO_IRI = r"/obo/([A-Za-z]+)_(" + "[^" + WHITESPACE_CLASS[1:-1] + "]" + r"+)$"
EFO_IRI = r"(?i)/efo/(EFO_[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_underscore_to_colon(c: Column | str) -> Column:
    """Replace the first '_' by ':' (``A_B_1`` gives ``A:B_1``); unchanged without '_'."""
    c = _col(c)
    at = F.instr(c, "_")
    return F.when(at > 0, F.overlay(c, F.lit(":"), at, F.lit(1))).otherwise(c)


def disease_curie(c: Column | str) -> Column:
    """Raw disease id to ``PREFIX:local``: kept if it has ':', else the first '_' becomes ':'."""
    c = _col(c)
    return (
        F.when(c.contains(":"), c)
        .when(c.contains("_"), first_underscore_to_colon(c))
        .otherwise(c)
    )


def id_prefix(c: Column | str) -> Column:
    """Text before the first ':'; the whole id when there is none."""
    return F.substring_index(_col(c), ":", 1)


def prefix_or_empty(c: Column | str) -> Column:
    """Text before the first ':'; '' when there is none."""
    c = _col(c)
    return F.when(c.contains(":"), F.substring_index(c, ":", 1)).otherwise(F.lit(""))


def token_to_curie(c: Column | str) -> Column:
    """Parse one cross-reference token (CURIE, ``PREFIX_local`` or IRI) into a CURIE, or null.

    IRIs (tokens starting with 'http'): an OBO path ``/obo/P_L`` gives ``P:L``; an
    EFO path ``/efo/EFO_digits`` (any case) gives that part with its first '_'
    turned to ':'; a rare-disease IRI (containing 'orphanet' in any case, or
    '/ORDO/') gives ``Orphanet:<tail>`` when its last path segment is all digits.
    Any other IRI gives null. Other tokens: kept when they contain ':', first '_'
    turned to ':' when they contain '_', else null.
    """
    t = strip_ws(c)
    tail = F.substring_index(F.regexp_replace(t, "/+$", ""), "/", -1)
    obo = F.concat(
        F.regexp_extract(t, OBO_IRI, 1), F.lit(":"), F.regexp_extract(t, OBO_IRI, 2)
    )
    efo = first_underscore_to_colon(F.regexp_extract(t, EFO_IRI, 1))
    iri = (
        F.when(t.rlike(OBO_IRI), obo)
        .when(t.rlike(EFO_IRI), efo)
        .when(
            (F.lower(t).contains("orphanet") | t.contains("/ORDO/"))
            & tail.rlike("^[0-9]+$"),
            F.concat(F.lit("Orphanet:"), tail),
        )
    )
    return (
        F.when(t == "", F.lit(None).cast("string"))
        .when(t.startswith("http"), iri)
        .when(t.contains(":"), t)
        .when(t.contains("_"), first_underscore_to_colon(t))
    )


def is_unlabeled(node_id: Column | str, name: Column | str) -> Column:
    """True when a node shows an identifier where a name belongs.

    That is: name null, empty after trimming, equal to the id (both trimmed),
    or shaped like an identifier (``EFO_123``, ``HP:0001``).
    """
    n = strip_ws(name)
    return (
        _col(name).isNull()
        | (n == "")
        | (n == strip_ws(node_id))
        | n.rlike(ID_SHAPED_NAME)
    )


__all__ = [
    "ID_SHAPED_NAME",
    "WHITESPACE_CLASS",
    "disease_curie",
    "first_underscore_to_colon",
    "id_prefix",
    "is_unlabeled",
    "prefix_or_empty",
    "token_to_curie",
]
