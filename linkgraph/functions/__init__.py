"""Column-level helpers: whitespace trimming, missing-value tokens, identifier parsing."""

from linkgraph.functions.text import (
    NULL_TOKENS,
    WHITESPACE_CLASS,
    blank_to_null,
    clean_text,
    is_missing,
    is_missing_trimmed,
    is_null_token,
    null_if_missing,
    search_key,
    strip_ws,
)
from linkgraph.functions.curie import (
    disease_curie,
    id_prefix,
    is_unlabeled,
    prefix_or_empty,
    token_to_curie,
)

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE_CLASS",
    "blank_to_null",
    "clean_text",
    "disease_curie",
    "id_prefix",
    "is_missing",
    "is_missing_trimmed",
    "null_if_missing",
    "is_null_token",
    "is_unlabeled",
    "prefix_or_empty",
    "search_key",
    "strip_ws",
    "token_to_curie",
]
