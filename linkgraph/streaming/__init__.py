"""Structured Streaming jobs."""

from linkgraph.streaming.label_enrichment import LOOKUP_SCHEMA, start_label_enrichment

__all__ = ["LOOKUP_SCHEMA", "start_label_enrichment"]
