"""Whole jobs composed from the operators: graph build, sampling, label refresh, gate."""
