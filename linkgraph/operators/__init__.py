"""Graph-building operators: each takes and returns Spark DataFrames."""
