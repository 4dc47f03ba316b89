"""linkgraph: build a typed drug-gene-disease property graph with Spark.

Every operator takes and returns Spark DataFrames built from native column
expressions, joins, aggregates and windows, so the same code runs on a laptop
sample and on a full release on a cluster.
"""

__version__ = "0.1.0"
