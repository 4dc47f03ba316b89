"""Which urls to crawl or keep: rules on host and path, and boosted trees on the url's spelling where no rule fits."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from linkgraph.sinks.shared import saved

#: (host, path, verdict): a rule fits its host and all subdomains if the url's path starts with the rule's.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: The trees are fitted on at most so many urls that a rule labels, chosen by a hash of the url.
TRAINING_ROWS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (ASCII lower case) after the first "://", and the path up to the query or fragment; "" if there is none."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


@F.pandas_udf(ArrayType(DoubleType()))
def spelling(urls: pd.Series) -> pd.Series:
    """Length, depth, share of digits, entropy in bits, parameters, hyphens, dots and length of the host."""
    out = []
    for url in urls:
        url = url or ""
        n, counts = max(1, len(url)), Counter(url)
        rest, _, query = url.partition("://")[2].partition("?")
        host = rest.partition("/")[0]
        entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
        digits = sum(counts[d] for d in "0123456789")
        out.append([float(x) for x in (len(url), rest.count("/"), digits / n, entropy, query.count("=") + query.count("&"), host.count("-"), host.count("."), len(host))])
    return pd.Series(out, dtype=object)


def judge_urls(pages: DataFrame, rules: tuple = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) for each row of ``pages`` (page_id, url); verdict is allow or block.

    The longest fitting rule decides. Other urls are judged by gradient-boosted trees, trained on urls that a rule labels;
    besides the spelling they see how common the last label of the host is, and how often rules block it. If the labelled urls
    don't hold both verdicts, the rest is allowed. A null url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    fits = [
        F.when(((F.col("host") == h) | F.endswith("host", F.lit("." + h))) & F.startswith("path", F.lit(p)), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    rows = rows.withColumn("fit", F.coalesce(*fits)).withColumn("suffix", F.substring_index("host", ".", -1))
    known = F.col("fit").isNotNull()
    suffixes = saved(
        rows.groupBy("suffix").agg(F.count("*").alias("n"), ((F.count_if(F.col("fit.verdict") == "block") + 1) / (F.count_if(known) + 2)).alias("blocked"))
    )
    features = array_to_vector(F.concat(spelling("url"), F.array(F.log(F.col("n").cast("double")), F.col("blocked"))))
    rows = rows.join(suffixes, "suffix")
    sample = saved(
        rows.where(known).orderBy(F.xxhash64("url"), "url").limit(training_rows).select(spelling("url").alias("s"), "n", "blocked", (F.col("fit.verdict") == "block").cast("double").alias("label"))
    ).select(array_to_vector(F.concat("s", F.array(F.log(F.col("n").cast("double")), F.col("blocked")))).alias("features"), "label")
    verdict = F.lit("allow")
    if sample.select("label").distinct().count() == 2:
        trees = GBTClassifier(maxIter=10, maxDepth=3, seed=7, featuresCol="features", labelCol="label").fit(sample)
        rows = trees.transform(rows.withColumn("features", features))
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return rows.select("page_id", "url", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(F.col("fit.verdict"), verdict).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page its host and path, the rule that fits, and whether the url is allowed."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet")).drop("url")
