"""From raw documents to token ids: rules, near copies, repeated passages, source shares, encoding.

``run(spark, data_dir)`` applies all stages; each reads what the one before it has written. The first one numbers the rows, and
the stages tell rows apart by that number alone: doc_id may be null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.llm.byte_bpe import encode
from linkgraph.llm.near_dedup import near_duplicates
from linkgraph.llm.passage_dedup import remove_repeated_passages
from linkgraph.llm.quality_rules import judge
from linkgraph.llm.source_mixing import WORD, mix
from linkgraph.sinks.shared import saved


#: Bits of ``monotonically_increasing_id`` that count the rows of a partition; the others number the partition.
ROW_BITS = 33
#: Column that numbers the rows. It and other columns of the pipeline's own start with an underscore, so that those of the documents stay.
ROW = "_row_id"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ROW: 0, 1, 2 ... in order of doc_id, null last. Rows that share a doc_id are in order of a hash.

    The rows are written with their place in the order, so every later step sees the same numbers.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64(*docs.columns), F.col("_place")]
    rows = saved(docs.withColumn("_place", F.monotonically_increasing_id()).sort(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    starts = saved(sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))  # one row per partition
    row_id = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return rows.join(F.broadcast(starts), part == F.col("_part")).select(*docs.columns, row_id.alias(ROW))


def by_row(docs: DataFrame) -> DataFrame:
    """What the operators read, with the row's number as its id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text", "source")


def kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return docs.join(verdicts.where("kept").select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, with ROW."""
    docs = numbered(docs)
    return kept_rows(docs, judge(by_row(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, 80 % alike."""
    return kept_rows(docs, near_duplicates(by_row(docs)))


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    cut = remove_repeated_passages(docs.select(F.col(ROW).alias("doc_id"), "text", F.struct(docs.drop("text").columns).alias("_rest")))
    return cut.select("_rest.*", "text").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; the last copy may be its beginning only. Copies have no ROW."""
    taken = mix(by_row(docs)).where("taken > 0").select(F.col("doc_id").alias(ROW), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    rows = docs.join(taken, ROW).withColumn("_copy", F.explode(F.expr("sequence(1, cast(ceil(_taken / _size) as int))")))
    words = F.least("_size", F.expr("_taken - (_copy - 1) * _size")).cast("int")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, words), " ")
    text = F.when(words == F.col("_size"), F.col("text")).otherwise(part)
    rows = rows.withColumn("text", text)
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.drop(ROW).columns)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode(docs, ranks).select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("source mix", mix_sources),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents in ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
