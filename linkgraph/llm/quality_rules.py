"""Document quality rules whose verdict takes the failure rate of the document's source into account.

DataFrame functions only. ``let`` names a value inside an expression, so that it is computed once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.sinks.shared import saved

WORD = r"[^\x20\x09-\x0D]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3

#: Weaker signs of poor text. How much they count depends on how often the document's source fails.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES_PER_WORD = 0.02
MIN_MEAN_WORD, MAX_MEAN_WORD = 2.0, 14.0
#: A poor document fails a given lesser rule so many times as often as a good one, at a cautious guess. One failure then rejects
#: where more than one document in 21 of the source fails, two failures where more than one in 401 does.
FAILURE_ODDS = 20.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the array."""

    def covered(names: Column) -> Column:
        placed = F.array_sort(F.transform(names, lambda name, i: F.struct(name.alias("name"), i.alias("i"))))
        # Each place whose neighbour in sorted order has the same name, then the words from it up to the next such place.
        pairs = lambda s: F.filter(
            F.transform(
                s,
                lambda x, k: F.when(
                    ((k > 0) & (F.get(s, k - 1)["name"] == x["name"])) | (F.get(s, k + 1)["name"] == x["name"]), x["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        )
        sums = lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda n, x: n + x,
        )
        return F.when(F.size(F.array_distinct(names)) == F.size(names), F.lit(0).cast("long")).otherwise(
            let(let(placed, pairs), lambda at: let(F.array_sort(at), sums))
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW)))
    return F.when(F.size(words) < WINDOW + 1, F.lit(0).cast("long")).otherwise(let(let(hashes, windows), covered))


def measured(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` and the counts that the rules use."""
    text = F.coalesce("text", F.lit(""))
    counts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"),
    )
    duplicates = lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return docs.select(
        *kept,
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts).alias("counts"),
        F.length(F.regexp_replace(text, NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
        let(lines, duplicates).alias("n_dup_lines"),
    ).select(*kept, "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words")


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, source, counts ..., base_failed, n_weak, source_rate, kept) for each row of ``docs`` (doc_id, text, source).

    base_failed: too few words, or too many in repeated windows; such documents are rejected. n_weak: how many lesser rules fail.
    For these the document and its source decide together. source_rate is the source's share of failing documents, shrunk towards
    the overall share by a beta prior that is fitted to all sources. Its odds are those of a poor document before one looks at it;
    each lesser failure multiplies them by FAILURE_ODDS, and above even odds the document is rejected. So a lone failure is
    forgiven where failures are rare. Documents that fail no rule are kept whatever their source.
    A null text has no words and fails; a null source is a source of its own. Repeated rows are judged alike, and each
    counts. The counts of each source are partial sums, so a large source is no burden to one task.
    """
    table = saved(measured(docs, ["doc_id", "source"]))
    words = F.greatest("n_words", F.lit(1))
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(MAX_REPEATED * 100))
    weak = (
        F.col("n_symbols") > words * MAX_SYMBOLS_PER_WORD,
        F.col("n_dup_lines") > F.greatest(F.lit(1), words * MAX_DUPLICATE_LINES_PER_WORD),
        ~(F.col("word_chars") / words).between(MIN_MEAN_WORD, MAX_MEAN_WORD),
    )
    table = table.withColumn("base_failed", base).withColumn("n_weak", sum(rule.cast("int") for rule in weak))
    sources = saved(table.groupBy("source").agg(F.count("*").alias("n"), F.count_if(F.col("base_failed") | (F.col("n_weak") > 0)).alias("bad")))
    # Beta prior by moments: the mean rate, and a strength from how much the rates of the sources differ beyond chance.
    rate = F.col("bad") / F.col("n")
    prior = sources.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n")).alias("noise")
    ).select(
        "mean",
        F.expr("greatest(1.0, least(1000.0, coalesce(mean * (1 - mean) / nullif(greatest(spread - mean * (1 - mean) * noise, 0), 0), 1000.0) - 1))").alias("strength"),
    )
    rates = sources.crossJoin(F.broadcast(prior)).select(  # one row, which holds the prior
        F.col("source").alias("of"), ((F.col("bad") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("source_rate")
    )
    judged = table.join(rates, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    poor = F.col("source_rate") * F.pow(F.lit(FAILURE_ODDS), "n_weak") > 1 - F.col("source_rate")
    return judged.withColumn("kept", ~F.col("base_failed") & ~((F.col("n_weak") > 0) & poor))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its counts, whether a base rule fails, and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(docs).select(*columns, "source_rate")
