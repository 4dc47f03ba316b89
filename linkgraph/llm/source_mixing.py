"""How often to take each document so that the sources of a corpus reach given shares (entropy balancing)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.sinks.shared import saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
WEIGHTS = (5, 2, 1)
#: The tilts are found when every source is this near to its target.
TOLERANCE = 1e-6
MAX_STEPS = 60
#: Documents of equal source and size are numbered in groups of about this many.
GROUP_ROWS = 4096


def source_targets(sources: DataFrame) -> DataFrame:
    """(source, source_size, target): shares of the total by weight, none above MAX_COPIES times the source.

    ``sources`` has one row per source. What a full source can't take is shared among the others by their weights, again until
    none is above. With sources in order of size per weight, those that are full come first; running sums find them.
    """
    # The number of sources is small beside that of documents: one row each.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    fullness = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullness.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    ranked = (
        sources.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(MAX_COPIES))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
        .withColumn("place", F.row_number().over(fullness))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
        .withColumn("rest", F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"])
    )
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("rest") * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def rate(tilt: Column, size: Column) -> Column:
    """Expected copies of a document: tilted exponentially by its size, MAX_COPIES at most."""
    return F.least(F.lit(float(MAX_COPIES)), F.exp(tilt * size))


def tilts(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, target, tilt): the solution of the dual problem, one number per source.

    Newton steps on all sources at once. Each is one aggregation over ``histogram`` (source, size, n); a step that leaves
    the interval known to hold the solution halves that interval instead.
    """
    state = saved(
        targets.where("source_size > 0").select(
            "source", "target", F.lit(0.0).alias("tilt"), F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size"))).alias("low"), F.lit(1.1).alias("high")
        )
    )
    for _ in range(MAX_STEPS):
        expected = F.col("n") * F.col("size") * rate(F.col("tilt"), F.col("size"))
        slope = F.when(F.col("tilt") * F.col("size") < F.log(F.lit(float(MAX_COPIES))), expected * F.col("size")).otherwise(0.0)
        sums = (
            histogram.join(state.select(F.col("source").alias("of"), "tilt"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(F.sum(expected).alias("taken"), F.sum(slope).alias("slope"))
        )
        over = F.col("taken") > F.col("target")
        step = F.col("tilt") - (F.col("taken") - F.col("target")) / F.col("slope")
        state = saved(
            state.join(sums, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("off", F.abs(F.col("taken") / F.col("target") - 1))
            .withColumn("next", F.when((F.col("slope") > 0) & (step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", F.when(F.col("off") <= TOLERANCE, F.col("tilt")).otherwise(F.col("next")).alias("tilt"), "low", "high", "off")
        )
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    return state.select("source", "target", "tilt")


def mix(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, part, taken) for each row of ``docs`` (doc_id, text, source).

    Sources weigh 5, 2, 1, 5, ... in the order of their names, null last. A document is taken ``copies`` times whole, and one
    document per source also in part: its first ``part`` words more (fewer, if negative), which brings the source as near to its target as this
    document allows. No document exceeds MAX_COPIES times its size. Texts without words, also null texts, are taken 0 times.
    Repeated rows count separately and may be taken a different number of times. The result doesn't depend on the order of the rows.
    """
    size = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))).cast("long")
    sized = saved(docs.select("doc_id", "source", size.alias("size")))
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    same = F.col("source").eqNullSafe(F.col("of"))

    counts = saved(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    solved = tilts(counts, targets).select(F.col("source").alias("of"), "tilt")

    # Rounding: documents are laid end to end by size, each as long as its rate; it is taken once for each whole number in it.
    # As sizes rise slowly along the line, a source misses its target by about one document.
    groups = F.ceil(F.col("n") / GROUP_ROWS)
    lanes = counts.select(F.col("source").alias("s"), F.col("size").alias("z"), groups.alias("groups"))
    placed = saved(
        sized.where("size > 0")
        .join(lanes, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
        .select("doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), "groups").alias("lane"))
    )
    along = Window.partitionBy("source").orderBy("size", "lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(
        placed.groupBy("source", "size", "lane").agg(F.count("*").alias("n"))
        .join(solved, same).withColumn("rate", rate(F.col("tilt"), F.col("size")))
        .withColumn("start", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(along), F.lit(0.0)) + 0.5)
        .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("lane").alias("l"), "rate", "start")
    )
    number = F.row_number().over(Window.partitionBy("source", "size", "lane").orderBy("doc_id"))
    reach = lambda k: F.floor(F.col("start") + k * F.col("rate") + 1e-9)
    copied = saved(
        placed.withColumn("k", number)
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("lane") == F.col("l")))
        .select("doc_id", "source", "size", "k", F.least(F.lit(MAX_COPIES), reach(F.col("k")) - reach(F.col("k") - 1)).cast("long").alias("copies"))
    )
    # One document per source takes up what is missing or too much: the one with most room for it.
    room = F.col("size") * (MAX_COPIES - F.col("copies"))
    pick = lambda by: F.max(F.struct(by.alias("room"), "size", F.col("doc_id"), "k", "copies"))
    last = (
        copied.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("got"), pick(room).alias("more"), pick(F.col("copies") * F.col("size")).alias("less"))
        .join(targets.select(F.col("source").alias("of"), "target"), same)
        .withColumn("off", F.round(F.col("target") - F.col("got")).cast("long"))
        .withColumn("on", F.when(F.col("off") > 0, F.col("more")).otherwise(F.col("less")))
        .select(F.col("of").alias("s"), F.col("on.doc_id").alias("d"), F.col("on.size").alias("z"), F.col("on.k").alias("j"),
                (F.signum("off") * F.least(F.abs("off"), F.col("on.room"))).cast("long").alias("part"))
    )
    this = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("size") == F.col("z")) & (F.col("k") == F.col("j"))
    taken = copied.join(last, this, "left").select("doc_id", "source", "size", "copies", F.coalesce("part", F.lit(0)).alias("part"))
    taken = taken.union(sized.where("size = 0").select("doc_id", "source", "size", F.lit(0), F.lit(0)))
    return taken.join(targets.withColumnRenamed("source", "of"), same).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "part", (F.col("copies") * F.col("size") + F.col("part")).alias("taken")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix with weighted sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
