"""Mixing sources in shares that change while a model trains.

Each source has a schedule: its weight at moments from 0, the start of training, to 1, its end,
with straight lines between them. The area under it is the source's share of all words, up to a
bound on repeats. Within a source, documents come in a drawn order and demand grows with the
area so far. A document's place in training is the moment at which demand reaches it, so
sorting all documents by that moment gives every source its weight at every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.tables import table
from ordercraft.operators.ordering import running_total
from ordercraft.sources.store import checkpoint_dir

_WORDS = r"[^\x20\x09-\x0D]+"
_AREA = "decimal(38,12)"


def _integrated(schedule: DataFrame) -> DataFrame:
    """(source, steps, area): each stretch between two moments with the area before it."""
    knots = F.array_sort("points")
    pieces = F.transform(F.sequence(F.lit(1), F.size("knots") - 1), lambda k: F.struct(
        F.get("knots", k - 1)["time"].alias("start"), (F.get("knots", k)["time"] - F.get("knots", k - 1)["time"]).alias("length"),
        F.get("knots", k - 1)["weight"].alias("low"), F.get("knots", k)["weight"].alias("high")))
    area = F.reduce("pieces", F.lit(0.0), lambda total, p: total + p["length"] * (p["low"] + p["high"]) / 2)
    before = F.transform("pieces", lambda p, k: F.struct(
        p["start"], p["length"], p["low"], p["high"],
        F.reduce(F.slice("pieces", 1, k), F.lit(0.0), lambda total, q: total + q["length"] * (q["low"] + q["high"]) / 2).alias("before")))
    return schedule.select("source", knots.alias("knots")).select("source", pieces.alias("pieces")).select(
        "source", before.alias("steps"), area.alias("area"))


def _moment(steps: Column, wanted: Column) -> Column:
    """The moment at which the area under a schedule reaches ``wanted``."""
    step = F.element_at(F.filter(steps, lambda p: (p["before"] <= wanted) & (p["length"] * (p["low"] + p["high"]) > 0)), -1)
    rest = wanted - step["before"]
    slope = (step["high"] - step["low"]) / step["length"]
    root = F.sqrt(F.greatest(step["low"] * step["low"] + 2 * slope * rest, F.lit(0.0)))
    return step["start"] + F.least(F.coalesce(F.try_divide(2 * rest, step["low"] + root), F.lit(0.0)), step["length"])


def _targets(sources: DataFrame, ratio: float, repeats: int) -> DataFrame:
    """Add ``target``: shares by area, with what exceeds a source's bound dealt to the others.

    The level is the number of words for one unit of area. It rises until no further source
    meets its bound, and only sums over sources leave the tasks.
    """
    bound = F.lit(repeats) * F.col("source_size")
    weight = F.col("area").cast(_AREA)
    every = sources.agg(F.sum("source_size").alias("size"), F.sum(weight).alias("area")).first()
    wanted = ratio * (every["size"] or 0)
    level, capped = wanted / float(every["area"] or 1), 0
    while True:
        full = F.lit(level) * F.col("area") > bound
        found = sources.agg(F.sum(F.when(full, bound)).alias("held"), F.count_if(full).alias("full"), F.sum(F.when(~full, weight)).alias("open")).first()
        if found["full"] == capped or not found["open"]:
            return sources.withColumn("target", F.least(F.lit(level) * F.col("area"), bound.cast("double")))
        capped, level = found["full"], (wanted - found["held"]) / float(found["open"])


def mix(docs: DataFrame, schedule: DataFrame, ratio: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """Choose how often each document is trained on, and when.

    ``schedule`` has a row per source with ``points``, an array of (time, weight). Together the
    sources get ``ratio`` times the words that they hold, but none gets more than ``repeats``
    times its own. A source's documents are taken whole in a drawn order, again from the first
    once all are used, and stop where their words come nearest to the target.

    Returns (doc_id, size, source_size, target, taken, positions), sorted by first position: the
    document's words, those of its source, the source's target, the words taken of the document with
    repeats, and a moment in [0, 1) for each time it is taken. Documents not taken come last.

    A null or blank text has size 0 and is taken like others, without words. A null source is a
    source. One that the schedule lacks, or with no weight, has target 0. Repeated rows are documents
    of their own. An empty table gives an empty result, and other columns are ignored. The same
    rows give the same result, in whatever order they are read.
    """
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long").alias("size"))
    sizes = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).checkpoint()
    plan = _integrated(schedule).withColumnRenamed("source", "name")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(plan, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", "steps", F.coalesce("area", F.lit(0.0)).alias("area")).checkpoint()
    targets = _targets(sources, ratio, repeats).withColumnRenamed("source", "name")
    # Rows that are equal up to the last column can stand for each other; it only spreads them.
    drawn = running_total(sizes.withColumn("row", F.monotonically_increasing_id()), ["draw", "doc_id", "size", "row"], "size", "source")
    known = drawn.join(targets, F.col("source").eqNullSafe(F.col("name")))
    middles = F.transform(F.array(*[F.lit(k) for k in range(repeats)]), lambda k: k * F.col("source_size") + F.col("before") + F.col("size") / 2)
    taken = known.withColumn("middles", F.filter(middles, lambda m: m < F.col("target")))
    placed = taken.select("doc_id", "size", "source_size", "target", (F.size("middles") * F.col("size")).alias("taken"),
                          F.transform("middles", lambda m: _moment(F.col("steps"), m / F.col("target") * F.col("area"))).alias("positions"))
    return placed.orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id")


def training_order(mixed: DataFrame) -> DataFrame:
    """Every use of a document, (position, doc_id), in the order of training."""
    return mixed.select(F.explode("positions").alias("position"), "doc_id").orderBy("position", "doc_id")


def alternating_schedule(docs: DataFrame) -> DataFrame:
    """A schedule in which sources weigh 3, 1, 2, repeating, in the order of their names, null last.

    The first, third and so on weigh half as much again at the start as on average, and half as
    much at the end. The others rise in the same way.
    """
    names = docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    numbered = running_total(names, ["unnamed", "source"], name="number")
    weight = F.get(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (F.col("number") % 3).cast("int"))
    first = F.when(F.col("number") % 2 == 0, 1.5).otherwise(0.5)
    return numbered.select("source", F.array(
        F.struct(F.lit(0.0).alias("time"), (weight * first).alias("weight")),
        F.struct(F.lit(1.0).alias("time"), (weight * (2 - first)).alias("weight"))).alias("points"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by the alternating schedule."""
    docs = table(spark, root, "documents")
    return mix(docs, alternating_schedule(docs))
