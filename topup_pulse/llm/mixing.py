"""Mixing sources to target weights that change over training.

Each source has a weight schedule.  Its integral sets how many words the source gives in all; its
course sets when.  A document's place in its source's demand is turned into the moment of training
at which that demand is reached, and documents are sorted by that moment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topup_pulse.llm.samples import stored

#: Parts of each source that are ordered and summed on their own, so that no source is one task's work.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with the words to take of each in column ``target``.

    ``share`` times all words are dealt by weight.  No source gives more than ``most`` times its
    words; what that leaves over is dealt again by weight.  In the end every source gives its
    weight times a common level, or its limit.  If the sources that fill up first are taken as
    full, the others' level follows; the highest such level is the true one.
    """
    limit = F.when(F.col("weight") > 0, most * F.col("source_size")).otherwise(0.0)
    full_at = F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(0.0)
    everything, fuller = Window.partitionBy(), Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    words, weight = share * F.sum("source_size").over(everything), F.sum("weight").over(everything)
    open_weight = weight - F.sum("weight").over(fuller)
    others = F.when(open_weight > 1e-9 * weight, (words - F.sum(limit).over(fuller)) / open_weight)
    levels = sources.withColumn("full_at", full_at).withColumns({"level": words / F.nullif(weight, F.lit(0.0)), "others": others})
    level = F.greatest("level", F.max("others").over(everything))
    return levels.withColumn("target", F.coalesce(F.least(F.col("weight") * level, limit), F.lit(0.0))).drop("full_at", "level", "others")


def _segments(weights: Column) -> Column:
    """The schedule as equal spans of training time with the demand before and within each."""
    count = F.size(weights) - 1
    return F.transform(
        F.sequence(F.lit(1), count),
        lambda i: F.struct(
            ((i - 1) / count).alias("start"),
            F.element_at(weights, i).alias("first"),
            ((F.element_at(weights, i + 1) - F.element_at(weights, i)) * count).alias("slope"),
            ((F.element_at(weights, i) + F.element_at(weights, i + 1)) / (2 * count)).alias("demand"),
        ),
    )


def schedule_weight(weights: Column) -> Column:
    """The integral of a schedule: weights at equal steps over training, with straight lines between."""
    return F.aggregate(_segments(weights), F.lit(0.0), lambda total, s: total + s.demand)


def training_time(weights: Column, reached: Column) -> Column:
    """The moment, from 0 to 1, at which the part ``reached`` of a schedule's whole demand has been met."""
    wanted = reached * schedule_weight(weights)
    start = F.struct(F.lit(0.0).alias("before"), F.lit(0.0).alias("time"))

    def step(held: Column, s: Column) -> Column:
        rest = F.greatest(F.lit(0.0), F.least(wanted - held.before, s.demand))
        root = F.sqrt(F.greatest(F.lit(0.0), s["first"] * s["first"] + 2 * s.slope * rest))
        into = F.when(rest > 0, 2 * rest / (s["first"] + root)).otherwise(F.lit(0.0))
        return F.struct((held.before + s.demand).alias("before"), F.when(rest > 0, s.start + into).otherwise(held.time).alias("time"))

    return F.aggregate(_segments(weights), start, step, lambda held: held.time)


def mix_sources(documents: DataFrame, schedules: DataFrame, *, share: float, most: float, seed: int = 0) -> DataFrame:
    """``documents`` with what the mix takes of each: ``size``, ``source_size``, ``target``, ``taken``, ``positions``.

    ``schedules`` has ``source`` and ``weights``, an array of two or more weights at equal steps over
    training.  ``share`` is the mix's size as a part of all words, ``most`` the most times that a
    source may be read.  Each source is read in one hashed order, again and again until its target
    is met; the document at the end is cut there.  ``taken`` counts the words of all readings, and
    ``positions`` has the moment of each, from 0 to 1.  Null is a source like any other; texts
    without words are never read; sources without a schedule give nothing.  Columns of the added
    names are replaced.  Reruns give the same result.
    """
    turn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("__source")  # never null, so that it can be joined and grouped alike
    sized = documents.select("*", named).withColumns(
        {"size": word_count(F.col("text")), "__turn": turn, "__part": F.shiftrightunsigned(turn, 52)}
    )
    parts = stored(sized.groupBy("__source", "__part").agg(F.sum("size").alias("part_size")), "source-parts")
    sources = parts.groupBy("__source").agg(F.sum("part_size").alias("source_size"))
    sources = sources.join(schedules.select(named, "weights"), "__source", "left")
    sources = source_targets(sources.withColumn("weight", F.coalesce(schedule_weight(F.col("weights")), F.lit(0.0))), share, most)

    earlier = Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).join(sources, "__source")
    starts = starts.select("__source", "__part", F.struct("start", "source_size", "target", "weights").alias("__plan"))

    within = Window.partitionBy("__source", "__part").orderBy("__turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("__before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, ["__source", "__part"])
    source_size, target = F.col("__plan.source_size"), F.col("__plan.target")
    readings = F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)), lambda n: n * source_size + F.col("__plan.start") + F.col("__before"))
    readings = F.filter(readings, lambda at: (at < F.round(target)) & (F.col("size") > 0))
    taken = F.aggregate("__readings", F.lit(0).cast("long"), lambda n, at: n + F.least(F.col("size"), F.round(target).cast("long") - at))
    positions = F.transform("__readings", lambda at: training_time(F.col("__plan.weights"), at / target))
    placed = placed.withColumn("__readings", readings)
    placed = placed.withColumns({"source_size": source_size, "target": target, "taken": taken, "positions": positions})
    return placed.drop("__source", "__turn", "__part", "__before", "__plan", "__readings")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """A row for each reading of a document, with its ``position``, range-sorted by it."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")
