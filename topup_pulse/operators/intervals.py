"""Sets of offsets kept as intervals: what a consumer has taken, in a few rows per partition.

An interval is ``(topic, partition, from_offset, until_offset)``, the end excluded.  A partition that
was taken without gaps is one row, however many messages it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup_pulse.config import COORDINATES

#: Offsets are handled in blocks of this many, so that no task has to hold a whole busy partition.
BLOCK = 4096

INTERVAL = "topic string, partition int, from_offset bigint, until_offset bigint"


def _block(offset: str):
    return F.floor(F.col(offset) / BLOCK)


def offset_intervals(messages: DataFrame) -> DataFrame:
    """The intervals that the offsets of ``messages`` make up; repeated coordinates count once."""
    unique = messages.select(*COORDINATES).distinct()
    in_block = Window.partitionBy("topic", "partition", _block("offset")).orderBy("offset")
    # Within a run of consecutive offsets, an offset and its place differ by the same number.
    runs = unique.withColumn("run", F.col("offset") - F.row_number().over(in_block)).withColumn("block", _block("offset"))
    ends = F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    return merge_intervals(runs.groupBy("topic", "partition", "block", "run").agg(*ends))


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """The same offsets in as few intervals as possible: those that touch or overlap become one."""
    earlier = Window.partitionBy("topic", "partition").orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("from_offset") <= reached, 0).otherwise(1)
    joined = intervals.withColumn("apart", apart).withColumn("run", F.sum("apart").over(earlier))
    ends = F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")
    return joined.groupBy("topic", "partition", "run").agg(*ends).drop("run")


def clip_intervals(intervals: DataFrame, spans: DataFrame) -> DataFrame:
    """The parts of ``intervals`` within ``spans``, which hold one interval per topic partition."""
    bounds = spans.select("topic", "partition", F.col("from_offset").alias("low"), F.col("until_offset").alias("high"))
    clipped = intervals.join(bounds, ["topic", "partition"]).select(
        "topic", "partition", F.greatest("from_offset", "low").alias("from_offset"), F.least("until_offset", "high").alias("until_offset")
    )
    return clipped.where("from_offset < until_offset")


def outside(messages: DataFrame, intervals: DataFrame) -> DataFrame:
    """The ``messages`` whose offset lies in none of ``intervals``."""
    return _matched(messages, intervals, "left_anti")


def inside(messages: DataFrame, intervals: DataFrame) -> DataFrame:
    """The ``messages`` whose offset lies in one of ``intervals``."""
    return _matched(messages, intervals, "left_semi")


def _matched(messages: DataFrame, intervals: DataFrame, how: str) -> DataFrame:
    blocks = F.explode(F.sequence(_block("from_offset"), F.floor((F.col("until_offset") - 1) / BLOCK)))
    pieces = intervals.select(F.col("topic").alias("t"), F.col("partition").alias("p"), "from_offset", "until_offset", blocks.alias("b"))
    placed = messages.withColumn("__block", _block("offset"))
    same = (F.col("topic") == F.col("t")) & (F.col("partition") == F.col("p")) & (F.col("__block") == F.col("b"))
    within = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    return placed.join(pieces, same & within, how).drop("__block")
