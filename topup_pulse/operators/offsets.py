"""Consumer offsets: what a group has not processed yet, what it consumed, and what to commit.

Ledgers hold one row per consumer group and topic partition, so they are bounded by
the partition count, not by the data.  Messages meet the offsets of one group by a broadcast:
dealt out by topic partition instead, all messages of a partition would be sorted in one task.
Per-partition extremes are plain aggregations with map-side combining, so a hot
partition costs one partial row per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.config import COORDINATES
from topup_pulse.operators.copies import one_copy
from topup_pulse.session import materialize


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: smallest offset, largest offset + 1 and the number of distinct offsets."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count_distinct("offset").alias("messages"),
    )


def partition_ends(messages: DataFrame) -> DataFrame:
    """Per topic partition: the next offset after the last message (largest offset + 1)."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("end_offset"))


def pending_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Messages at or after the stored next offset of their partition, or all of a partition without a row.

    ``stored`` has ``(topic, partition, next_offset)`` for one consumer group.
    """
    ledger = stored.select("topic", "partition", "next_offset")
    joined = messages.join(F.broadcast(ledger), ["topic", "partition"], "left")
    keep = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return joined.where(keep).drop("next_offset")


def committed_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Messages below the stored next offset of their partition: all that are not pending."""
    joined = messages.join(F.broadcast(stored.select("topic", "partition", "next_offset")), ["topic", "partition"])
    return joined.where(F.col("offset") < F.col("next_offset")).drop("next_offset")


def ledger_of_group(ledger: DataFrame, group: str) -> DataFrame:
    """The monitor ledger's rows of one group as ``(topic, partition, next_offset)``."""
    rows = ledger.where(F.col("group_id") == F.lit(group))
    return rows.select("topic", "partition", F.col("until_offset").alias("next_offset"))


def resume_from_offsets(messages: DataFrame, ledger: DataFrame, group: str) -> DataFrame:
    """The group's unprocessed messages, one per coordinates."""
    pending = pending_messages(messages, ledger_of_group(ledger, group))
    return one_copy(pending.select(*COORDINATES, "value", "log_time"))


def advance(stored: DataFrame, consumed_ends: DataFrame) -> DataFrame:
    """Next offsets after consuming: the greater of the stored value and the consumed end, never moving back.

    ``stored`` is ``(topic, partition, next_offset)``, ``consumed_ends`` is ``(topic, partition, end_offset)``;
    the result has a row for every partition in either.
    """
    merged = stored.join(consumed_ends, ["topic", "partition"], "full_outer")
    return merged.select(
        "topic",
        "partition",
        F.greatest(F.col("next_offset"), F.col("end_offset")).alias("next_offset"),
    )


def commit_offsets(messages: DataFrame, ledger: DataFrame, group: str) -> DataFrame:
    """The whole ledger after ``group`` processed every message; other groups' rows are copied unchanged."""
    others = ledger.where(F.col("group_id") != F.lit(group))
    moved = advance(ledger_of_group(ledger, group), partition_ends(messages))
    mine = moved.select(
        F.lit(group).alias("group_id"), "topic", "partition", F.col("next_offset").alias("until_offset")
    )
    return others.unionByName(mine)


def offsets_from_time(messages: DataFrame, ledger: DataFrame, group: str, start: datetime) -> DataFrame:
    """The whole ledger with ``group`` set to the first offset of each partition that arrived at or after ``start``.

    A partition without such a message gets its end.  Rows of other groups, and of partitions
    without messages, stay.  Offsets may move back, which makes the job read those messages again.
    """
    arrived = F.when(F.col("log_time") >= F.lit(start), F.col("offset"))
    found = messages.groupBy("topic", "partition").agg(F.coalesce(F.min(arrived), F.max("offset") + 1).alias("until_offset"))
    mine = found.select(F.lit(group).alias("group_id"), "topic", "partition", "until_offset")
    kept = ledger.join(mine, ["group_id", "topic", "partition"], "left_anti").select(*mine.columns)
    return kept.unionByName(mine)


def consumer_lag(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per group in the ledger and partition with messages: committed and end offsets, pending messages.

    Offsets may have gaps, so pending messages are counted, not subtracted.  Each message
    falls between two of its partition's committed offsets; messages are counted once for
    each such interval, and a group's pending ones are those of all intervals from its own.
    """
    committed = ledger.select("group_id", "topic", "partition", F.col("until_offset").alias("committed_offset"))
    marks = committed.groupBy("topic", "partition").agg(F.collect_set("committed_offset").alias("marks"))
    passed = lambda offset: F.coalesce(F.array_size(F.filter("marks", lambda mark: mark <= offset)), F.lit(0))
    placed = messages.select("topic", "partition", "offset").distinct().join(marks, ["topic", "partition"], "left")
    intervals = materialize(
        placed.groupBy("topic", "partition", passed(F.col("offset")).alias("interval")).agg(
            F.count(F.lit(1)).alias("messages"), F.max("offset").alias("last_offset")
        )
    )
    per_partition = intervals.groupBy("topic", "partition").agg(
        (F.max("last_offset") + F.lit(1)).alias("end_offset"), F.sum("messages").alias("all_messages")
    )
    own = committed.join(marks, ["topic", "partition"]).withColumn("own", passed(F.col("committed_offset"))).drop("marks", "committed_offset")
    counted = (
        own.join(intervals, ["topic", "partition"])
        .where(F.col("interval") >= F.col("own"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.sum("messages").alias("pending"))
    )
    # One output row per (group, partition with messages): both sides are bounded
    # metadata (consumer groups and topic partitions), never message rows.
    groups = ledger.select("group_id").distinct()
    grid = per_partition.crossJoin(groups)
    result = grid.join(committed, ["group_id", "topic", "partition"], "left").join(
        counted, ["group_id", "topic", "partition"], "left"
    )
    pending = F.when(F.col("committed_offset").isNull(), F.col("all_messages")).otherwise(
        F.coalesce(F.col("pending"), F.lit(0))
    )
    return result.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        pending.cast("bigint").alias("pending_messages"),
    )


def ingest_offset_commit(messages: DataFrame, sql_offsets: DataFrame, group: str) -> DataFrame:
    """The relational offset table after the ingest group consumed every message; other groups unchanged."""
    others = sql_offsets.where(F.col("groupId") != F.lit(group))
    stored = sql_offsets.where(F.col("groupId") == F.lit(group)).select(
        "topic", F.col("part").alias("partition"), F.col("offset").alias("next_offset")
    )
    moved = advance(stored, partition_ends(messages))
    mine = moved.select(
        "topic", F.col("partition").alias("part"), F.col("next_offset").alias("offset"), F.lit(group).alias("groupId")
    )
    return others.select("topic", "part", "offset", "groupId").unionByName(mine)
