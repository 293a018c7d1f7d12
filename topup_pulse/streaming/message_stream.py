"""The topic as a stream of messages, each kept once whatever the batch split or replay.

Only messages that may be copies are shuffled; the text of all others goes straight to its file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.config import COORDINATES
from topup_pulse.operators import intervals
from topup_pulse.operators.membership import split_by_keys
from topup_pulse.sources.tables import MESSAGE_SCHEMA
from topup_pulse.streaming.batch_store import BatchStore
from topup_pulse.streaming.kpi_stream import COMPACT_EVERY


@dataclass
class MessageCopies:
    """``foreachBatch`` function keeping one copy of every message (no consumer-side offset commit)."""

    store: BatchStore
    compact_every: int = COMPACT_EVERY

    def prepare(self) -> None:
        self.store.initialise()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        rows = batch.select(*MESSAGE_SCHEMA.fieldNames())
        # Offsets alone tell which messages have copies, here or in earlier batches.
        counted = rows.select(*COORDINATES).groupBy(*COORDINATES).count().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            taken = _summary(counted)
            if not taken:
                return
            repeated = counted.where("count > 1").select(*COORDINATES)
            earlier = self.store.taken(taken) if self.store.overlaps(taken) else None
            if earlier is not None:
                repeated = repeated.unionByName(intervals.inside(counted, earlier).select(*COORDINATES)).distinct()
                counted_new = intervals.outside(counted, earlier)
                taken = _summary(counted_new)
            else:
                counted_new = counted
            if not taken:
                return
            if earlier is not None or any(r.copies for r in taken):
                possible, single = split_by_keys(rows, repeated, *COORDINATES)
                once = possible.distinct()
                rows = single.unionByName(once if earlier is None else intervals.outside(once, earlier))
            self.store.write("messages", rows, batch_id)
            gaps = any(r.until_offset - r.from_offset > r.messages for r in taken)
            if gaps:
                self.store.write("taken", intervals.offset_intervals(counted_new), batch_id)
            self.store.commit(batch_id, taken, ["messages", "taken"] if gaps else ["messages"])
            if len(self.store.uncompacted()) >= self.compact_every:
                self.store.compact({"messages": (MESSAGE_SCHEMA, _as_is, None)})
        finally:
            counted.unpersist()

    def messages(self) -> DataFrame:
        return self.store.read("messages", MESSAGE_SCHEMA)


def _summary(counted: DataFrame) -> list:
    """Per topic partition: the offsets taken, the number of messages, and how many of them have copies."""
    return counted.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count("*").alias("messages"),
        F.count_if(F.col("count") > 1).alias("copies"),
    ).collect()


def _as_is(rows: DataFrame) -> DataFrame:
    """Messages of many batches are simply kept together in one chunk."""
    return rows
