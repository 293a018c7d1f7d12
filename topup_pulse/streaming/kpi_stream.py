"""The KPI stream: every trigger, new messages become order facts summed at the finest grain.

The stream itself parses each message once.  A micro-batch's facts (copies removed, also against
earlier batches) are summed to ``(day, hour, minute, province_code)`` and stored as that
batch's deltas; messages that cannot be counted are stored with their reasons.  The deltas lie in
folders by groups of days, so a reader of some days skips the files of others.  Reports add up the deltas of committed batches, so totals
accumulate for ever, late messages still update their request day (no watermark,
no state store to expire), and a replayed batch overwrites its own deltas instead
of adding them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topup_pulse.config import BATCH_INTERVAL_SECONDS, GRAIN, REJECT_REASONS
from topup_pulse.operators import intervals, kpis
from topup_pulse.operators.parsing import facts_of_outcomes, one_outcome, outcomes, rejects_of_outcomes
from topup_pulse.session import run_together
from topup_pulse.streaming.batch_store import BatchStore, day_group

DELTA_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in GRAIN]
    + [
        T.StructField("total", T.LongType()),
        T.StructField("success", T.LongType()),
        T.StructField("money", T.DecimalType(38, 4)),
        T.StructField("latency_ms", T.LongType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
    ]
)

DAY_GROUP = "day_group"
GROUPED_DELTA_SCHEMA = T.StructType([*DELTA_SCHEMA.fields, T.StructField(DAY_GROUP, T.IntegerType())])

# Committed batches between two compactions of the per-batch store.
COMPACT_EVERY = 200


@dataclass
class KpiDeltas:
    """``foreachBatch`` function writing per-batch KPI deltas and consumed offset ranges to a :class:`BatchStore`."""

    store: BatchStore
    compact_every: int = COMPACT_EVERY

    def compactions(self) -> dict:
        """Payloads folded by compaction: deltas are summed again at the finest grain, rejects kept together."""
        return {
            "deltas": (GROUPED_DELTA_SCHEMA, lambda rows: grouped_by_day(kpis.kpi_grain(rows)), DAY_GROUP),
            "rejects": (REJECT_SCHEMA, lambda rows: rows, None),
        }

    def prepare(self) -> None:
        self.store.initialise()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch of raw messages."""
        self.count_outcomes(outcomes(batch, reject_text=True), batch_id)

    def count_outcomes(self, classified: DataFrame, batch_id: int) -> None:
        """Count a batch of messages that the stream has parsed into their outcomes already."""
        if self.store.is_committed(batch_id):
            return
        # Narrow outcome rows, one per message: they give the facts, the consumed offsets and the
        # rejects, and hold the text of rejects only.
        new = one_outcome(classified).persist(StorageLevel.MEMORY_AND_DISK)
        held = [new]
        try:
            # One row per topic partition of the batch (a bounded set).
            taken = _summary(new)
            if taken and self.store.overlaps(taken):
                new = intervals.outside(new, self.store.taken(taken)).persist(StorageLevel.MEMORY_AND_DISK)
                held.append(new)
                taken = _summary(new)
            if not taken:
                return
            facts = facts_of_outcomes(new)
            writes = {"deltas": lambda: self.store.write("deltas", grouped_by_day(kpis.kpi_grain(facts)), batch_id, DAY_GROUP)}
            if any(r.rejects for r in taken):
                writes["rejects"] = lambda: self.store.write("rejects", rejects_of_outcomes(new), batch_id)
            if any(r.until_offset - r.from_offset > r.messages for r in taken):
                writes["taken"] = lambda: self.store.write("taken", intervals.offset_intervals(new), batch_id)
            groups = sorted({group for r in taken for group in r.day_groups})
            *_, more = run_together(*writes.values(), lambda: self.deliver(facts, groups, taken, batch_id))
            self.store.commit(batch_id, taken, list(writes), **more)
            if len(self.store.uncompacted()) >= self.compact_every:
                self.store.compact(self.compactions(), **more)
        finally:
            for rows in held:
                rows.unpersist()

    def deliver(self, facts: DataFrame, day_groups: list[int], taken: list, batch_id: int) -> dict:
        """Hook for jobs that deliver each batch further; it runs before the batch is committed.

        ``day_groups`` are the groups of the request days that the facts touch, ``taken`` has the batch's
        offset range per topic partition.  What it returns is kept in the batch's manifest.
        """
        return {}

    def deltas(self) -> DataFrame:
        return self.store.read("deltas", DELTA_SCHEMA)

    def deltas_of(self, day_groups: list[int]) -> DataFrame:
        """The deltas of some groups of days; files of other groups are not read."""
        grouped = self.store.read("deltas", GROUPED_DELTA_SCHEMA)
        return grouped.where(F.col(DAY_GROUP).isin(day_groups)).drop(DAY_GROUP)

    def quarantine(self) -> DataFrame:
        """Messages set aside instead of counted, each once, with the first reason that applies."""
        return self.store.read("rejects", REJECT_SCHEMA)

    def ranges(self) -> DataFrame:
        """The offsets that each batch took from each partition; copies count in the batch that first took them."""
        return self.store.ranges().withColumnRenamed("batch", "batch_id")


def grouped_by_day(rows: DataFrame) -> DataFrame:
    """Rows with their group of days, the few rows of each group in one task."""
    return rows.withColumn(DAY_GROUP, day_group()).repartition(DAY_GROUP)


def _summary(new: DataFrame) -> list:
    """Per topic partition: the offsets taken, the number of messages and rejects, and the groups of days touched."""
    is_fact = F.col("outcome") == F.lit("fact")
    return new.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count("*").alias("messages"),
        F.count_if(F.col("outcome").isin(*REJECT_REASONS)).alias("rejects"),
        F.collect_set(F.when(is_fact, day_group())).alias("day_groups"),
    ).collect()


def start(
    messages: DataFrame,
    sink,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
):
    """Start the stream: ``foreachBatch`` into ``sink`` with a checkpoint next to its store.

    Messages to be counted are parsed by the stream, whose plan is built once, and not by each batch.
    The default trigger is a micro-batch every two seconds; pass
    ``{"availableNow": True}`` to consume what is there and stop.
    """
    sink.prepare()
    if isinstance(sink, KpiDeltas):
        writer = outcomes(messages, reject_text=True).writeStream.foreachBatch(sink.count_outcomes)
    else:
        writer = messages.writeStream.foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": f"{BATCH_INTERVAL_SECONDS} seconds"}))
    return writer.start()


def grain_totals(deltas: DataFrame) -> DataFrame:
    """Sums at the finest grain over all committed batches."""
    return kpis.kpi_grain(deltas)


def running_totals(deltas: DataFrame) -> DataFrame:
    """Cumulative daily totals over all committed batches."""
    return kpis.daily_kpis(deltas)


def run_to_end(messages: DataFrame, sink, checkpoint: str):
    """Run a stream over everything available with ``availableNow``, wait for it, and return ``sink``."""
    query = start(messages, sink, checkpoint, {"availableNow": True})
    query.awaitTermination()
    return sink
