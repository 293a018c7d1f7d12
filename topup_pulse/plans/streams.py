"""Streaming jobs run over the topic as landed in ``tables_dir``.

Each runs the stream with ``availableNow`` (consume everything, then stop) in a new
folder under the session's ``spark.checkpoint.dir`` and returns what it stored.  In
production the same sinks run with the default two-second trigger over
:func:`topup_pulse.sources.messages.kafka_message_stream`.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_pulse.config import DEFAULT_PREFIX, MONITOR_GROUP
from topup_pulse.operators import offsets, serving
from topup_pulse.plans.jobs import stored_rows
from topup_pulse.session import run_dir
from topup_pulse.sinks.recovery import finish_delivery, read_key_value
from topup_pulse.sources.dimensions import read_kpi_store, read_offset_ledger, read_province_dim
from topup_pulse.sources.messages import read_messages, read_table_message_stream
from topup_pulse.streaming import kpi_stream
from topup_pulse.streaming.batch_store import BatchStore
from topup_pulse.streaming.message_stream import MessageCopies
from topup_pulse.streaming.monitor import LEDGER_SCHEMA, KpiMonitor, stored_offsets_snapshot, write_base


def run_kpi_deltas(spark: SparkSession, messages: DataFrame, root: str) -> kpi_stream.KpiDeltas:
    sink = kpi_stream.KpiDeltas(BatchStore(spark, f"{root}/store"))
    return kpi_stream.run_to_end(messages, sink, f"{root}/checkpoint")


def kpi_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-grain KPI sums kept by the stream over every message of the topic."""
    root = run_dir(spark, "kpi-stream")
    sink = run_kpi_deltas(spark, read_table_message_stream(spark, tables_dir), root)
    return kpi_stream.grain_totals(sink.deltas())


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals accumulated by the stream across all its batches."""
    root = run_dir(spark, "running-totals")
    sink = run_kpi_deltas(spark, read_table_message_stream(spark, tables_dir), root)
    return kpi_stream.running_totals(sink.deltas())


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic read as a stream from the earliest offset, each kept once."""
    root = run_dir(spark, "message-stream")
    sink = MessageCopies(BatchStore(spark, f"{root}/store"))
    return kpi_stream.run_to_end(read_table_message_stream(spark, tables_dir), sink, f"{root}/checkpoint").messages()


def start_monitor(
    spark: SparkSession,
    messages: DataFrame,
    ledger: DataFrame,
    store: DataFrame,
    provinces: DataFrame,
    root: str,
    group: str = MONITOR_GROUP,
    prefix: str = DEFAULT_PREFIX,
    client_factory=None,
    trigger: dict | None = None,
    compact_every: int = kpi_stream.COMPACT_EVERY,
):
    """Start the monitor stream and return ``(query, sink)``.

    At the first start in ``root`` the store is copied to ``root/base`` and the group's
    stored offsets to ``root/start``.  Every absolute value is computed from that copy, and a
    restart uses it again: by then the live store and offsets hold this monitor's own work.
    """
    base_path, start_path = f"{root}/base", f"{root}/start"
    try:
        stored = spark.read.schema(LEDGER_SCHEMA).parquet(start_path)
    except AnalysisException:
        write_base(stored_rows(store), base_path, prefix)
        offsets.ledger_of_group(ledger, group).write.mode("overwrite").parquet(start_path)
        stored = spark.read.schema(LEDGER_SCHEMA).parquet(start_path)
    start_offsets = stored_offsets_snapshot(spark, stored)
    sink = KpiMonitor(
        BatchStore(spark, f"{root}/store"),
        compact_every,
        provinces=provinces,
        start_offsets=start_offsets,
        base_path=base_path,
        prefix=prefix,
        client_factory=client_factory,
        group=group,
    )
    pending = offsets.pending_messages(messages, start_offsets)
    query = kpi_stream.start(pending, sink, f"{root}/checkpoint", trigger)
    return query, sink


def take_over_monitor(
    spark: SparkSession,
    messages: DataFrame,
    provinces: DataFrame,
    root: str,
    client_factory: Callable[[], Any],
    group: str = MONITOR_GROUP,
    prefix: str = DEFAULT_PREFIX,
    trigger: dict | None = None,
):
    """Start a monitor that knows only the key-value store, and return ``(query, sink)``.

    If the monitor before it stopped halfway through delivering a batch, that delivery is finished
    first.  Then the store holds whole batches only, and its offsets say where to go on.
    """
    finish_delivery(spark, client_factory, group)
    found = read_key_value(spark, client_factory, group, prefix)
    ledger, store = as_tables(found, group)
    return start_monitor(spark, messages, ledger, store, provinces, root, group, prefix, client_factory, trigger)


def as_tables(published: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """The offset ledger and the KPI store table that the rows of a key-value store stand for."""
    store = published.select(F.col("key").alias("redis_key"), "kind", "field", F.col("value").cast("string").alias("value"))
    return serving.ledger_of_published(published, group), store


def run_monitor(
    spark: SparkSession,
    tables_dir: str,
    group: str = MONITOR_GROUP,
    prefix: str = DEFAULT_PREFIX,
    messages: DataFrame | None = None,
    published: DataFrame | None = None,
) -> KpiMonitor:
    """Run a new monitor over every message pending for ``group``.

    It reads the stream ``messages``, by default the whole topic, and starts from the
    tables' KPI store and offsets, or from the key-value store rows ``published`` by another monitor.
    """
    ledger, store = read_offset_ledger(spark, tables_dir), read_kpi_store(spark, tables_dir)
    if published is not None:
        ledger, store = as_tables(published, group)
    root = run_dir(spark, "kpi-monitor")
    query, sink = start_monitor(
        spark,
        read_table_message_stream(spark, tables_dir) if messages is None else messages,
        ledger,
        store,
        read_province_dim(spark, tables_dir),
        root,
        group,
        prefix,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return sink


def kpi_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole KPI store after the monitor consumed every pending message."""
    return run_monitor(spark, tables_dir).final_store()


def first_pending(spark: SparkSession, tables_dir: str, group: str, share: float) -> DataFrame:
    """A stream of about ``share`` of the offsets pending for ``group`` in each partition, the first ones."""
    ledger = offsets.ledger_of_group(read_offset_ledger(spark, tables_dir), group)
    pending = offsets.offset_ranges(offsets.pending_messages(read_messages(spark, tables_dir), ledger))
    taken = F.floor((F.col("until_offset") - F.col("from_offset")) * F.lit(share))
    stops = stored_offsets_snapshot(spark, pending.withColumn("next_offset", F.col("from_offset") + taken))
    return offsets.committed_messages(read_table_message_stream(spark, tables_dir), stops)


def monitor_handover(spark: SparkSession, tables_dir: str, group: str = MONITOR_GROUP, share: float = 0.5) -> DataFrame:
    """The key-value store after one monitor took over from another in the middle of the topic.

    The first monitor consumes about ``share`` of each partition's pending offsets, publishes
    the KPIs and its next offsets and ends.  The second knows only what was published and consumes the rest.
    """
    first_part = first_pending(spark, tables_dir, group, share)
    path = f"{run_dir(spark, 'monitor-handover')}/published"
    run_monitor(spark, tables_dir, group, messages=first_part).published().write.parquet(path)
    return run_monitor(spark, tables_dir, group, published=spark.read.parquet(path)).published()


def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offsets that each of the monitor's batches took from each partition."""
    return run_monitor(spark, tables_dir).ranges()


def monitor_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending messages that the monitor set aside instead of counting, with reasons."""
    return run_monitor(spark, tables_dir).quarantine()
