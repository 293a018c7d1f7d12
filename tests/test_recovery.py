"""Jobs that write: replays, restarts, failures and odd inputs neither lose nor repeat a message."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from topup_pulse.operators import parsing
from topup_pulse.plans.streams import kpi_stream_job, message_stream, monitor_handover, start_monitor
from topup_pulse.sources.dimensions import read_kpi_store
from compare import rows_of_spark
from messages import GOLDEN, TOPIC, messages_df, provinces_df, recharge

STORE = "redis_key string, kind string, field string, value string"
LEDGER = "group_id string, topic string, partition int, until_offset bigint"


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="recovery-test-")


@pytest.fixture
def tables(spark, work):
    """The ten golden messages in a folder of part files whose order is not that of the offsets."""
    messages_df(spark, GOLDEN[5:], start_offset=5).coalesce(1).write.parquet(f"{work}/notify_log.parquet")
    messages_df(spark, GOLDEN[:5]).coalesce(1).write.mode("append").parquet(f"{work}/notify_log.parquet")
    provinces_df(spark).write.parquet(f"{work}/province_map.parquet")
    stored = [("kpi:20181012", "hash", "total", "100"), ("kpi:20170101", "hash", "total", "7")]
    spark.createDataFrame(stored, STORE).write.parquet(f"{work}/kpi_store.parquet")
    spark.createDataFrame([("kpi-backfill", TOPIC, 0, 0)], LEDGER).write.parquet(f"{work}/offset_ledger.parquet")
    return work


def _total(store, day="20181012"):
    return int(store.where((F.col("key") == f"kpi:{day}") & (F.col("field") == "total")).first().value)


def _monitor(spark, tables, root, ledger=None, store=None, **options):
    query, sink = start_monitor(
        spark,
        spark.readStream.schema(messages_df(spark, []).schema).parquet(f"{tables}/notify_log.parquet"),
        spark.createDataFrame([], LEDGER) if ledger is None else ledger,
        read_kpi_store(spark, tables) if store is None else store,
        provinces_df(spark),
        root,
        trigger={"availableNow": True},
        **options,
    )
    query.awaitTermination()
    return sink


def test_streams_read_a_folder_of_part_files(spark, tables):
    assert message_stream(spark, tables).count() == 10
    assert kpi_stream_job(spark, tables).agg(F.sum("total")).first()[0] == 8


def test_replay_of_a_committed_batch_changes_nothing(spark, tables):
    sink = _monitor(spark, tables, f"{tables}/monitor", compact_every=1)
    before = rows_of_spark(sink.final_store()), rows_of_spark(sink.deltas())
    assert _total(sink.final_store()) == 106
    sink(messages_df(spark, GOLDEN), 0)
    assert (rows_of_spark(sink.final_store()), rows_of_spark(sink.deltas())) == before


def test_restart_on_the_live_store_changes_nothing(spark, tables):
    first = _monitor(spark, tables, f"{tables}/monitor").final_store()
    live = first.select(F.col("key").alias("redis_key"), "kind", "field", F.col("value").cast("string").alias("value"))
    again = _monitor(spark, tables, f"{tables}/monitor", store=live)
    assert rows_of_spark(again.final_store()) == rows_of_spark(first)


def test_a_new_monitor_continues_from_published_store_and_offsets(spark, tables):
    old = _monitor(spark, tables, f"{tables}/old")
    live = old.final_store().select(F.col("key").alias("redis_key"), "kind", "field", F.col("value").cast("string").alias("value"))
    new = _monitor(spark, tables, f"{tables}/new", ledger=old.as_ledger(old.committed_ledger()), store=live)
    assert new.deltas().count() == 0
    assert rows_of_spark(new.final_store()) == rows_of_spark(old.final_store())


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_handover_may_fall_anywhere(spark, tables, share):
    rows = monitor_handover(spark, tables, share=share)
    assert _total(rows) == 106
    assert [tuple(r) for r in rows.where("key like '%-kpi-monitor'").collect()] == [("hash", f"{TOPIC}-kpi-monitor", "0", 10)]


def test_monitor_keeps_rejects_and_ranges(spark, work):
    values = [GOLDEN[0], "not json", None, recharge(fee="abc"), GOLDEN[3]]
    messages_df(spark, values).write.parquet(f"{work}/notify_log.parquet")
    spark.createDataFrame([], STORE).write.parquet(f"{work}/kpi_store.parquet")
    sink = _monitor(spark, work, f"{work}/monitor")
    found = {r.offset: (r.reason, r.value) for r in sink.quarantine().collect()}
    assert found == {1: ("malformed_json", "not json"), 2: ("malformed_json", None), 3: ("bad_fee", values[3])}
    assert [tuple(r)[:5] for r in sink.ranges().select("topic", "partition", "from_offset", "until_offset", "messages").collect()] == [(TOPIC, 0, 0, 5, 5)]


@pytest.mark.parametrize(
    "value, good",
    [
        (GOLDEN[0], True),
        (f"  {GOLDEN[0]}\n", True),
        ('{serviceName:"reChargeNotifyReq"}', True),
        ("{}", True),
        (GOLDEN[0] + " trailing", False),
        (GOLDEN[0] * 2, False),
        (f"{GOLDEN[0]},{GOLDEN[0]}", False),
        (GOLDEN[0] + "]", False),
        ("{'serviceName':'reChargeNotifyReq'}", False),
        (GOLDEN[0] + ',{"_end":"1"}]', False),
        ("[]", False),
        ("1", False),
        ("null", False),
        ("", False),
        (None, False),
    ],
)
def test_only_one_json_object_is_a_log(spark, value, good):
    assert parsing.parse_logs(messages_df(spark, [value])).first().parse_ok is good


def test_trailing_line_ends_are_not_digits(spark):
    rejects = parsing.reject_messages(messages_df(spark, [recharge(fee="10.5\n"), recharge(notify="20181012141518333\n")]))
    assert sorted(r.reason for r in rejects.collect()) == ["bad_fee", "bad_notify_time"]
