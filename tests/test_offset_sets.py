"""Offsets as intervals, one copy per message without shuffling text, and sums clustered by day."""

import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from topup_pulse.operators import copies, intervals, offsets
from topup_pulse.operators.membership import split_by_keys
from topup_pulse.operators.parsing import one_outcome, outcomes
from topup_pulse.streaming import kpi_stream
from topup_pulse.streaming.batch_store import BatchStore, day_group
from topup_pulse.streaming.message_stream import MessageCopies
from compare import rows_of_spark
from messages import TOPIC, messages_df, recharge


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="offsets-test-")


@pytest.mark.parametrize("block", [7, 4096])
def test_intervals_equal_sets_of_offsets(spark, monkeypatch, block):
    monkeypatch.setattr(intervals, "BLOCK", block)
    draw = random.Random(block)
    held = {(p, o) for p in range(3) for o in range(-20, 90) if draw.random() < (0.3, 0.8, 1)[p]}
    rows = [(TOPIC, p, o, "x") for p, o in held for _ in range(draw.randint(1, 3))]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")
    found = intervals.offset_intervals(messages).collect()
    covered = [(r.partition, o) for r in found for o in range(r.from_offset, r.until_offset)]
    assert sorted(covered) == sorted(held)
    # As few as possible: each one ends at a gap.
    assert all((r.partition, r.until_offset) not in held for r in found)

    everything = spark.createDataFrame([(TOPIC, p, o) for p in range(4) for o in range(-25, 95)], "topic string, partition int, offset bigint")
    some = spark.createDataFrame([tuple(r) for r in found], intervals.INTERVAL)
    assert {(r.partition, r.offset) for r in intervals.inside(everything, some).collect()} == held
    assert {(r.partition, r.offset) for r in intervals.outside(everything, some).collect()} == {(p, o) for p in range(4) for o in range(-25, 95)} - held
    spans = spark.createDataFrame([(TOPIC, 2, 5, 30)], intervals.INTERVAL)
    assert [tuple(r) for r in intervals.clip_intervals(some, spans).collect()] == [(TOPIC, 2, 5, 30)]


def test_rows_without_the_keys_are_told_apart(spark):
    rows = spark.range(5000).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    keys = spark.range(0, 5000, 50).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    possible, others = split_by_keys(rows, keys, "id")
    assert possible.count() + others.count() == 5000
    found = {r.id for r in possible.collect()}
    assert found >= {None, *range(50, 5000, 50)} and len(found) < 120


def test_text_of_single_messages_is_never_shuffled(spark, odd):
    messages = spark.read.parquet(f"{odd}/notify_log.parquet")
    once = copies.one_copy(messages)
    assert rows_of_spark(once) == rows_of_spark(messages.distinct())
    # The exchange that holds text only gets what the filter lets through.
    repeated = messages.groupBy("topic", "partition", "offset").count().where("count > 1")
    possible, _ = split_by_keys(messages, repeated, "topic", "partition", "offset")
    assert possible.count() == messages.join(repeated, ["topic", "partition", "offset"], "left_semi").count() < messages.count() / 10


def test_batches_of_copies_take_no_offsets(spark, work):
    """Three batches leave one interval; the message stream and the KPI stream agree."""
    first, second = messages_df(spark, [recharge()] * 6), messages_df(spark, [recharge(), "not json", recharge(service="payNotifyReq")], start_offset=4)
    for sink in (kpi_stream.KpiDeltas(BatchStore(spark, f"{work}/kpi")), MessageCopies(BatchStore(spark, f"{work}/copies"))):
        sink.prepare()
        for batch_id, batch in enumerate((first, first, second, second.union(second), first.limit(0))):
            sink(batch, batch_id)
        ranges = sink.store.ranges().collect()
        # The third batch repeats offsets 4 and 5, which the first had taken.
        assert sorted((r.batch, r.from_offset, r.until_offset, r.messages) for r in ranges) == [(0, 0, 6, 6), (2, 6, 7, 1)]
        assert sink.store.ends == {(TOPIC, 0): 7}


def test_gaps_stay_open_for_late_offsets(spark, work):
    sink = MessageCopies(BatchStore(spark, f"{work}/store"), compact_every=2)
    sink.prepare()
    at = lambda *places: messages_df(spark, [f"m{i}" for i in range(12)]).where(F.col("offset").isin(*places))
    for batch_id, places in enumerate([(0, 1, 5, 9), (5, 6), (2, 9, 10), tuple(range(12))]):
        sink(at(*places), batch_id)
    assert sorted(r.offset for r in sink.messages().collect()) == list(range(12))
    assert sorted((r.batch, r.messages) for r in sink.store.ranges().collect()) == [(0, 4), (1, 1), (2, 2), (3, 5)]
    chunk = spark.read.parquet(f"{sink.store.path('taken')}_chunks/chunk=3")
    assert sorted((r.from_offset, r.until_offset) for r in chunk.collect()) == [(2, 5), (7, 9), (10, 12)]


def test_a_reader_of_one_day_skips_the_files_of_others(spark, work):
    days = ["20260501", "20260502", "20260503"]
    values = [recharge(request_id=f"{day}141516333{i:05d}", notify=f"{day}141517000") for day in days for i in range(3)]
    sink = kpi_stream.KpiDeltas(BatchStore(spark, f"{work}/store"), compact_every=2)
    sink.prepare()
    for batch_id in range(3):
        sink(messages_df(spark, values, start_offset=100 * batch_id), batch_id)
    groups = {r.day: r.g for r in spark.createDataFrame([(d,) for d in days], "day string").select("day", day_group().alias("g")).collect()}
    assert len(set(groups.values())) == 3
    one = sink.deltas_of([groups["20260502"]])
    assert [(r.day, r.total) for r in kpi_stream.running_totals(one).collect()] == [("20260502", 9)]
    plan = one._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*day_group", plan)


def test_offsets_set_to_a_time_may_move_back(spark):
    messages = messages_df(spark, ["a", None, "c", "d"]).unionByName(messages_df(spark, ["e"], partition=1, start_offset=7))
    ledger = spark.createDataFrame([("g", TOPIC, 0, 4), ("g", "other", 0, 3), ("h", TOPIC, 0, 1)], "group_id string, topic string, partition int, until_offset bigint")
    start = messages.where("offset = 2").first().log_time
    moved = offsets.offsets_from_time(messages, ledger, "g", start)
    assert sorted(map(tuple, moved.collect())) == [("g", "other", 0, 3), ("g", TOPIC, 0, 2), ("g", TOPIC, 1, 8), ("h", TOPIC, 0, 1)]
    assert rows_of_spark(offsets.offsets_from_time(messages, moved, "g", start)) == rows_of_spark(moved)


def test_reading_tasks_do_not_gather_outcomes_to_find_copies(spark):
    messages = messages_df(spark, [recharge(), recharge(), "no json"])
    once = one_outcome(outcomes(messages.unionByName(messages), reject_text=True))
    # The plan is printed from its last step to its first.
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1 and plan.rindex("Aggregate") < plan.index("hashpartitioning")
    assert sorted((r.offset, r.outcome) for r in once.collect()) == [(0, "fact"), (1, "fact"), (2, "malformed_json")]
