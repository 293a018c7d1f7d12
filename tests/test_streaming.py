"""Streams over split input: any split, any order, replays and crashes give the batch answer."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from topup_pulse.operators import kpis, parsing
from topup_pulse.sources.messages import read_message_stream
from topup_pulse.streaming import batch_store, kpi_stream
from topup_pulse.streaming.batch_store import BatchStore
from topup_pulse.streaming.message_stream import MessageCopies
from compare import  rows_of_spark
from messages import GOLDEN, TOPIC, messages_df


def _write_split(spark, df, folder, parts, reverse=False):
    """Write ``df`` as ``parts`` Parquet files, in offset order (or reversed), one file per future batch."""
    pdf = df.toPandas().sort_values(["partition", "offset"])
    chunks = [pdf.iloc[i::parts] for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("msg_key", pa.string()), ("value", pa.string()), ("log_time", pa.timestamp("us", tz="UTC"))])
    for i, chunk in enumerate(chunks):
        table = pa.Table.from_pandas(chunk, schema=schema, preserve_index=False)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def _stream_totals(spark, folder, work, compact_every=kpi_stream.COMPACT_EVERY):
    stream = read_message_stream(spark, folder, max_files_per_trigger=1)
    sink = kpi_stream.KpiDeltas(BatchStore(spark, f"{work}/store"), compact_every)
    kpi_stream.run_to_end(stream, sink, f"{work}/checkpoint")
    return sink


@pytest.mark.parametrize("reverse", [False, True])
def test_split_stream_equals_batch_with_copies(spark, sf0001, work, reverse):
    messages = spark.read.parquet(f"{sf0001}/notify_log.parquet")
    source = f"{work}/source"
    os.makedirs(source)
    _write_split(spark, messages, source, 4, reverse)
    sink = _stream_totals(spark, source, work)
    assert len(sink.store.committed) == 4
    expected = kpis.daily_kpis(parsing.order_facts(messages))
    assert rows_of_spark(kpi_stream.running_totals(sink.deltas())) == rows_of_spark(expected)
    grain = kpis.kpi_grain(parsing.order_facts(messages))
    assert rows_of_spark(kpi_stream.grain_totals(sink.deltas())) == rows_of_spark(grain)


def test_replayed_batch_counts_once(spark, work):
    sink = kpi_stream.KpiDeltas(BatchStore(spark, f"{work}/store"))
    sink.prepare()
    first = messages_df(spark, GOLDEN[:5])
    second = messages_df(spark, GOLDEN[5:], start_offset=5)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    # A copy of the first batch's messages arriving again in a later batch.
    sink(first, 2)
    day = {r.day: r for r in kpi_stream.running_totals(sink.deltas()).collect()}["20181012"]
    assert (day.total, day.success, day.money, day.latency_ms) == (6, 4, 2250.5, 5850)


def test_crash_before_commit_then_replay(spark, work):
    class Crashing(kpi_stream.KpiDeltas):
        def deliver(self, facts, day_groups, taken, batch_id):
            raise RuntimeError("made-up crash after the deltas were written")

    store = BatchStore(spark, f"{work}/store")
    crashing = Crashing(store)
    crashing.prepare()
    batch = messages_df(spark, GOLDEN)
    with pytest.raises(RuntimeError):
        crashing(batch, 0)
    assert store.committed == set()
    sink = kpi_stream.KpiDeltas(BatchStore(spark, f"{work}/store"))
    sink.prepare()
    sink(batch, 0)
    totals = sink.deltas().agg(F.sum("total"), F.sum("success")).first()
    assert tuple(totals) == (8, 5)


def test_restart_resumes_without_loss_or_repeat(spark, sf0001, work):
    messages = spark.read.parquet(f"{sf0001}/notify_log.parquet")
    source = f"{work}/source"
    os.makedirs(source)
    _write_split(spark, messages, source, 2)
    files = sorted(os.listdir(source))
    hidden = f"{work}/later"
    os.makedirs(hidden)
    os.rename(f"{source}/{files[1]}", f"{hidden}/{files[1]}")
    _stream_totals(spark, source, work)
    os.rename(f"{hidden}/{files[1]}", f"{source}/{files[1]}")
    sink = _stream_totals(spark, source, work)
    assert len(sink.store.committed) == 2
    expected = kpis.daily_kpis(parsing.order_facts(messages))
    assert rows_of_spark(kpi_stream.running_totals(sink.deltas())) == rows_of_spark(expected)


def test_compacted_store_gives_the_same_totals(spark, odd, work):
    messages = spark.read.parquet(f"{odd}/notify_log.parquet")
    source = f"{work}/source"
    os.makedirs(source)
    _write_split(spark, messages, source, 5)
    files = sorted(os.listdir(source))
    hidden = f"{work}/later"
    os.makedirs(hidden)
    os.rename(f"{source}/{files[4]}", f"{hidden}/{files[4]}")
    first = _stream_totals(spark, source, work, compact_every=2)
    assert first.store.chunks == [1, 3]
    os.rename(f"{hidden}/{files[4]}", f"{source}/{files[4]}")
    sink = _stream_totals(spark, source, work, compact_every=2)
    assert sink.store.chunks == [1, 3] and sink.store.uncompacted() == [4]
    expected = kpis.kpi_grain(parsing.order_facts(messages))
    assert rows_of_spark(kpi_stream.grain_totals(sink.deltas())) == rows_of_spark(expected)
    # Copies of already compacted messages delivered again are still recognised.
    sink(messages.limit(200), 5)
    assert rows_of_spark(kpi_stream.grain_totals(sink.deltas())) == rows_of_spark(expected)


def test_message_stream_keeps_one_copy_across_compacted_batches(spark, odd, work):
    messages = spark.read.parquet(f"{odd}/notify_log.parquet")
    source = f"{work}/source"
    os.makedirs(source)
    _write_split(spark, messages, source, 5)
    sink = MessageCopies(BatchStore(spark, f"{work}/store"), compact_every=2)
    kpi_stream.run_to_end(read_message_stream(spark, source, max_files_per_trigger=1), sink, f"{work}/checkpoint")
    assert sink.store.chunks == [1, 3]
    assert rows_of_spark(sink.messages()) == rows_of_spark(messages.distinct())


def test_chunks_merge_in_levels_and_survive_a_restart(spark, work, monkeypatch):
    monkeypatch.setattr(batch_store, "CHUNKS_PER_LEVEL", 2)
    sink = kpi_stream.KpiDeltas(BatchStore(spark, f"{work}/store"), compact_every=1)
    sink.prepare()
    held = []
    for batch_id, value in enumerate(GOLDEN[:5]):
        sink(messages_df(spark, [value], start_offset=batch_id), batch_id)
        held.append(sink.store.chunks)
    # As in binary counting, 1, 2, 3, 4 and 5 batches need 1, 1, 2, 1 and 2 chunks.
    assert held == [[0], [1], [1, 2], [3], [3, 4]]
    again = kpi_stream.KpiDeltas(BatchStore(spark, f"{work}/store"))
    again.prepare()
    assert again.store.levels == {3: 2, 4: 0} and again.store.uncompacted() == []
    # A replayed batch, and copies of merged messages in a new one, count nothing.
    again(messages_df(spark, GOLDEN[:1]), 4)
    again(messages_df(spark, GOLDEN[:5]), 5)
    want = kpis.kpi_grain(parsing.order_facts(messages_df(spark, GOLDEN[:5])))
    assert rows_of_spark(kpi_stream.grain_totals(again.deltas())) == rows_of_spark(want)
    # The batch of copies took no offsets, and what was taken is one interval.
    assert sorted((r.batch_id, r.from_offset, r.messages) for r in again.ranges().collect()) == [(i, i, 1) for i in range(5)]
    taken = again.store.taken([Row(topic=TOPIC, partition=0, from_offset=-9, until_offset=99)])
    assert [tuple(r) for r in taken.collect()] == [(TOPIC, 0, 0, 5)]
