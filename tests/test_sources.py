import json

from topup_pulse.config import BATCH_INTERVAL_SECONDS, INGEST_MAX_RATE_PER_PARTITION
from topup_pulse.sources.dimensions import group_offsets
from topup_pulse.sources.messages import kafka_source_options, kafka_starting_offsets, rate_cap


def test_kafka_options_subscribe_from_earliest_without_auto_commit():
    options = kafka_source_options("broker:9092", "recharge-notify")
    assert options["subscribe"] == "recharge-notify"
    assert options["startingOffsets"] == "earliest"
    assert not any("auto" in key for key in options)


def test_starting_offsets_list_every_partition():
    text = kafka_starting_offsets("recharge-notify", range(4), {1: 200, 3: 7})
    assert json.loads(text) == {"recharge-notify": {"0": -2, "1": 200, "2": -2, "3": 7}}


def test_rate_cap_is_per_partition_rate_times_interval_and_partitions():
    cap = rate_cap(INGEST_MAX_RATE_PER_PARTITION, BATCH_INTERVAL_SECONDS, 8)
    assert cap == 16_000
    assert kafka_source_options("b:1", "t", max_offsets_per_trigger=cap)["maxOffsetsPerTrigger"] == "16000"


def test_group_offsets_exact_group_only(spark):
    rows = [("t", 0, 10, "wc-ingest"), ("t", 1, 20, "WC-ingest"), ("t", 0, 5, "other")]
    table = spark.createDataFrame(rows, "topic string, part int, offset bigint, groupId string")
    assert [tuple(r) for r in group_offsets(table, "wc-ingest").collect()] == [("t", 0, 10)]
    assert group_offsets(table, "missing").count() == 0
