"""The message topic, read as a table or as a stream.

A message is one ``(topic, partition, offset)``; the payload is the JSON log text in
``value``.  The same coordinates delivered twice are copies of one message.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_pulse.sources.tables import MESSAGE_SCHEMA, read_table


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deliveries of the topic as landed in ``notify_log``, copies included."""
    return read_table(spark, tables_dir, "notify_log")


def read_message_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream of landed message files under ``path``, oldest file first.

    This is the file-based stand-in for the broker: the same columns as
    :func:`kafka_message_stream`, replayable, so a restarted query re-reads exactly
    the files of an uncommitted batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table_message_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``notify_log`` of a tables folder, a file or a folder of part files, as a stream from its earliest message.

    The file source only takes a single file by a pattern, so the path is written as one.
    """
    return read_message_stream(spark, f"{tables_dir}/notify_log.parque[t]", max_files_per_trigger=max_files_per_trigger)


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of the Kafka source: subscribe to one topic as text, start at ``starting_offsets``.

    Offsets are tracked by the query checkpoint, never committed by the consumer
    (Structured Streaming refuses ``enable.auto.commit`` and ``auto.offset.reset``).
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_message_stream(spark: SparkSession, **options: str) -> DataFrame:
    """The topic from a Kafka broker, with the same columns as the landed table."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("log_time"),
    )


def kafka_starting_offsets(topic: str, partitions: Iterable[int], stored: dict[int, int]) -> str:
    """``startingOffsets`` JSON that resumes each partition at its stored next offset, else at the earliest (-2).

    Kafka needs every partition listed; ``stored`` maps partition to next offset.
    """
    return json.dumps({topic: {str(p): int(stored.get(p, -2)) for p in sorted(partitions)}})


def rate_cap(max_rate_per_partition: int, interval_seconds: int, partitions: int) -> int:
    """``maxOffsetsPerTrigger`` equal to a per-partition rate over one batch interval.

    Structured Streaming caps a batch as a total over all partitions, so the
    per-partition rate is multiplied by the partition count.
    """
    return max_rate_per_partition * interval_seconds * partitions
