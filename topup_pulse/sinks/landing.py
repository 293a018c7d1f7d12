"""Landing of raw messages into a table partitioned by arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.config import COORDINATES
from topup_pulse.operators.ingest import with_arrival_day
from topup_pulse.sources.tables import MESSAGE_SCHEMA, check_schema

# Hash buckets per arrival day: a day is written by up to this many tasks.
DAY_BUCKETS = 256


def land_messages(messages: DataFrame, path: str, day_buckets: int = DAY_BUCKETS) -> None:
    """Write one copy per message, partitioned by ``arrival_day``; re-landed days are overwritten.

    The input schema is checked first.  One shuffle both removes copies and clusters
    the rows for the write: rows are hash-partitioned by arrival day and a bucket of
    their coordinates (copies share both, so they meet in one task), which spreads a
    busy day over many tasks and gives each task files for only a few days.  Dynamic
    partition overwrite replaces only the days in the input.
    """
    checked = check_schema(messages, MESSAGE_SCHEMA, "messages to land")
    bucket = F.pmod(F.xxhash64(*COORDINATES), F.lit(day_buckets))
    rows = with_arrival_day(checked).withColumn("_bucket", bucket)
    (
        rows.repartition("arrival_day", "_bucket")
        .distinct()
        .drop("_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_day")
        .parquet(path)
    )
