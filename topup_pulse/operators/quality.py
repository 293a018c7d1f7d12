"""Data-quality and diagnostic reports over the feed and its order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.config import COORDINATES
from topup_pulse.functions.times import local_day

# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Coordinates delivered more than once, with their number of copies."""
    copies = messages.groupBy(*COORDINATES).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


def repeated_request_ids(facts: DataFrame) -> DataFrame:
    """Request ids carried by two or more order facts, with how many of those facts succeeded.

    ``facts`` must carry ``requestId`` and be one row per message.  Partial aggregation
    combines a hot id map-side, so a retried id does not gather raw rows in one task.
    """
    per_id = facts.groupBy(F.col("requestId").alias("request_id")).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("success").cast("bigint").alias("successes")
    )
    return per_id.where(F.col("facts") >= 2)


def unknown_province_orders(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders per day and code whose code is missing or not in the dimension (exact text match)."""
    by_code = facts.groupBy("day", "province_code").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("success").cast("bigint").alias("success")
    )
    known = provinces.select("province_code").distinct()
    return by_code.join(known, "province_code", "left_anti").select("day", "province_code", "total", "success")


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected messages per local arrival day and reason; ``rejects`` carries ``log_time``."""
    return rejects.groupBy(local_day(F.col("log_time")).alias("arrival_day"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def late_events(facts: DataFrame) -> DataFrame:
    """Per request day: orders, and orders and successes that arrived on a later local day.

    No watermark: a fact of any age still counts in its request day.
    """
    late = local_day(F.col("log_time")) > F.col("day")
    return facts.groupBy("day").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum(F.when(late, F.col("total")).otherwise(0)).cast("bigint").alias("late_total"),
        F.sum(F.when(late, F.col("success")).otherwise(0)).cast("bigint").alias("late_success"),
    )


def latency_percentiles(facts: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per day: number of successes and approximate 50th, 95th and 99th percentile latency.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so a day of any
    size is summarised without collecting its latencies; each result is a latency
    that occurs in the data.
    """
    successes = facts.where(F.col("success") == F.lit(1))
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = successes.groupBy("day").agg(F.count(F.lit(1)).alias("successes"), quantiles.alias("q"))
    return agg.select(
        "day",
        "successes",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p95_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def distinct_requests_approx(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: exact fact count and a HyperLogLog estimate of distinct request ids, capped at the count."""
    agg = facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("facts"), F.approx_count_distinct("requestId", rsd).alias("estimate")
    )
    return agg.select("day", "facts", F.least(F.col("estimate"), F.col("facts")).cast("bigint").alias("distinct_requests"))
