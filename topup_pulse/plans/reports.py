"""Batch reports over the tables in ``tables_dir``.

Every report reads ``notify_log`` (and the small tables it needs) and builds one
declarative plan: parse once, classify, project the narrow fact columns, drop copies
of a message, then aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_pulse.config import COORDINATES, DEFAULT_PREFIX, INGEST_GROUP, MONITOR_GROUP, TOP_N
from topup_pulse.functions.times import local_day
from topup_pulse.operators import ingest, kpis, offsets, parsing, quality, requests, serving
from topup_pulse.sources.dimensions import (
    group_offsets as select_group_offsets,
    read_kpi_store,
    read_offset_ledger,
    read_province_dim,
    read_sql_offsets,
)
from topup_pulse.sources.messages import read_messages


def _one_per_message(df: DataFrame) -> DataFrame:
    """Copies of a message are equal in every column, so ``distinct()`` keeps one row per coordinates."""
    return df.distinct()


def _facts(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return parsing.order_facts(read_messages(spark, tables_dir), extra)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.parse_messages(read_messages(spark, tables_dir))


# Sources -------------------------------------------------------------------------------------


def province_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region code-to-name dimension as stored."""
    return read_province_dim(spark, tables_dir)


def group_offsets(spark: SparkSession, tables_dir: str, group: str = INGEST_GROUP) -> DataFrame:
    """One ingest group's stored next offsets from the relational offset table."""
    return select_group_offsets(read_sql_offsets(spark, tables_dir), group)


def resume_from_offsets(spark: SparkSession, tables_dir: str, group: str = MONITOR_GROUP) -> DataFrame:
    """Messages the monitor group has not processed yet."""
    return offsets.resume_from_offsets(
        read_messages(spark, tables_dir), read_offset_ledger(spark, tables_dir), group
    )


# Parsing and facts ---------------------------------------------------------------------------


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's six log fields as text and whether its value is a JSON object."""
    return _one_per_message(_parsed(spark, tables_dir))


def filter_recharges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recharge notifications only, with their five other fields as text."""
    recharges = parsing.filter_recharges(_parsed(spark, tables_dir))
    return _one_per_message(
        recharges.select(*COORDINATES, "bussinessRst", "requestId", "provinceCode", "chargefee", "receiveNotifyTime")
    )


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of each recharge, the fee as an exact decimal."""
    return _one_per_message(parsing.extract_fields(_parsed(spark, tables_dir)))


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, hour and minute slices of each recharge's request id."""
    return _one_per_message(parsing.time_buckets(_parsed(spark, tables_dir)))


def success_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success or failure of each recharge."""
    return _one_per_message(parsing.success_flags(_parsed(spark, tables_dir)))


def order_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed duration of each counted successful recharge in milliseconds."""
    return _one_per_message(parsing.order_latency(_parsed(spark, tables_dir)))


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One order fact per countable recharge notification."""
    return _facts(spark, tables_dir)


def order_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measure tuple of each order fact."""
    return parsing.order_measures(_facts(spark, tables_dir))


def reject_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be counted, with the first reason and the raw text."""
    return parsing.reject_messages(read_messages(spark, tables_dir))


def message_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages became facts, belonged to other services or were rejected per reason."""
    return parsing.message_accounting(read_messages(spark, tables_dir))


def ingest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as an ingest-table row (whole text, count 1)."""
    return ingest.ingest_rows(read_messages(spark, tables_dir))


# KPIs ----------------------------------------------------------------------------------------


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_kpis(_facts(spark, tables_dir))


def hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_kpis(_facts(spark, tables_dir))


def minute_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.minute_kpis(_facts(spark, tables_dir))


def hourly_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average duration of successful recharges per request day and hour."""
    return kpis.hourly_latency(_facts(spark, tables_dir))


def province_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.province_kpis(_facts(spark, tables_dir))


def province_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.province_names(_facts(spark, tables_dir), read_province_dim(spark, tables_dir))


def failure_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, where and why recharges fail: failed orders per hour, region and result code."""
    return kpis.failure_breakdown(_facts(spark, tables_dir, ("bussinessRst",)), read_province_dim(spark, tables_dir))


def daily_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_success_rate(daily_kpis(spark, tables_dir))


def daily_avg_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_avg_latency(daily_kpis(spark, tables_dir))


def hourly_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_success_rate(hourly_kpis(spark, tables_dir))


def province_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.province_success_rate(province_names(spark, tables_dir))


def province_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.province_ranking(province_names(spark, tables_dir))


def province_top10(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    return kpis.province_top(province_names(spark, tables_dir), n)


def daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_overview(daily_kpis(spark, tables_dir))


def hourly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_overview(hourly_kpis(spark, tables_dir))


def province_overview(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    return kpis.province_overview(province_names(spark, tables_dir), n)


def kpi_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_consistency(_facts(spark, tables_dir), read_province_dim(spark, tables_dir))


# Offsets -------------------------------------------------------------------------------------


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range and message count per topic partition, every message included."""
    return offsets.offset_ranges(read_messages(spark, tables_dir))


def commit_offsets(spark: SparkSession, tables_dir: str, group: str = MONITOR_GROUP) -> DataFrame:
    """The monitor ledger after ``group`` processed every message."""
    return offsets.commit_offsets(read_messages(spark, tables_dir), read_offset_ledger(spark, tables_dir), group)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's stored offset trails the end of each partition."""
    return offsets.consumer_lag(read_messages(spark, tables_dir), read_offset_ledger(spark, tables_dir))


def ingest_offset_commit(spark: SparkSession, tables_dir: str, group: str = INGEST_GROUP) -> DataFrame:
    """The relational offset table after the ingest group consumed every pending message."""
    return offsets.ingest_offset_commit(read_messages(spark, tables_dir), read_sql_offsets(spark, tables_dir), group)


def serve_offsets(spark: SparkSession, tables_dir: str, group: str = MONITOR_GROUP) -> DataFrame:
    """The group's committed offsets in the key-value layout the monitor reads at start."""
    return serving.serve_offsets(commit_offsets(spark, tables_dir, group), group)


# Key-value layouts and the store -------------------------------------------------------------


def serve_daily(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return serving.serve_daily(daily_kpis(spark, tables_dir), prefix)


def serve_hourly(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return serving.serve_hourly(hourly_kpis(spark, tables_dir), prefix)


def serve_minute(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return serving.serve_minute(minute_kpis(spark, tables_dir), prefix)


def serve_province(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return serving.serve_province(province_names(spark, tables_dir), prefix)


def kpi_store_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-value store read back as typed rows."""
    return serving.kpi_store_view(read_kpi_store(spark, tables_dir))


def store_daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily overview computed from the stored totals."""
    return serving.store_daily_overview(kpi_store_view(spark, tables_dir))


def store_hourly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly view computed from the hourly fields of the stored day hashes."""
    return serving.store_hourly_overview(kpi_store_view(spark, tables_dir))


def store_province_top10(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Each day's top regions from the stored leaderboard set."""
    return serving.store_province_top(kpi_store_view(spark, tables_dir), n)


# Diagnostics ---------------------------------------------------------------------------------


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(read_messages(spark, tables_dir).select(*COORDINATES))


def repeated_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_request_ids(_facts(spark, tables_dir, ("requestId",)))


def unknown_province_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_province_orders(_facts(spark, tables_dir), read_province_dim(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = parsing.classify(_parsed(spark, tables_dir))
    rejects = classified.where(F.col("outcome").isin(*parsing.REJECT_REASONS)).select(
        *COORDINATES, "log_time", F.col("outcome").alias("reason")
    )
    return quality.reject_summary(_one_per_message(rejects))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_events(_facts(spark, tables_dir, ("log_time",)))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.latency_percentiles(_facts(spark, tables_dir))


def distinct_requests_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_requests_approx(_facts(spark, tables_dir, ("requestId",)))


def regional_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir, ("requestId", "log_time"))
    return requests.regional_settlement(facts, read_province_dim(spark, tables_dir))


def region_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.region_outages(_facts(spark, tables_dir, ("requestId",)), read_province_dim(spark, tables_dir))


def kpi_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir, ("log_time",))
    return requests.kpi_revisions(facts.withColumn("arrival_day", local_day(F.col("log_time"))))
