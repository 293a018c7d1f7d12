"""KPI aggregations, rates, region labels and the regional leaderboard.

All four measures are sums, so every aggregation accepts either order facts or rows
already summed at a finer grain (for example per-batch sums of a stream).  Each is a
partial-plus-final hash aggregation: map-side combining happens before the shuffle,
so a hot day, hour or region never concentrates raw rows in one task.  Region names
are attached after aggregating to ``(day, province_code)``, so the lookup joins a
few thousand rows, not the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topup_pulse.config import GRAIN, TOP_N, UNKNOWN_PROVINCE
from topup_pulse.session import materialize

TOTAL_MONEY = T.DecimalType(38, 4)


def _sum_long(name: str) -> Column:
    return F.sum(name).cast("bigint").alias(name)


def _sum_money(name: str = "money") -> Column:
    return F.sum(name).cast(TOTAL_MONEY).alias(name)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when either is NULL or the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def kpi_grain(facts: DataFrame) -> DataFrame:
    """Sums at the finest grain ``(day, hour, minute, province_code)``; a NULL code is its own group."""
    return facts.groupBy(*GRAIN).agg(
        _sum_long("total"), _sum_long("success"), _sum_money(), _sum_long("latency_ms")
    )


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Orders, successes, money and latency per request day."""
    return facts.groupBy("day").agg(
        _sum_long("total"), _sum_long("success"), _sum_money(), _sum_long("latency_ms")
    )


def hourly_kpis(facts: DataFrame) -> DataFrame:
    """Orders and successes per request day and hour."""
    return facts.groupBy("day", "hour").agg(_sum_long("total"), _sum_long("success"))


def minute_kpis(facts: DataFrame) -> DataFrame:
    """Successes and money per request minute; minutes with only failures report zeros."""
    return facts.groupBy("day", "hour", "minute").agg(_sum_long("success"), _sum_money())


def hourly_latency(facts: DataFrame) -> DataFrame:
    """Per request day and hour: successes, their latency sum and average (NULL without a success)."""
    sums = facts.groupBy("day", "hour").agg(_sum_long("success"), _sum_long("latency_ms"))
    return sums.select("day", "hour", "success", "latency_ms", ratio("latency_ms", "success").alias("avg_latency_ms"))


def province_kpis(facts: DataFrame) -> DataFrame:
    """Orders and successes per request day and region code (codes compared as text)."""
    return facts.groupBy("day", "province_code").agg(_sum_long("total"), _sum_long("success"))


def with_province(sums: DataFrame, provinces: DataFrame) -> DataFrame:
    """Adds ``province``: the dimension's name for the exact code, or ``UNKNOWN``.

    Applied to aggregated rows, so the lookup joins at most one row per day, code and
    finer bucket.  The dimension is joined without a hint: Spark broadcasts it when
    its size statistics are under ``spark.sql.autoBroadcastJoinThreshold`` (or when
    adaptive execution measures it small) and uses a sort-merge join otherwise.
    """
    labelled = sums.join(provinces.select("province_code", "province"), "province_code", "left")
    return labelled.withColumn("province", F.coalesce(F.col("province"), F.lit(UNKNOWN_PROVINCE)))


def province_names(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and successes per day and region name; missing or unknown codes fold into ``UNKNOWN``."""
    return (
        with_province(province_kpis(facts), provinces)
        .groupBy("day", "province")
        .agg(_sum_long("total"), _sum_long("success"))
    )


def failure_breakdown(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Failed orders per day, hour, region name and result code, with their share of the region's orders.

    ``facts`` carry ``bussinessRst``, compared exactly; missing codes form one group.  The
    facts are summed per code first, so the window adds up a few sums for each region and hour.
    """
    sums = facts.groupBy("day", "hour", "province_code", F.col("bussinessRst").alias("result_code")).agg(
        _sum_long("total"), _sum_long("success")
    )
    named = (
        with_province(sums, provinces)
        .groupBy("day", "hour", "province", "result_code")
        .agg((F.sum("total") - F.sum("success")).cast("bigint").alias("failures"), _sum_long("total"))
    )
    region = Window.partitionBy("day", "hour", "province")
    counted = named.withColumn("orders", F.sum("total").over(region)).where(F.col("failures") > 0)
    return counted.select(
        "day", "hour", "province", "result_code", "failures", "orders", ratio("failures", "orders").alias("failure_rate")
    )


def daily_success_rate(daily: DataFrame) -> DataFrame:
    return daily.select("day", ratio("success", "total").alias("success_rate"))


def daily_avg_latency(daily: DataFrame) -> DataFrame:
    """Average latency of successes (only successes carry latency); NULL for a day without success."""
    return daily.select("day", ratio("latency_ms", "success").alias("avg_latency_ms"))


def hourly_success_rate(hourly: DataFrame) -> DataFrame:
    return hourly.select("day", "hour", "total", "success", ratio("success", "total").alias("success_rate"))


def province_success_rate(named: DataFrame) -> DataFrame:
    return named.select("day", "province", "total", "success", ratio("success", "total").alias("success_rate"))


def leaderboard_window() -> Window:
    """Per day: more successes first, equal successes by name in descending code-point order."""
    return Window.partitionBy("day").orderBy(F.col("success").desc(), F.col("province").desc())


def province_ranking(named: DataFrame) -> DataFrame:
    """Each day's known regions ranked 1, 2, 3... by successes, zero-success regions included.

    The window runs over per-day region totals (at most one row per region and day),
    so no task ever holds more than one day's regions.
    """
    known = named.where(F.col("province") != F.lit(UNKNOWN_PROVINCE))
    return known.select("day", "province", "success", F.row_number().over(leaderboard_window()).alias("rank"))


def province_top(named: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` regions of each day's leaderboard (fewer when the day has fewer)."""
    return province_ranking(named).where(F.col("rank") <= F.lit(n))


def daily_overview(daily: DataFrame) -> DataFrame:
    """Per day: orders, successful orders and amount, success rate and average duration of successes."""
    return daily.select(
        "day",
        "total",
        F.col("success").alias("success_orders"),
        F.col("money").alias("success_money"),
        ratio("success", "total").alias("success_rate"),
        ratio("latency_ms", "success").alias("avg_latency_ms"),
    )


def hourly_overview(hourly: DataFrame) -> DataFrame:
    return hourly.select(
        "day",
        "hour",
        "total",
        F.col("success").alias("success_orders"),
        ratio("success", "total").alias("success_rate"),
    )


def province_overview(named: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per day and region: orders, successes, success rate, leaderboard rank (NULL for UNKNOWN), top-n flag.

    UNKNOWN gets its own window partition, so the known regions are ranked in the same
    pass without joining the totals back to their ranks.
    """
    known = F.col("province") != F.lit(UNKNOWN_PROVINCE)
    board = Window.partitionBy("day", known).orderBy(F.col("success").desc(), F.col("province").desc())
    ranked = named.withColumn("rank", F.when(known, F.row_number().over(board)))
    return ranked.select(
        "day",
        "province",
        "total",
        F.col("success").alias("success_orders"),
        ratio("success", "total").alias("success_rate"),
        F.col("rank").cast("int").alias("rank"),
        F.coalesce(F.col("rank") <= F.lit(n), F.lit(False)).alias("in_top10"),
    )


def kpi_consistency(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per day: daily totals next to the sums of the hourly, minute and regional KPIs, and whether they agree.

    The grain sums are materialized once and read by all four branches; the per-day
    joins are over one row per day.
    """
    grain = materialize(kpi_grain(facts))
    daily = daily_kpis(grain).select("day", "total", "success", "money")
    hours = hourly_kpis(grain).groupBy("day").agg(F.sum("total").cast("bigint").alias("hour_total"))
    minutes = minute_kpis(grain).groupBy("day").agg(
        F.sum("success").cast("bigint").alias("minute_success"),
        F.sum("money").cast(TOTAL_MONEY).alias("minute_money"),
    )
    regions = province_names(grain, provinces).groupBy("day").agg(
        F.sum("total").cast("bigint").alias("province_total")
    )
    joined = daily.join(hours, "day", "left").join(regions, "day", "left").join(minutes, "day", "left")
    consistent = (
        (F.col("total") == F.col("hour_total"))
        & (F.col("total") == F.col("province_total"))
        & (F.col("success") == F.col("minute_success"))
        & (F.col("money") == F.col("minute_money"))
    )
    return joined.select(
        "day",
        "total",
        "hour_total",
        "province_total",
        "success",
        "minute_success",
        "money",
        "minute_money",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )
