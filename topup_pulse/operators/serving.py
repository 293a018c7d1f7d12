"""Key-value layout of the KPIs and reports read back from the store.

The store holds, per day ``d`` and prefix ``p``:

* ``p:d``           hash: ``total``, ``success``, ``money``, ``times``, ``total-HH``, ``success-HH``
* ``p:d:m``         hash: ``s-HHmm`` (successes), ``m-HHmm`` (money)
* ``p:d:total``     hash: region name -> orders
* ``p:d:success``   hash: region name -> successes
* ``p:d:success:z`` sorted set: region name scored by successes (UNKNOWN left out)

Layouts carry absolute values, so writing them again changes nothing.  Every layout
is one ``inline`` over an array of structs: a narrow projection, no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topup_pulse.config import DEFAULT_PREFIX, UNKNOWN_PROVINCE
from topup_pulse.functions.numbers import decimal_from_text
from topup_pulse.operators import kpis

STORE_VALUE = T.DecimalType(38, 4)
STORE_COLUMNS = ("kind", "key", "field", "value")


def _entry(kind: str, key: Column, field: Column, value: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        key.alias("key"),
        field.alias("field"),
        value.cast(STORE_VALUE).alias("value"),
    )


def _day_key(prefix: str, *suffix: str) -> Column:
    return F.concat_ws(":", F.lit(prefix), F.col("day"), *[F.lit(s) for s in suffix])


def serve_daily(daily: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Four fields of each day's hash: ``total``, ``success``, ``money``, ``times`` (the latency sum)."""
    key = _day_key(prefix)
    entries = [
        _entry("hash", key, F.lit(field), F.col(column))
        for field, column in (("total", "total"), ("success", "success"), ("money", "money"), ("times", "latency_ms"))
    ]
    return daily.select(F.inline(F.array(*entries)))


def serve_hourly(hourly: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``total-HH`` and ``success-HH`` in each day's hash."""
    key = _day_key(prefix)
    return hourly.select(
        F.inline(
            F.array(
                _entry("hash", key, F.concat(F.lit("total-"), F.col("hour")), F.col("total")),
                _entry("hash", key, F.concat(F.lit("success-"), F.col("hour")), F.col("success")),
            )
        )
    )


def serve_minute(minute: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``s-HHmm`` (successes) and ``m-HHmm`` (money) in each day's minute hash."""
    key = _day_key(prefix, "m")
    return minute.select(
        F.inline(
            F.array(
                _entry("hash", key, F.concat(F.lit("s-"), F.col("hour"), F.col("minute")), F.col("success")),
                _entry("hash", key, F.concat(F.lit("m-"), F.col("hour"), F.col("minute")), F.col("money")),
            )
        )
    )


def serve_province(named: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Orders and successes by region name as two hashes, plus the leaderboard sorted set without UNKNOWN."""
    known = F.col("province") != F.lit(UNKNOWN_PROVINCE)
    rows = named.select(
        F.inline(
            F.array(
                _entry("hash", _day_key(prefix, "total"), F.col("province"), F.col("total")),
                _entry("hash", _day_key(prefix, "success"), F.col("province"), F.col("success")),
                F.when(known, _entry("zset", _day_key(prefix, "success", "z"), F.col("province"), F.col("success"))),
            )
        )
    )
    return rows.where(F.col("kind").isNotNull())


# grouping_id() of each level over (day, hour, minute, province): a set bit marks a
# column that is summed over rather than grouped by.
_DAY, _HOUR, _MINUTE, _REGION = 0b0111, 0b0011, 0b0001, 0b0110


def serve_kpis(facts: DataFrame, provinces: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every store row of the facts: daily, hourly, minute and regional layouts together.

    The facts are summed to the finest grain and labelled with region names; one
    grouping-sets aggregation then yields the day, hour, minute and region levels
    in a single shuffle, and one projection lays each level out as store rows.
    """
    labelled = kpis.with_province(kpis.kpi_grain(facts), provinces)
    levels = labelled.groupingSets(
        [["day"], ["day", "hour"], ["day", "hour", "minute"], ["day", "province"]],
        "day",
        "hour",
        "minute",
        "province",
    ).agg(
        F.sum("total").alias("total"),
        F.sum("success").alias("success"),
        F.sum("money").alias("money"),
        F.sum("latency_ms").alias("latency_ms"),
        F.grouping_id().alias("level"),
    )
    level = F.col("level")
    day_key, minute_key = _day_key(prefix), _day_key(prefix, "m")
    hhmm = F.concat(F.col("hour"), F.col("minute"))
    known = F.col("province") != F.lit(UNKNOWN_PROVINCE)

    def at(when: Column, kind: str, key: Column, field: Column, value: str) -> Column:
        return F.when(when, _entry(kind, key, field, F.col(value)))

    entries = [
        at(level == _DAY, "hash", day_key, F.lit("total"), "total"),
        at(level == _DAY, "hash", day_key, F.lit("success"), "success"),
        at(level == _DAY, "hash", day_key, F.lit("money"), "money"),
        at(level == _DAY, "hash", day_key, F.lit("times"), "latency_ms"),
        at(level == _HOUR, "hash", day_key, F.concat(F.lit("total-"), F.col("hour")), "total"),
        at(level == _HOUR, "hash", day_key, F.concat(F.lit("success-"), F.col("hour")), "success"),
        at(level == _MINUTE, "hash", minute_key, F.concat(F.lit("s-"), hhmm), "success"),
        at(level == _MINUTE, "hash", minute_key, F.concat(F.lit("m-"), hhmm), "money"),
        at(level == _REGION, "hash", _day_key(prefix, "total"), F.col("province"), "total"),
        at(level == _REGION, "hash", _day_key(prefix, "success"), F.col("province"), "success"),
        at((level == _REGION) & known, "zset", _day_key(prefix, "success", "z"), F.col("province"), "success"),
    ]
    return levels.select(F.inline(F.array(*entries))).where(F.col("kind").isNotNull())


def key_day(prefix: str = DEFAULT_PREFIX) -> Column:
    """The day of a store key ``<prefix>:<day>[:...]``: its first 8 characters, which may be any text."""
    return F.substring(F.col("key"), len(prefix) + 2, 8)


def kpi_store_view(store: DataFrame) -> DataFrame:
    """Store rows typed: ``day`` from the key, ``value`` read as an exact decimal (NULL if not a number)."""
    return store.select(
        F.substring(F.col("redis_key"), 5, 8).alias("day"),
        "kind",
        F.col("redis_key").alias("key"),
        "field",
        decimal_from_text(F.col("value"), 38, 4).alias("value"),
    )


def merge_store(stored: DataFrame, contribution: DataFrame) -> DataFrame:
    """Stored values plus a contribution in the same layout; untouched rows keep their value.

    ``stored`` and ``contribution`` have ``(kind, key, field, value)``.  A row only in
    the contribution starts from 0.
    """
    keys = ["kind", "key", "field"]
    old = stored.select(*keys, F.col("value").alias("stored_value"))
    new = contribution.groupBy(*keys).agg(F.sum("value").alias("added"))
    merged = old.join(new, keys, "full_outer")
    value = F.when(F.col("added").isNull(), F.col("stored_value")).otherwise(
        F.coalesce(F.col("stored_value"), F.lit(0)) + F.col("added")
    )
    return merged.select(*keys, value.cast(STORE_VALUE).alias("value"))


def rows_of_days(store_rows: DataFrame, days: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Store rows whose key is ``<prefix>:<day>`` or starts with ``<prefix>:<day>:`` for a day in ``days``."""
    prefixed = F.col("key").startswith(F.lit(prefix + ":"))
    tagged = store_rows.where(prefixed).withColumn("_day", key_day(prefix))
    wanted = days.select(F.col("day").alias("_day")).distinct()
    return tagged.join(wanted, "_day", "left_semi").drop("_day")


def without_days(store_rows: DataFrame, days: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The store rows that :func:`rows_of_days` leaves out."""
    day = F.when(F.col("key").startswith(F.lit(prefix + ":")), key_day(prefix))
    unwanted = days.select(F.col("day").alias("_day")).distinct()
    return store_rows.withColumn("_day", day).join(unwanted, "_day", "left_anti").drop("_day")


def store_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(change, kind, key, field, old_value, new_value)`` of every field that differs between two stores."""
    keys = ["kind", "key", "field"]
    before = old.select(*keys, F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    after = new.select(*keys, F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed"))
    )
    both = before.join(after, keys, "full_outer").withColumn("change", change)
    return both.where(F.col("change").isNotNull()).select("change", *keys, "old_value", "new_value")


def published_offsets(ledger: DataFrame, group: str) -> DataFrame:
    """A group's committed offsets as rows of the key-value store, beside the KPIs."""
    rows = serve_offsets(ledger, group)
    return rows.select(F.lit("hash").alias("kind"), "key", "field", F.col("value").cast(STORE_VALUE).alias("value"))


def ledger_of_published(store_rows: DataFrame, group: str) -> DataFrame:
    """The offset ledger that :func:`published_offsets` laid out, found again among all store rows."""
    suffix = f"-{group}"
    rows = store_rows.where((F.col("kind") == F.lit("hash")) & F.col("key").endswith(suffix))
    return rows.select(
        F.lit(group).alias("group_id"),
        F.expr(f"left(key, length(key) - {len(suffix)})").alias("topic"),
        F.col("field").cast("int").alias("partition"),
        F.col("value").cast("bigint").alias("until_offset"),
    )


def store_daily_overview(view: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The daily overview as store readers compute it from the ``<prefix>:<day>`` hashes."""
    daily_hash = view.where((F.col("kind") == F.lit("hash")) & (F.col("key") == F.concat(F.lit(prefix + ":"), F.col("day"))))

    def field(name: str) -> Column:
        return F.max(F.when(F.col("field") == F.lit(name), F.col("value"))).alias(name)

    totals = daily_hash.groupBy("day").agg(field("total"), field("success"), field("money"), field("times"))
    return totals.select(
        "day",
        "total",
        "success",
        "money",
        F.col("times").alias("latency_ms"),
        kpis.ratio("success", "total").alias("success_rate"),
        kpis.ratio("times", "success").alias("avg_latency_ms"),
    )


def store_hourly_overview(view: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Hourly orders, successes and success rate from the ``total-HH`` and ``success-HH`` fields of the day hashes."""
    hourly = view.where(
        (F.col("kind") == F.lit("hash"))
        & (F.col("key") == F.concat(F.lit(prefix + ":"), F.col("day")))
        & F.col("field").rlike("^(total|success)-")
    )
    parts = hourly.select(
        "day",
        F.substring_index(F.col("field"), "-", 1).alias("measure"),
        F.expr("substr(field, instr(field, '-') + 1)").alias("hour"),
        "value",
    )
    totals = parts.groupBy("day", "hour").agg(
        F.max(F.when(F.col("measure") == F.lit("total"), F.col("value"))).alias("total"),
        F.max(F.when(F.col("measure") == F.lit("success"), F.col("value"))).alias("success"),
    )
    return totals.select("day", "hour", "total", "success", kpis.ratio("success", "total").alias("success_rate"))


def store_province_top(view: DataFrame, n: int = 10, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Top ``n`` members of each day's stored leaderboard: score descending, ties by name descending."""
    board = view.where(
        (F.col("kind") == F.lit("zset"))
        & (F.col("key") == F.concat(F.lit(prefix + ":"), F.col("day"), F.lit(":success:z")))
    )
    order = Window.partitionBy("day").orderBy(F.col("value").desc(), F.col("field").desc())
    ranked = board.select("day", F.col("field").alias("province"), F.col("value").alias("score"),
                          F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= F.lit(n))


def serve_offsets(ledger: DataFrame, group: str) -> DataFrame:
    """A group's committed offsets as the monitor stores them: key ``<topic>-<group>``, field partition, value offset."""
    rows = ledger.where(F.col("group_id") == F.lit(group))
    return rows.select(
        F.concat(F.col("topic"), F.lit("-"), F.col("group_id")).alias("key"),
        F.col("partition").cast("string").alias("field"),
        F.col("until_offset").cast("string").alias("value"),
    )
