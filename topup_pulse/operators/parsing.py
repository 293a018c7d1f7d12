"""From raw messages to order facts, rejects and the accounting of every message.

One parse per message: the JSON text is parsed once (a ``Generate`` over
``from_json``), and the typed values every rule needs (success, fee, request and
notification times) are computed once more in a second ``Generate``.  Generator
outputs are attributes, so the optimizer cannot push a filter on the outcome below
them and re-inline the parsing into every condition.  Every consumer (facts,
rejects, accounting) is a filter over one classified DataFrame.

Copies of a message (same coordinates) are identical in every column, so they are
removed with ``distinct()`` after the wide ``value`` column has been projected
away: a hash aggregation over the narrow fact row, with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topup_pulse.config import COORDINATES, LOG_FIELDS, RECHARGE_SERVICE, REJECT_REASONS, SUCCESS_CODE
from topup_pulse.functions.json_fields import is_log_object, parse_log_json
from topup_pulse.functions.numbers import decimal_from_text
from topup_pulse.functions.times import wallclock_millis

MONEY = T.DecimalType(18, 4)

_MESSAGE_META = ("topic", "partition", "offset", "log_time")


def parse_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Coordinates, ``log_time``, ``parse_ok`` and the six log fields as text, one row per delivery.

    ``parse_ok`` is true when ``value`` is a JSON object (unquoted field names allowed);
    otherwise all six fields are NULL.  Messages are parsed where they are read; their
    text is never shuffled.
    """
    keep = [c for c in _MESSAGE_META if c in messages.columns] + (["value"] if keep_value else [])
    parsed = messages.select(*keep, F.inline(F.array(F.struct(parse_log_json(F.col("value")).alias("log")))))
    ok = is_log_object(F.col("log"))
    fields = [F.when(ok, F.col("log")[0][name]).alias(name) for name in LOG_FIELDS]
    return parsed.select(*keep, ok.alias("parse_ok"), *fields)


def parse_logs(messages: DataFrame) -> DataFrame:
    """One row per message (distinct coordinates) with ``parse_ok`` and the six text fields."""
    return parse_messages(messages).distinct()


def _is_recharge() -> Column:
    return F.col("parse_ok") & (F.col("serviceName") == F.lit(RECHARGE_SERVICE))


def filter_recharges(parsed: DataFrame) -> DataFrame:
    """Recharge notifications only: ``serviceName`` exactly ``reChargeNotifyReq`` (case-sensitive, untrimmed)."""
    return parsed.where(_is_recharge())


def success_flag() -> Column:
    """True iff ``bussinessRst`` is exactly ``0000``; a missing code is a failure, never NULL."""
    return F.coalesce(F.col("bussinessRst") == F.lit(SUCCESS_CODE), F.lit(False))


def fee() -> Column:
    """``chargefee`` as an exact decimal(18,4), NULL when missing, empty or not a number."""
    return decimal_from_text(F.col("chargefee"), 18, 4)


def request_millis() -> Column:
    """Request time (first 17 characters of ``requestId``) on the wall-clock axis, NULL when not a valid time."""
    return wallclock_millis("substring(requestId, 1, 17)")


def notify_millis() -> Column:
    """``receiveNotifyTime`` on the wall-clock axis, NULL unless exactly 17 digits forming a valid time."""
    return wallclock_millis("receiveNotifyTime")


def with_typed_values(parsed: DataFrame) -> DataFrame:
    """Adds ``ok`` (success), ``fee``, ``request_ms`` and ``notify_ms``, computed once per message."""
    typed = F.struct(
        success_flag().alias("ok"),
        fee().alias("fee"),
        request_millis().alias("request_ms"),
        notify_millis().alias("notify_ms"),
    )
    return parsed.select("*", F.inline(F.array(typed)))


def reject_reason() -> Column:
    """First reason a message cannot be counted, or NULL for facts and other services.

    Failures are never rejected for fee or times, because those fields are not read for them.
    """
    service = F.col("serviceName")
    request_id = F.col("requestId")
    ok = F.col("ok")
    return (
        F.when(~F.col("parse_ok"), F.lit("malformed_json"))
        .when(service.isNull(), F.lit("missing_service"))
        .when(service != F.lit(RECHARGE_SERVICE), F.lit(None).cast("string"))
        .when(request_id.isNull() | (F.length(request_id) < 12), F.lit("bad_request_id"))
        .when(ok & F.col("request_ms").isNull(), F.lit("bad_request_time"))
        .when(ok & F.col("fee").isNull(), F.lit("bad_fee"))
        .when(ok & F.col("notify_ms").isNull(), F.lit("bad_notify_time"))
    )


def classify(parsed: DataFrame) -> DataFrame:
    """Adds the typed values and ``outcome``: ``fact``, ``other_service`` or the first reject reason."""
    outcome = F.coalesce(
        reject_reason(), F.when(_is_recharge(), F.lit("fact")).otherwise(F.lit("other_service"))
    )
    return with_typed_values(parsed).withColumn("outcome", outcome)


def fact_columns() -> list[Column]:
    """Time buckets, region code and the four additive measures of a counted recharge."""
    request_id = F.col("requestId")
    ok = F.col("ok")
    return [
        F.substring(request_id, 1, 8).alias("day"),
        F.substring(request_id, 9, 2).alias("hour"),
        F.substring(request_id, 11, 2).alias("minute"),
        F.col("provinceCode").alias("province_code"),
        F.lit(1).cast("bigint").alias("total"),
        ok.cast("bigint").alias("success"),
        F.when(ok, F.col("fee")).otherwise(F.lit(0)).cast(MONEY).alias("money"),
        F.when(ok, F.col("notify_ms") - F.col("request_ms")).otherwise(F.lit(0)).cast("bigint").alias("latency_ms"),
    ]


def outcomes(messages: DataFrame, reject_text: bool = False) -> DataFrame:
    """Every delivery's coordinates and outcome, with the fact columns filled for facts only.

    A narrow row per delivery: one pass yields the facts, the consumed offsets and,
    with ``reject_text``, the quarantine (text and broker time are kept for rejects only).
    """
    classified = classify(parse_messages(messages, keep_value=reject_text))
    is_fact = F.col("outcome") == F.lit("fact")
    facts = [F.when(is_fact, c) for c in fact_columns()]
    names = ["day", "hour", "minute", "province_code", "total", "success", "money", "latency_ms"]
    rejected = F.col("outcome").isin(*REJECT_REASONS)
    text = [F.when(rejected, F.col(c)).alias(c) for c in ("value", "log_time")] if reject_text else []
    return classified.select(*COORDINATES, "outcome", *text, *[c.alias(n) for c, n in zip(facts, names)])


def one_outcome(classified: DataFrame) -> DataFrame:
    """The rows of :func:`outcomes` with each message once.

    Few messages have copies, so the rows are dealt out by coordinates before copies are looked for.
    Otherwise each task would first gather nearly all rows of the file that it reads in its memory.
    """
    return classified.repartition(*COORDINATES).distinct()


def facts_of_outcomes(classified: DataFrame) -> DataFrame:
    """The order facts among :func:`outcomes` rows."""
    facts = classified.where(F.col("outcome") == F.lit("fact")).drop("outcome", "value", "log_time")
    return facts.select(*COORDINATES, *[c for c in facts.columns if c not in COORDINATES])


def rejects_of_outcomes(classified: DataFrame) -> DataFrame:
    """The quarantine rows among :func:`outcomes` rows read with ``reject_text``."""
    rejects = classified.where(F.col("outcome").isin(*REJECT_REASONS))
    return rejects.select(*COORDINATES, F.col("outcome").alias("reason"), "value", "log_time")


def order_facts_of(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order facts of parsed deliveries, one per message: coordinates, buckets, region and measures.

    ``extra`` names parsed columns to carry along (for example ``requestId`` or ``log_time``).
    """
    facts = classify(parsed).where(F.col("outcome") == F.lit("fact"))
    return facts.select(*COORDINATES, *extra, *fact_columns()).distinct()


def order_facts(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every countable recharge notification as one order fact (copies of a message count once)."""
    return order_facts_of(parse_messages(messages), extra)


def reject_messages(messages: DataFrame) -> DataFrame:
    """Quarantined messages with the first reason that applies and their raw text."""
    classified = classify(parse_messages(messages, keep_value=True))
    rejects = classified.where(F.col("outcome").isin(*REJECT_REASONS))
    return rejects.select(*COORDINATES, F.col("outcome").alias("reason"), "value").distinct()


def message_accounting(messages: DataFrame) -> DataFrame:
    """Number of messages per outcome: ``fact``, ``other_service`` or a reject reason."""
    classified = classify(parse_messages(messages)).select(*COORDINATES, "outcome")
    return (
        classified.distinct()
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def extract_fields(parsed: DataFrame) -> DataFrame:
    """Typed fields of each recharge: codes and times as text, the fee as an exact decimal."""
    return filter_recharges(parsed).select(
        *COORDINATES,
        F.col("bussinessRst").alias("result_code"),
        F.col("requestId").alias("request_id"),
        F.col("provinceCode").alias("province_code"),
        fee().alias("fee"),
        F.col("receiveNotifyTime").alias("notify_time"),
    )


def time_buckets(parsed: DataFrame) -> DataFrame:
    """Day, hour and minute text slices of ``requestId`` for recharges whose id has at least 12 characters."""
    recharges = filter_recharges(parsed).where(F.length("requestId") >= 12)
    return recharges.select(
        *COORDINATES,
        F.substring("requestId", 1, 8).alias("day"),
        F.substring("requestId", 9, 2).alias("hour"),
        F.substring("requestId", 11, 2).alias("minute"),
    )


def success_flags(parsed: DataFrame) -> DataFrame:
    """Success (never NULL) of each recharge."""
    return filter_recharges(parsed).select(*COORDINATES, success_flag().alias("success"))


def order_latency(parsed: DataFrame) -> DataFrame:
    """Signed request-to-notification duration in milliseconds of each counted successful recharge."""
    facts = classify(parsed).where((F.col("outcome") == F.lit("fact")) & F.col("ok"))
    return facts.select(*COORDINATES, (F.col("notify_ms") - F.col("request_ms")).alias("latency_ms"))


def order_measures(facts: DataFrame) -> DataFrame:
    """The measure tuple ``(total, success, money, latency_ms)`` of each order fact."""
    return facts.select(*COORDINATES, "total", "success", "money", "latency_ms")
