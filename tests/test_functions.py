import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from topup_pulse.functions.json_fields import LOG_SCHEMA
from topup_pulse.functions.numbers import decimal_from_text
from topup_pulse.functions.times import local_day, wallclock_millis
from topup_pulse.operators.parsing import parse_messages
from messages import messages_df


def _one(spark, column, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(column).collect()]


def test_wallclock_millis_valid_and_invalid(spark):
    values = ["20181012141518333", "20240229235959999", "20230229000000000", "20241301000000000",
              "20240101240000000", "20240101236000000", "20240101235960000", "2024010123595", "2024010123595999x",
              " 20240101000000000", None, ""]
    got = _one(spark, wallclock_millis("x"), values)
    base = dt.datetime(1970, 1, 1)
    expected0 = int((dt.datetime(2018, 10, 12, 14, 15, 18, 333000) - base).total_seconds() * 1000)
    expected1 = int((dt.datetime(2024, 2, 29, 23, 59, 59, 999000) - base).total_seconds() * 1000)
    assert got[0] == expected0
    assert got[1] == expected1
    assert got[2:] == [None] * 10


def test_wallclock_difference_is_session_zone_free(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("20240310015959000", "20240310030000000")], "a string, b string")
            diff = df.select(wallclock_millis("b") - wallclock_millis("a")).first()[0]
            assert diff == 3_601_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_decimal_from_text(spark):
    values = ["50", "50.00", "49.37", "1.00005", "-0.00005", "1.23456789E7", "1e3", " 50", "50 ", "abc", "", None,
              "12345678901234567890"]
    got = _one(spark, decimal_from_text(F.col("x")), values)
    assert got[:7] == [Decimal("50"), Decimal("50"), Decimal("49.37"), Decimal("1.0001"), Decimal("-0.0001"),
                       Decimal("12345678.9"), Decimal("1000")]
    assert got[7:] == [None] * 6


def test_local_day_uses_utc_plus_8(spark):
    ts = [dt.datetime(2026, 5, 1, 15, 59, 59, tzinfo=dt.timezone.utc),
          dt.datetime(2026, 5, 1, 16, 0, 0, tzinfo=dt.timezone.utc)]
    got = _one(spark, local_day(F.col("x")), ts, "x timestamp")
    assert got == ["20260501", "20260502"]


def test_parse_marks_non_objects(spark):
    values = [
        '{"serviceName":"a","chargefee":50.5,"provinceCode":270,"bussinessRst":0}',
        '{serviceName:"a"}',
        "",
        None,
        "plain text",
        "[1,2]",
        '{"serviceName":"a"',
        "123",
        '{"serviceName":null}',
    ]
    rows = parse_messages(messages_df(spark, values)).orderBy("offset").collect()
    assert [r.parse_ok for r in rows] == [True, True, False, False, False, False, False, False, True]
    first = rows[0]
    assert (first.serviceName, first.chargefee, first.provinceCode, first.bussinessRst) == ("a", "50.5", "270", "0")
    assert rows[1].serviceName == "a"
    assert all(r.serviceName is None for r in rows[2:])
    assert "serviceName" in LOG_SCHEMA.elementType.fieldNames()


def test_parsing_a_stream_directly_is_allowed(spark, sf0001):
    from topup_pulse.sources.messages import read_table_message_stream

    stream = read_table_message_stream(spark, sf0001)
    parsed = parse_messages(stream)
    assert parsed.isStreaming and "parse_ok" in parsed.columns
