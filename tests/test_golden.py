"""The golden messages and the bad messages, with results worked out by hand."""

from decimal import Decimal

from topup_pulse.operators import kpis, parsing
from messages import GOLDEN, messages_df, provinces_df, recharge


def _facts(spark):
    return parsing.order_facts(messages_df(spark, GOLDEN))


def test_daily(spark):
    daily = {r.day: r for r in kpis.daily_kpis(_facts(spark)).collect()}
    assert set(daily) == {"20181012", "20181013"}
    d12, d13 = daily["20181012"], daily["20181013"]
    assert (d12.total, d12.success, d12.money, d12.latency_ms) == (6, 4, Decimal("2250.5"), 5850)
    assert (d13.total, d13.success, d13.money, d13.latency_ms) == (2, 1, Decimal("500"), -100)
    overview = {r.day: r for r in kpis.daily_overview(kpis.daily_kpis(_facts(spark))).collect()}
    assert abs(overview["20181012"].success_rate - 4 / 6) < 1e-12
    assert overview["20181012"].avg_latency_ms == 1462.5
    assert overview["20181013"].avg_latency_ms == -100.0


def test_hour_minute_province(spark):
    facts = _facts(spark)
    hours = {(r.day, r.hour): (r.total, r.success) for r in kpis.hourly_kpis(facts).collect()}
    assert hours == {("20181012", "14"): (4, 3), ("20181012", "15"): (1, 0), ("20181012", "23"): (1, 1),
                     ("20181013", "00"): (2, 1)}
    minutes = {(r.day, r.hour + r.minute): (r.success, r.money) for r in kpis.minute_kpis(facts).collect()}
    assert minutes == {
        ("20181012", "1415"): (3, Decimal("2050.5")), ("20181012", "1416"): (0, Decimal("0")),
        ("20181012", "1500"): (0, Decimal("0")), ("20181012", "2359"): (1, Decimal("200")),
        ("20181013", "0000"): (1, Decimal("500")), ("20181013", "0001"): (0, Decimal("0")),
    }
    codes = {(r.day, r.province_code): (r.total, r.success) for r in kpis.province_kpis(facts).collect()}
    assert codes == {("20181012", "100"): (3, 2), ("20181012", "200"): (2, 2), ("20181012", "891"): (1, 0),
                     ("20181013", "100"): (1, 1), ("20181013", "210"): (1, 0)}


def test_ranking_ties_by_name_descending(spark):
    named = kpis.province_names(_facts(spark), provinces_df(spark))
    ranking = sorted((r.day, r.rank, r.province) for r in kpis.province_ranking(named).collect())
    assert ranking == [("20181012", 1, "Guangmar"), ("20181012", 2, "Beiling"), ("20181012", 3, "Xizhou"),
                       ("20181013", 1, "Beiling"), ("20181013", 2, "Shanport")]


def test_unknown_code_folds_under_unknown(spark):
    values = [recharge(province="999"), recharge(province=None, request_id="2018101214151633300002"),
              recharge(province=" 100", request_id="2018101214151633300003")]
    named = kpis.province_names(parsing.order_facts(messages_df(spark, values)), provinces_df(spark)).collect()
    assert [(r.province, r.total, r.success) for r in named] == [("UNKNOWN", 3, 3)]
    assert kpis.province_ranking(kpis.province_names(
        parsing.order_facts(messages_df(spark, values)), provinces_df(spark))).count() == 0


def test_bad_messages_get_the_first_reason(spark):
    # Each line starts from a valid success and breaks one thing.
    values = [
        '{"serviceName":"reChargeNotifyReq","bussinessRst":"00',
        "",
        None,
        recharge(service=None),
        recharge(request_id=None),
        recharge(request_id="20181012141"),
        recharge(request_id="2018131214151633300001"),
        recharge(fee=None),
        recharge(fee="abc"),
        recharge(notify=None),
        recharge(notify="junk"),
        recharge(result="9999", fee="abc", notify="junk"),
        recharge(service="payNotifyReq", request_id=None),
    ]
    rejects = {r.offset: r.reason for r in parsing.reject_messages(messages_df(spark, values)).collect()}
    assert rejects == {0: "malformed_json", 1: "malformed_json", 2: "malformed_json", 3: "missing_service",
                       4: "bad_request_id", 5: "bad_request_id", 6: "bad_request_time", 7: "bad_fee",
                       8: "bad_fee", 9: "bad_notify_time", 10: "bad_notify_time"}
    outcomes = {r.outcome: r.messages for r in parsing.message_accounting(messages_df(spark, values)).collect()}
    assert outcomes["fact"] == 1 and outcomes["other_service"] == 1
    assert sum(outcomes.values()) == len(values)


def test_copies_count_once_and_retries_count_again(spark):
    df = messages_df(spark, [recharge(), recharge()])
    doubled = df.unionByName(df)
    daily = kpis.daily_kpis(parsing.order_facts(doubled)).collect()
    assert [(r.total, r.success) for r in daily] == [(2, 2)]


def test_hourly_latency(spark):
    rows = {(r.day, r.hour): (r.success, r.latency_ms, r.avg_latency_ms)
            for r in kpis.hourly_latency(_facts(spark)).collect()}
    assert rows == {("20181012", "14"): (3, 4500, 1500.0), ("20181012", "15"): (0, 0, None),
                    ("20181012", "23"): (1, 1350, 1350.0), ("20181013", "00"): (1, -100, -100.0)}


def test_store_hourly_overview_reads_hour_fields(spark):
    from topup_pulse.operators.serving import kpi_store_view, store_hourly_overview

    # Made-up store rows, including an unvalidated hour text that contains a dash.
    store = spark.createDataFrame(
        [("kpi:20260501", "hash", "total", "10"), ("kpi:20260501", "hash", "total-08", "4"),
         ("kpi:20260501", "hash", "success-08", "3"), ("kpi:20260501", "hash", "total-1-", "2"),
         ("kpi:20260501", "hash", "success-1-", "0"), ("kpi:20260501:m", "hash", "s-0800", "3"),
         ("kpi:20260502", "hash", "total-09", "0")],
        "redis_key string, kind string, field string, value string")
    rows = {(r.day, r.hour): (r.total, r.success, r.success_rate)
            for r in store_hourly_overview(kpi_store_view(store)).collect()}
    assert rows == {("20260501", "08"): (4, 3, 0.75), ("20260501", "1-"): (2, 0, 0.0),
                    ("20260502", "09"): (0, None, None)}
