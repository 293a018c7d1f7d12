"""Laws of the reports, approximate reports against exact answers, and the shape of the plans."""

import math

from pyspark.sql import functions as F

from topup_pulse.operators import parsing
from topup_pulse.plans import reports
from topup_pulse.sources.messages import read_messages


def test_consistency_and_accounting_laws(spark, odd):
    assert reports.kpi_consistency(spark, odd).where(~F.col("consistent")).count() == 0
    distinct_messages = read_messages(spark, odd).select("topic", "partition", "offset").distinct().count()
    accounted = reports.message_accounting(spark, odd).agg(F.sum("messages")).first()[0]
    assert accounted == distinct_messages
    daily = reports.daily_kpis(spark, odd)
    assert daily.where(F.col("success") > F.col("total")).count() == 0
    late = reports.late_events(spark, odd).select("day", "total")
    assert late.exceptAll(daily.select("day", "total")).count() == 0


def test_latency_percentiles_within_rank_tolerance(spark, odd):
    facts = parsing.order_facts(read_messages(spark, odd)).where("success = 1")
    exact = {}
    for row in facts.groupBy("day").agg(F.sort_array(F.collect_list("latency_ms")).alias("v")).collect():
        exact[row.day] = row.v
    for row in reports.latency_percentiles(spark, odd).collect():
        values = exact[row.day]
        n = len(values)
        assert row.successes == n
        for q, got in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row.day, q, got)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_requests_within_five_percent(spark, odd):
    facts = parsing.order_facts(read_messages(spark, odd), ("requestId",))
    exact = {r.day: r.n for r in facts.groupBy("day").agg(F.count_distinct("requestId").alias("n")).collect()}
    for row in reports.distinct_requests_approx(spark, odd).collect():
        assert row.distinct_requests <= row.facts
        assert math.isclose(row.distinct_requests, exact[row.day], rel_tol=0.05)


def _final_plan(df):
    """The executed plan after adaptive re-planning (the part before the initial plan)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_reports_parse_once_and_broadcast_the_dimension(spark, sf0001):
    for name in ("province_overview", "kpi_consistency", "daily_overview", "reject_messages"):
        plan = _final_plan(getattr(reports, name)(spark, sf0001))
        assert plan.count("from_json") <= 1, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    assert "BroadcastHashJoin" in _final_plan(reports.province_overview(spark, sf0001))


def test_offsets_never_read_the_message_text(spark, sf0001):
    for name in ("offset_ranges", "duplicate_deliveries", "commit_offsets", "consumer_lag"):
        plan = _final_plan(getattr(reports, name)(spark, sf0001))
        schemas = [part.split("ReadSchema: ")[1].split(",")[0:8] for part in plan.split("\n") if "ReadSchema: " in part]
        assert schemas and all("value:string" not in ",".join(s) for s in schemas), name


def test_daily_scan_reads_only_needed_columns(spark, sf0001):
    explained = reports.daily_kpis(spark, sf0001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read_schema = [line for line in explained.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("msg_key" not in line and "log_time" not in line for line in read_schema)
