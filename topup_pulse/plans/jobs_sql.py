"""Reference SQL (DuckDB) of the end-to-end jobs and streams, over the same tables as views.

A stream's final result equals a batch query over all its messages, so the streams
share these statements with the batch jobs.
"""

from topup_pulse.plans.reports_sql import KPI_STORE_VIEW_SQL, SERVE_ALL_BODY, SERVE_OFFSETS_SQL, prelude


def _pending(ledger_group: str) -> str:
    """Messages at or after the group's stored next offset, or all of a partition without one."""
    return f"""(
  SELECT m.* FROM notify_log m
  LEFT JOIN (SELECT * FROM offset_ledger WHERE group_id = '{ledger_group}') l
    ON m.topic = l.topic AND m."partition" = l."partition"
  WHERE l.until_offset IS NULL OR m."offset" >= l.until_offset
)"""


def _merged(ledger_group: str) -> str:
    """The store view plus the store rows of the group's pending facts, as CTE ``merged``."""
    return prelude(_pending(ledger_group)) + f""",
contribution AS ({SERVE_ALL_BODY}),
stored AS (SELECT kind, key, field, value FROM ({KPI_STORE_VIEW_SQL})),
merged AS (
  SELECT coalesce(s.kind, c.kind) AS kind, coalesce(s.key, c.key) AS key, coalesce(s.field, c.field) AS field,
         CAST(CASE WHEN c.value IS NULL THEN s.value ELSE coalesce(s.value, 0) + c.value END AS DECIMAL(38,4)) AS value
  FROM stored s FULL OUTER JOIN contribution c ON s.kind = c.kind AND s.key = c.key AND s.field = c.field
)
"""


KPI_MONITOR_BATCH_SQL = prelude() + f"SELECT * FROM ({SERVE_ALL_BODY})"

KPI_STORE_MERGE_SQL = _merged("kpi-backfill") + "SELECT * FROM merged"

KPI_MONITOR_STREAM_SQL = _merged("kpi-monitor") + "SELECT * FROM merged"

TOUCHED_DAYS_REFRESH_SQL = _merged("kpi-monitor") + """
SELECT * FROM merged m
WHERE EXISTS (SELECT 1 FROM facts f WHERE m.key = 'kpi:' || f.day OR starts_with(m.key, 'kpi:' || f.day || ':'))
"""

MONITOR_HANDOVER_SQL = f"""
SELECT * FROM ({KPI_MONITOR_STREAM_SQL})
UNION ALL SELECT 'hash', key, field, CAST(value AS DECIMAL(38,4)) FROM ({SERVE_OFFSETS_SQL})
"""

_COMMITTED = """(
  SELECT m.* FROM notify_log m JOIN offset_ledger l ON m.topic = l.topic AND m."partition" = l."partition"
  WHERE l.group_id = 'kpi-monitor' AND m."offset" < l.until_offset
)"""

KPI_STORE_REPAIR_SQL = prelude(_COMMITTED) + f""",
counted AS (SELECT * FROM ({SERVE_ALL_BODY}) WHERE substr(key, 5, 8) >= '20260501')
SELECT * FROM counted
UNION ALL
SELECT kind, key, field, value FROM ({KPI_STORE_VIEW_SQL})
WHERE NOT starts_with(key, 'kpi:') OR substr(key, 5, 8) NOT IN (SELECT substr(key, 5, 8) FROM counted)
"""

KPI_STREAM_SQL = prelude() + """
SELECT day, hour, minute, province_code, CAST(sum(total) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(money) AS DECIMAL(38,4)) AS money, CAST(sum(latency_ms) AS BIGINT) AS latency_ms
FROM facts GROUP BY day, hour, minute, province_code
"""

RUNNING_TOTALS_SQL = prelude() + "SELECT * FROM daily"

MESSAGE_STREAM_SQL = """
SELECT DISTINCT topic, "partition", "offset", msg_key, value, log_time FROM notify_log
"""

LAND_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", msg_key, value, log_time,
       strftime(timezone('UTC', log_time) + INTERVAL 8 HOUR, '%Y%m%d') AS arrival_day
FROM notify_log
"""

OFFSETS_FROM_TIME_SQL = """
WITH found AS (
  SELECT 'kpi-backfill' AS group_id, topic, "partition",
         coalesce(min("offset") FILTER (log_time >= TIMESTAMPTZ '2026-05-14 16:00:00+00'), max("offset") + 1) AS until_offset
  FROM notify_log GROUP BY topic, "partition"
)
SELECT * FROM found
UNION ALL SELECT l.* FROM offset_ledger l ANTI JOIN found f USING (group_id, topic, "partition")
"""
