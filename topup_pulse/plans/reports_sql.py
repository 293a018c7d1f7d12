"""Reference SQL of the batch reports, written for DuckDB over the same tables as views.

Each constant states in plain SQL what the report of the same name in
``topup_pulse.plans.reports`` returns; the tests run both and compare the rows.
They share the ``WITH`` prelude below: one copy per message, the six JSON fields
as text (field names without quotes are re-quoted first), the outcome of each
message and the order facts.
"""

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_REQUOTE = r"""regexp_replace(value, '([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)(\s*:)', '\1"\2"\3', 'g')"""


def prelude(source: str = "notify_log") -> str:
    """The shared ``WITH`` prelude over the messages of ``source`` (a table name or a parenthesised query)."""
    return _PRELUDE_TEMPLATE.replace("{source}", source)


_PRELUDE_TEMPLATE = f"""
WITH messages AS (
  SELECT DISTINCT topic, "partition", "offset", msg_key, value, log_time FROM {{source}}
),
docs AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN json_valid(value) THEN value
                 WHEN json_valid({_REQUOTE}) THEN {_REQUOTE} END AS doc
  FROM messages
),
parsed AS (
  SELECT topic, "partition", "offset", log_time, value,
         coalesce(doc IS NOT NULL AND json_type(doc) = 'OBJECT', false) AS parse_ok, doc
  FROM docs
),
fields AS (
  SELECT topic, "partition", "offset", log_time, value, parse_ok,
         CASE WHEN parse_ok THEN json_extract_string(doc, '$.serviceName') END AS serviceName,
         CASE WHEN parse_ok THEN json_extract_string(doc, '$.bussinessRst') END AS bussinessRst,
         CASE WHEN parse_ok THEN json_extract_string(doc, '$.requestId') END AS requestId,
         CASE WHEN parse_ok THEN json_extract_string(doc, '$.provinceCode') END AS provinceCode,
         CASE WHEN parse_ok THEN json_extract_string(doc, '$.chargefee') END AS chargefee,
         CASE WHEN parse_ok THEN json_extract_string(doc, '$.receiveNotifyTime') END AS receiveNotifyTime
  FROM parsed
),
typed AS (
  SELECT *,
         coalesce(bussinessRst = '0000', false) AS ok,
         CASE WHEN regexp_full_match(chargefee, '{_NUMBER}') THEN TRY_CAST(chargefee AS DECIMAL(18,4)) END AS fee,
         CASE WHEN regexp_full_match(substr(requestId, 1, 17), '[0-9]{{17}}')
              THEN epoch_ms(try_strptime(substr(requestId, 1, 17), '%Y%m%d%H%M%S%g')) END AS req_ms,
         CASE WHEN regexp_full_match(receiveNotifyTime, '[0-9]{{17}}')
              THEN epoch_ms(try_strptime(receiveNotifyTime, '%Y%m%d%H%M%S%g')) END AS notify_ms
  FROM fields
),
outcomes AS (
  SELECT *,
         CASE WHEN NOT parse_ok THEN 'malformed_json'
              WHEN serviceName IS NULL THEN 'missing_service'
              WHEN serviceName <> 'reChargeNotifyReq' THEN 'other_service'
              WHEN requestId IS NULL OR length(requestId) < 12 THEN 'bad_request_id'
              WHEN ok AND req_ms IS NULL THEN 'bad_request_time'
              WHEN ok AND fee IS NULL THEN 'bad_fee'
              WHEN ok AND notify_ms IS NULL THEN 'bad_notify_time'
              ELSE 'fact' END AS outcome
  FROM typed
),
facts AS (
  SELECT topic, "partition", "offset", log_time, requestId,
         substr(requestId, 1, 8) AS day, substr(requestId, 9, 2) AS hour, substr(requestId, 11, 2) AS minute,
         provinceCode AS province_code,
         CAST(1 AS BIGINT) AS total,
         CAST(ok AS BIGINT) AS success,
         CAST(CASE WHEN ok THEN fee ELSE 0 END AS DECIMAL(18,4)) AS money,
         CAST(CASE WHEN ok THEN notify_ms - req_ms ELSE 0 END AS BIGINT) AS latency_ms
  FROM outcomes WHERE outcome = 'fact'
),
daily AS (
  SELECT day, CAST(sum(total) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success,
         CAST(sum(money) AS DECIMAL(38,4)) AS money, CAST(sum(latency_ms) AS BIGINT) AS latency_ms
  FROM facts GROUP BY day
),
hourly AS (
  SELECT day, hour, CAST(sum(total) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success
  FROM facts GROUP BY day, hour
),
minutes AS (
  SELECT day, hour, minute, CAST(sum(success) AS BIGINT) AS success, CAST(sum(money) AS DECIMAL(38,4)) AS money
  FROM facts GROUP BY day, hour, minute
),
named AS (
  SELECT f.day, coalesce(p.province, 'UNKNOWN') AS province,
         CAST(sum(f.total) AS BIGINT) AS total, CAST(sum(f.success) AS BIGINT) AS success
  FROM facts f LEFT JOIN province_map p ON f.province_code = p.province_code
  GROUP BY f.day, coalesce(p.province, 'UNKNOWN')
),
ranking AS (
  SELECT day, province, success,
         CAST(row_number() OVER (PARTITION BY day ORDER BY success DESC, province DESC) AS INTEGER) AS rank
  FROM named WHERE province <> 'UNKNOWN'
)
"""

PRELUDE_SQL = prelude()

PARSE_LOGS_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", log_time, parse_ok,
       serviceName, bussinessRst, requestId, provinceCode, chargefee, receiveNotifyTime
FROM fields
"""

FILTER_RECHARGES_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", bussinessRst, requestId, provinceCode, chargefee, receiveNotifyTime
FROM fields WHERE parse_ok AND serviceName = 'reChargeNotifyReq'
"""

EXTRACT_FIELDS_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", bussinessRst AS result_code, requestId AS request_id,
       provinceCode AS province_code, fee, receiveNotifyTime AS notify_time
FROM typed WHERE parse_ok AND serviceName = 'reChargeNotifyReq'
"""

TIME_BUCKETS_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", substr(requestId, 1, 8) AS day, substr(requestId, 9, 2) AS hour,
       substr(requestId, 11, 2) AS minute
FROM fields WHERE parse_ok AND serviceName = 'reChargeNotifyReq' AND length(requestId) >= 12
"""

SUCCESS_FLAG_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", ok AS success
FROM typed WHERE parse_ok AND serviceName = 'reChargeNotifyReq'
"""

ORDER_LATENCY_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", CAST(notify_ms - req_ms AS BIGINT) AS latency_ms
FROM outcomes WHERE outcome = 'fact' AND ok
"""

ORDER_FACTS_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", day, hour, minute, province_code, total, success, money, latency_ms
FROM facts
"""

ORDER_MEASURES_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", total, success, money, latency_ms FROM facts
"""

REJECT_MESSAGES_SQL = PRELUDE_SQL + """
SELECT topic, "partition", "offset", outcome AS reason, value
FROM outcomes WHERE outcome NOT IN ('fact', 'other_service')
"""

MESSAGE_ACCOUNTING_SQL = PRELUDE_SQL + """
SELECT outcome, CAST(count(*) AS BIGINT) AS messages FROM outcomes GROUP BY outcome
"""

INGEST_ROWS_SQL = """
SELECT DISTINCT topic, "partition", "offset", value AS word, CAST(1 AS INTEGER) AS cnt FROM notify_log
"""

DAILY_KPIS_SQL = PRELUDE_SQL + "SELECT * FROM daily"

HOURLY_KPIS_SQL = PRELUDE_SQL + "SELECT * FROM hourly"

MINUTE_KPIS_SQL = PRELUDE_SQL + "SELECT * FROM minutes"

PROVINCE_KPIS_SQL = PRELUDE_SQL + """
SELECT day, province_code, CAST(sum(total) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success
FROM facts GROUP BY day, province_code
"""

PROVINCE_NAMES_SQL = PRELUDE_SQL + "SELECT * FROM named"

DAILY_SUCCESS_RATE_SQL = PRELUDE_SQL + """
SELECT day, CAST(success AS DOUBLE) / CAST(total AS DOUBLE) AS success_rate FROM daily
"""

DAILY_AVG_LATENCY_SQL = PRELUDE_SQL + """
SELECT day, CASE WHEN success > 0 THEN CAST(latency_ms AS DOUBLE) / CAST(success AS DOUBLE) END AS avg_latency_ms
FROM daily
"""

HOURLY_SUCCESS_RATE_SQL = PRELUDE_SQL + """
SELECT day, hour, total, success, CAST(success AS DOUBLE) / CAST(total AS DOUBLE) AS success_rate FROM hourly
"""

PROVINCE_SUCCESS_RATE_SQL = PRELUDE_SQL + """
SELECT day, province, total, success, CAST(success AS DOUBLE) / CAST(total AS DOUBLE) AS success_rate FROM named
"""

PROVINCE_RANKING_SQL = PRELUDE_SQL + "SELECT * FROM ranking"

PROVINCE_TOP10_SQL = PRELUDE_SQL + "SELECT * FROM ranking WHERE rank <= 10"

DAILY_OVERVIEW_SQL = PRELUDE_SQL + """
SELECT day, total, success AS success_orders, money AS success_money,
       CAST(success AS DOUBLE) / CAST(total AS DOUBLE) AS success_rate,
       CASE WHEN success > 0 THEN CAST(latency_ms AS DOUBLE) / CAST(success AS DOUBLE) END AS avg_latency_ms
FROM daily
"""

HOURLY_OVERVIEW_SQL = PRELUDE_SQL + """
SELECT day, hour, total, success AS success_orders, CAST(success AS DOUBLE) / CAST(total AS DOUBLE) AS success_rate
FROM hourly
"""

PROVINCE_OVERVIEW_SQL = PRELUDE_SQL + """
SELECT n.day, n.province, n.total, n.success AS success_orders,
       CAST(n.success AS DOUBLE) / CAST(n.total AS DOUBLE) AS success_rate,
       r.rank, coalesce(r.rank <= 10, false) AS in_top10
FROM named n LEFT JOIN ranking r ON n.day = r.day AND n.province = r.province
"""

KPI_CONSISTENCY_SQL = PRELUDE_SQL + """
SELECT d.day, d.total, h.hour_total, p.province_total, d.success, m.minute_success, d.money, m.minute_money,
       coalesce(d.total = h.hour_total AND d.total = p.province_total AND d.success = m.minute_success
                AND d.money = m.minute_money, false) AS consistent
FROM daily d
LEFT JOIN (SELECT day, CAST(sum(total) AS BIGINT) AS hour_total FROM hourly GROUP BY day) h ON d.day = h.day
LEFT JOIN (SELECT day, CAST(sum(total) AS BIGINT) AS province_total FROM named GROUP BY day) p ON d.day = p.day
LEFT JOIN (SELECT day, CAST(sum(success) AS BIGINT) AS minute_success,
                  CAST(sum(money) AS DECIMAL(38,4)) AS minute_money FROM minutes GROUP BY day) m ON d.day = m.day
"""

FAILURE_BREAKDOWN_SQL = PRELUDE_SQL + """,
coded AS (
  SELECT substr(o.requestId, 1, 8) AS day, substr(o.requestId, 9, 2) AS hour,
         coalesce(p.province, 'UNKNOWN') AS province, o.bussinessRst AS result_code, o.ok
  FROM outcomes o LEFT JOIN province_map p ON o.provinceCode = p.province_code WHERE o.outcome = 'fact'
),
regions AS (SELECT day, hour, province, count(*) AS orders FROM coded GROUP BY ALL)
SELECT c.day, c.hour, c.province, c.result_code, count(*) AS failures, r.orders, count(*) / r.orders AS failure_rate
FROM coded c JOIN regions r ON c.day = r.day AND c.hour = r.hour AND c.province = r.province
WHERE NOT c.ok GROUP BY c.day, c.hour, c.province, c.result_code, r.orders
"""

SERVE_DAILY_BODY = """
SELECT 'hash' AS kind, 'kpi:' || day AS key, 'total' AS field, CAST(total AS DECIMAL(38,4)) AS value FROM daily
UNION ALL SELECT 'hash', 'kpi:' || day, 'success', CAST(success AS DECIMAL(38,4)) FROM daily
UNION ALL SELECT 'hash', 'kpi:' || day, 'money', CAST(money AS DECIMAL(38,4)) FROM daily
UNION ALL SELECT 'hash', 'kpi:' || day, 'times', CAST(latency_ms AS DECIMAL(38,4)) FROM daily
"""

SERVE_HOURLY_BODY = """
SELECT 'hash' AS kind, 'kpi:' || day AS key, 'total-' || hour AS field, CAST(total AS DECIMAL(38,4)) AS value
FROM hourly
UNION ALL SELECT 'hash', 'kpi:' || day, 'success-' || hour, CAST(success AS DECIMAL(38,4)) FROM hourly
"""

SERVE_MINUTE_BODY = """
SELECT 'hash' AS kind, 'kpi:' || day || ':m' AS key, 's-' || hour || minute AS field,
       CAST(success AS DECIMAL(38,4)) AS value
FROM minutes
UNION ALL SELECT 'hash', 'kpi:' || day || ':m', 'm-' || hour || minute, CAST(money AS DECIMAL(38,4)) FROM minutes
"""

SERVE_PROVINCE_BODY = """
SELECT 'hash' AS kind, 'kpi:' || day || ':total' AS key, province AS field, CAST(total AS DECIMAL(38,4)) AS value
FROM named
UNION ALL SELECT 'hash', 'kpi:' || day || ':success', province, CAST(success AS DECIMAL(38,4)) FROM named
UNION ALL SELECT 'zset', 'kpi:' || day || ':success:z', province, CAST(success AS DECIMAL(38,4))
FROM named WHERE province <> 'UNKNOWN'
"""

SERVE_DAILY_SQL = PRELUDE_SQL + SERVE_DAILY_BODY
SERVE_HOURLY_SQL = PRELUDE_SQL + SERVE_HOURLY_BODY
SERVE_MINUTE_SQL = PRELUDE_SQL + SERVE_MINUTE_BODY
SERVE_PROVINCE_SQL = PRELUDE_SQL + SERVE_PROVINCE_BODY

# All store rows of the facts in the prelude: the four layouts together.
SERVE_ALL_BODY = " UNION ALL ".join(
    f"SELECT * FROM ({body})" for body in (SERVE_DAILY_BODY, SERVE_HOURLY_BODY, SERVE_MINUTE_BODY, SERVE_PROVINCE_BODY)
)

REPEATED_REQUEST_IDS_SQL = PRELUDE_SQL + """
SELECT requestId AS request_id, CAST(count(*) AS BIGINT) AS facts, CAST(sum(success) AS BIGINT) AS successes
FROM facts GROUP BY requestId HAVING count(*) >= 2
"""

UNKNOWN_PROVINCE_ORDERS_SQL = PRELUDE_SQL + """
SELECT day, province_code, CAST(sum(total) AS BIGINT) AS total, CAST(sum(success) AS BIGINT) AS success
FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM province_map p WHERE p.province_code = f.province_code)
GROUP BY day, province_code
"""

REJECT_SUMMARY_SQL = PRELUDE_SQL + """
SELECT strftime(timezone('UTC', log_time) + INTERVAL 8 HOUR, '%Y%m%d') AS arrival_day, outcome AS reason,
       CAST(count(*) AS BIGINT) AS messages
FROM outcomes WHERE outcome NOT IN ('fact', 'other_service')
GROUP BY ALL
"""

LATE_EVENTS_SQL = PRELUDE_SQL + """
SELECT day, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(CASE WHEN strftime(timezone('UTC', log_time) + INTERVAL 8 HOUR, '%Y%m%d') > day THEN total ELSE 0 END) AS BIGINT)
         AS late_total,
       CAST(sum(CASE WHEN strftime(timezone('UTC', log_time) + INTERVAL 8 HOUR, '%Y%m%d') > day THEN success ELSE 0 END) AS BIGINT)
         AS late_success
FROM facts GROUP BY day
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS copies
FROM notify_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS messages
FROM notify_log GROUP BY topic, "partition"
"""

RESUME_FROM_OFFSETS_SQL = """
SELECT DISTINCT m.topic, m."partition", m."offset", m.value, m.log_time
FROM notify_log m
LEFT JOIN (SELECT * FROM offset_ledger WHERE group_id = 'kpi-monitor') l
  ON m.topic = l.topic AND m."partition" = l."partition"
WHERE l.until_offset IS NULL OR m."offset" >= l.until_offset
"""

COMMIT_OFFSETS_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM notify_log GROUP BY ALL),
mine AS (SELECT topic, "partition", until_offset FROM offset_ledger WHERE group_id = 'kpi-monitor')
SELECT group_id, topic, "partition", until_offset FROM offset_ledger WHERE group_id <> 'kpi-monitor'
UNION ALL
SELECT 'kpi-monitor', coalesce(m.topic, e.topic), coalesce(m."partition", e."partition"),
       CAST(greatest(coalesce(m.until_offset, e.end_offset), coalesce(e.end_offset, m.until_offset)) AS BIGINT)
FROM mine m FULL OUTER JOIN ends e ON m.topic = e.topic AND m."partition" = e."partition"
"""

SERVE_OFFSETS_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM notify_log GROUP BY ALL),
mine AS (SELECT topic, "partition", until_offset FROM offset_ledger WHERE group_id = 'kpi-monitor')
SELECT coalesce(m.topic, e.topic) || '-kpi-monitor' AS key,
       CAST(coalesce(m."partition", e."partition") AS VARCHAR) AS field,
       CAST(greatest(coalesce(m.until_offset, e.end_offset), coalesce(e.end_offset, m.until_offset)) AS VARCHAR) AS value
FROM mine m FULL OUTER JOIN ends e ON m.topic = e.topic AND m."partition" = e."partition"
"""

CONSUMER_LAG_SQL = """
WITH offs AS (SELECT DISTINCT topic, "partition", "offset" FROM notify_log),
parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, count(*) AS n FROM offs GROUP BY ALL),
groups AS (SELECT DISTINCT group_id FROM offset_ledger)
SELECT g.group_id, p.topic, p."partition", l.until_offset AS committed_offset, p.end_offset,
       CAST(CASE WHEN l.until_offset IS NULL THEN p.n
                 ELSE (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o."partition" = p."partition"
                       AND o."offset" >= l.until_offset) END AS BIGINT) AS pending_messages
FROM parts p CROSS JOIN groups g
LEFT JOIN offset_ledger l ON l.group_id = g.group_id AND l.topic = p.topic AND l."partition" = p."partition"
"""

GROUP_OFFSETS_SQL = """
SELECT topic, CAST(part AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS next_offset
FROM sql_offsets WHERE groupId = 'wc-ingest'
"""

INGEST_OFFSET_COMMIT_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM notify_log GROUP BY ALL),
mine AS (SELECT topic, part, "offset" FROM sql_offsets WHERE groupId = 'wc-ingest')
SELECT topic, part, "offset", groupId FROM sql_offsets WHERE groupId <> 'wc-ingest'
UNION ALL
SELECT coalesce(m.topic, e.topic), coalesce(m.part, e."partition"),
       CAST(greatest(coalesce(m."offset", e.end_offset), coalesce(e.end_offset, m."offset")) AS BIGINT), 'wc-ingest'
FROM mine m FULL OUTER JOIN ends e ON m.topic = e.topic AND m.part = e."partition"
"""

PROVINCE_DIM_SQL = "SELECT province_code, province FROM province_map"

KPI_STORE_VIEW_SQL = f"""
SELECT substr(redis_key, 5, 8) AS day, kind, redis_key AS key, field,
       CASE WHEN regexp_full_match(value, '{_NUMBER}') THEN TRY_CAST(value AS DECIMAL(38,4)) END AS value
FROM kpi_store
"""

STORE_DAILY_OVERVIEW_SQL = f"""
WITH v AS ({KPI_STORE_VIEW_SQL}),
d AS (
  SELECT day,
         max(CASE WHEN field = 'total' THEN value END) AS total,
         max(CASE WHEN field = 'success' THEN value END) AS success,
         max(CASE WHEN field = 'money' THEN value END) AS money,
         max(CASE WHEN field = 'times' THEN value END) AS latency_ms
  FROM v WHERE kind = 'hash' AND key = 'kpi:' || day GROUP BY day
)
SELECT day, total, success, money, latency_ms,
       CASE WHEN total <> 0 THEN CAST(success AS DOUBLE) / CAST(total AS DOUBLE) END AS success_rate,
       CASE WHEN success <> 0 THEN CAST(latency_ms AS DOUBLE) / CAST(success AS DOUBLE) END AS avg_latency_ms
FROM d
"""

STORE_PROVINCE_TOP10_SQL = f"""
WITH v AS ({KPI_STORE_VIEW_SQL}),
r AS (
  SELECT day, field AS province, value AS score,
         CAST(row_number() OVER (PARTITION BY day ORDER BY value DESC, field DESC) AS INTEGER) AS rank
  FROM v WHERE kind = 'zset' AND key = 'kpi:' || day || ':success:z'
)
SELECT * FROM r WHERE rank <= 10
"""

HOURLY_LATENCY_SQL = PRELUDE_SQL + """
SELECT day, hour, CAST(sum(success) AS BIGINT) AS success, CAST(sum(latency_ms) AS BIGINT) AS latency_ms,
       CASE WHEN sum(success) > 0 THEN CAST(sum(latency_ms) AS DOUBLE) / CAST(sum(success) AS DOUBLE) END
         AS avg_latency_ms
FROM facts GROUP BY day, hour
"""

STORE_HOURLY_OVERVIEW_SQL = f"""
WITH v AS ({KPI_STORE_VIEW_SQL}),
h AS (
  SELECT day, split_part(field, '-', 1) AS measure, substr(field, strpos(field, '-') + 1) AS hour, value
  FROM v WHERE kind = 'hash' AND key = 'kpi:' || day AND regexp_matches(field, '^(total|success)-')
),
t AS (
  SELECT day, hour, max(CASE WHEN measure = 'total' THEN value END) AS total,
         max(CASE WHEN measure = 'success' THEN value END) AS success
  FROM h GROUP BY day, hour
)
SELECT day, hour, total, success,
       CASE WHEN total <> 0 THEN CAST(success AS DOUBLE) / CAST(total AS DOUBLE) END AS success_rate
FROM t
"""

REGIONAL_SETTLEMENT_SQL = PRELUDE_SQL + """,
notified AS (
  SELECT f.*, coalesce(p.province, 'UNKNOWN') AS province,
         row_number() OVER (PARTITION BY requestId ORDER BY log_time, topic, "partition", "offset") = 1 AS charged
  FROM facts f LEFT JOIN province_map p ON f.province_code = p.province_code WHERE f.success = 1
)
SELECT day, province, count(*) FILTER (charged), coalesce(sum(money) FILTER (charged), 0),
       count(*) FILTER (NOT charged), coalesce(sum(money) FILTER (NOT charged), 0)
FROM notified GROUP BY day, province
"""

REGION_OUTAGES_SQL = PRELUDE_SQL + """,
requests AS (
  SELECT coalesce(p.province, 'UNKNOWN') AS province, requestId, max(success) AS success
  FROM facts f LEFT JOIN province_map p ON f.province_code = p.province_code GROUP BY ALL
),
numbered AS (
  SELECT *, sum(success) OVER (PARTITION BY province ORDER BY requestId) AS run,
         min(CASE WHEN success = 1 THEN requestId END)
           OVER (PARTITION BY province ORDER BY requestId ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovery
  FROM requests
)
SELECT province, min(requestId), max(requestId), count(*), min(recovery)
FROM numbered WHERE success = 0 GROUP BY province, run HAVING count(*) >= 3
"""

KPI_REVISIONS_SQL = PRELUDE_SQL + """,
arrived AS (
  SELECT day, strftime(timezone('UTC', log_time) + INTERVAL 8 HOUR, '%Y%m%d') AS arrival_day,
         sum(total) AS total, sum(success) AS success, sum(money) AS money
  FROM facts GROUP BY ALL
)
SELECT a.day, a.arrival_day, sum(b.total), sum(b.success), sum(b.money),
       sum(b.total) / (SELECT sum(total) FROM arrived c WHERE c.day = a.day)
FROM arrived a JOIN arrived b ON a.day = b.day AND b.arrival_day <= a.arrival_day GROUP BY a.day, a.arrival_day
"""
