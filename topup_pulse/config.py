"""Constants shared by every job.

The literal values below must match the log producer and the readers of the KPI store.
"""

# serviceName of a recharge notification; other services share the topic.
RECHARGE_SERVICE = "reChargeNotifyReq"

# bussinessRst of a successful recharge.
SUCCESS_CODE = "0000"

# Key prefix of the key-value KPI store.
DEFAULT_PREFIX = "kpi"

# Region label for codes that are missing or not in the dimension.
UNKNOWN_PROVINCE = "UNKNOWN"

# Request and notification times are local wall-clock times in UTC+8.
LOCAL_UTC_OFFSET_HOURS = 8

# The six log fields the jobs read, in the order they are reported.
LOG_FIELDS = (
    "serviceName",
    "bussinessRst",
    "requestId",
    "provinceCode",
    "chargefee",
    "receiveNotifyTime",
)

# Reasons a message is quarantined, in the order they are checked.
REJECT_REASONS = (
    "malformed_json",
    "missing_service",
    "bad_request_id",
    "bad_request_time",
    "bad_fee",
    "bad_notify_time",
)

# Message coordinates: one message per (topic, partition, offset).
COORDINATES = ("topic", "partition", "offset")

# Finest grain at which the KPI measures are kept.
GRAIN = ("day", "hour", "minute", "province_code")

# Default consumer groups of the jobs.
MONITOR_GROUP = "kpi-monitor"
BACKFILL_GROUP = "kpi-backfill"
INGEST_GROUP = "wc-ingest"

# First request day whose messages the topic still holds in full; set it to what your broker keeps.
FIRST_FULL_DAY = "20260501"

# Default number of regions in the leaderboard report.
TOP_N = 10

# The ingest job's rate: messages per second per partition, and its batch interval.
INGEST_MAX_RATE_PER_PARTITION = 1000
BATCH_INTERVAL_SECONDS = 2
