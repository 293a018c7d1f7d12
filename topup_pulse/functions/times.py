"""Wall-clock times of the logs and local calendar days of broker timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from topup_pulse.config import LOCAL_UTC_OFFSET_HOURS

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Milliseconds of a yyyyMMddHHmmssSSS wall-clock time, from its digit fields:
# days since 1970-01-01 of the month start (month clamped so the date always exists),
# plus the day, hour, minute, second and millisecond.  NULL unless the text is exactly
# 17 ASCII digits with month 01-12, an existing day of that month, hour 00-23,
# minute and second 00-59.  Written as one SQL expression so the plan is built in a
# single call; every function in it is a Spark built-in.
_WALLCLOCK_SQL = """
CASE WHEN length({t}) = 17 AND {t} RLIKE '^[0-9]{{17}}'
      AND try_cast(substring({t}, 5, 2) AS INT) BETWEEN 1 AND 12
      AND try_cast(substring({t}, 7, 2) AS INT) BETWEEN 1 AND dayofmonth(last_day({month_start}))
      AND try_cast(substring({t}, 9, 2) AS INT) BETWEEN 0 AND 23
      AND try_cast(substring({t}, 11, 2) AS INT) BETWEEN 0 AND 59
      AND try_cast(substring({t}, 13, 2) AS INT) BETWEEN 0 AND 59
THEN (CAST(unix_date({month_start}) AS BIGINT) + try_cast(substring({t}, 7, 2) AS INT) - 1) * 86400000
     + try_cast(substring({t}, 9, 2) AS INT) * 3600000
     + try_cast(substring({t}, 11, 2) AS INT) * 60000
     + try_cast(substring({t}, 13, 2) AS INT) * 1000
     + try_cast(substring({t}, 15, 3) AS INT)
END
"""
_MONTH_START_SQL = (
    "make_date(try_cast(substring({t}, 1, 4) AS INT), "
    "least(greatest(try_cast(substring({t}, 5, 2) AS INT), 1), 12), 1)"
)


def wallclock_millis(text_sql: str) -> Column:
    """Milliseconds of the ``yyyyMMddHHmmssSSS`` time in SQL expression ``text_sql``, on a zone-free axis.

    The time is valid in the proleptic Gregorian calendar or the result is NULL; the
    difference of two values is their wall-clock difference in any session zone.
    """
    month_start = _MONTH_START_SQL.format(t=text_sql)
    return F.expr(_WALLCLOCK_SQL.format(t=text_sql, month_start=month_start)).cast("bigint")


def local_day(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """The calendar day (``yyyyMMdd``) of an instant in a fixed-offset local zone, independent of the session zone."""
    local_micros = F.unix_micros(ts) + F.lit(offset_hours * _MICROS_PER_HOUR)
    days = F.floor(local_micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")
