"""Column expressions used by the operators; all are built-in Spark functions."""

from topup_pulse.functions.json_fields import LOG_SCHEMA, parse_log_json
from topup_pulse.functions.numbers import decimal_from_text, is_decimal_text
from topup_pulse.functions.times import local_day, wallclock_millis

__all__ = [
    "LOG_SCHEMA",
    "parse_log_json",
    "decimal_from_text",
    "is_decimal_text",
    "local_day",
    "wallclock_millis",
]
