"""One copy of every message, without shuffling the text of messages that have no copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.config import COORDINATES
from topup_pulse.operators.membership import split_by_keys


def one_copy(messages: DataFrame) -> DataFrame:
    """``messages`` with each ``(topic, partition, offset)`` once; copies are equal in all columns.

    Repeated coordinates are counted first, from three narrow columns.  Only messages that may be
    among them are compared as a whole; all others stay where they were read.
    """
    repeated = messages.select(*COORDINATES).groupBy(*COORDINATES).count().where("count > 1").drop("count")
    possible, single = split_by_keys(messages, repeated, *COORDINATES)
    return single.unionByName(possible.distinct())
