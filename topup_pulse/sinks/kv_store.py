"""Delivery of store rows ``(kind, key, field, value)`` to a key-value store, and a Parquet image of the store.

Rows carry absolute values and are written with ``HSET`` / ``ZADD``, so a replayed
batch writes the same values again and nothing is counted twice.  Each row is
independent, so no shuffle is needed to group keys: every task pipelines the rows
of its own partition through one connection.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterable
from functools import partial
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.config import DEFAULT_PREFIX
from topup_pulse.operators.serving import key_day

PIPELINE_SIZE = 1000

# Functions of this module run in Python workers; ship them with the task so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def value_text(value) -> str:
    """A number as stored text, without an exponent or trailing zeros."""
    text = format(value, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text or "0"


def _send_partition(rows: Iterable, client_factory: Callable[[], Any], pipeline_size: int) -> None:
    client = client_factory()
    pipe = client.pipeline(transaction=False)
    pending = 0
    for row in rows:
        if getattr(row, "change", None) == "removed":
            (pipe.zrem if row.kind == "zset" else pipe.hdel)(row.key, row.field)
        elif row.kind == "zset":
            pipe.zadd(row.key, {row.field: float(row.value)})
        else:
            pipe.hset(row.key, row.field, value_text(row.value))
        pending += 1
        if pending >= pipeline_size:
            pipe.execute()
            pending = 0
    if pending:
        pipe.execute()
    close = getattr(client, "close", None)
    if close:
        close()


def write_key_value(rows: DataFrame, client_factory: Callable[[], Any], pipeline_size: int = PIPELINE_SIZE) -> None:
    """Set every row's field (hash) or member score (sorted set) to its absolute value.

    ``client_factory`` runs on the executors and returns a client with a
    ``pipeline(transaction=False)`` offering ``hset``, ``zadd`` and ``execute``
    (redis-py's interface).  It must be picklable.
    """
    rows.select("kind", "key", "field", "value").foreachPartition(
        partial(_send_partition, client_factory=client_factory, pipeline_size=pipeline_size)
    )


def apply_changes(changes: DataFrame, client_factory: Callable[[], Any], pipeline_size: int = PIPELINE_SIZE) -> None:
    """Bring the fields of ``changes`` to their ``new_value``; those marked ``removed`` are deleted.

    The client's pipeline also offers ``hdel`` and ``zrem``.
    """
    changes.select("change", "kind", "key", "field", F.col("new_value").alias("value")).foreachPartition(
        partial(_send_partition, client_factory=client_factory, pipeline_size=pipeline_size)
    )


def write_store_image(rows: DataFrame, path: str, prefix: str = DEFAULT_PREFIX, whole: bool = False) -> None:
    """Overwrite the days present in ``rows`` in a Parquet image of the store partitioned by day.

    Dynamic partition overwrite replaces exactly the touched days, so writing the
    same rows again leaves the image unchanged.  With ``whole``, other days are removed.
    """
    (
        rows.select("kind", "key", "field", "value", key_day(prefix).alias("day"))
        .repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("day")
        .parquet(path)
    )

