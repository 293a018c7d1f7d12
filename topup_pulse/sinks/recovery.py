"""Delivery of a batch to a key-value store that another job can finish.

The store sets one field at a time, so a crash can leave half a batch in it.  A batch is therefore
written down in the store first, spread over a few hashes, and then declared complete by one
field.  Only after that the KPI values are set, then the offsets, and at last the declaration is
withdrawn.  A monitor that takes over sets the values of a declared batch again; all values are
absolute, so it doesn't matter which of them had arrived.  A batch that was never declared had no
effect, and its messages are still pending.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_pulse.config import DEFAULT_PREFIX
from topup_pulse.sinks.kv_store import PIPELINE_SIZE, value_text, write_key_value

# Hashes that a batch is written down in, so that tasks can share it out again.
SHARES = 16
DECLARED = "declared"

# Functions of this module run in Python workers; ship them with the task so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def recovery_key(group: str, share: int | None = None) -> str:
    """The hash that declares a group's batch, or the one that holds a share of it."""
    return f"recovery:{group}" if share is None else f"recovery:{group}:{share}"


def _write_down(rows: Iterable, client_factory: Callable[[], Any], group: str, batch: str) -> None:
    pipe = client_factory().pipeline(transaction=False)
    for number, row in enumerate(rows, 1):
        entry = json.dumps([row.kind, row.key, row.field])
        pipe.hset(recovery_key(group, row.share), entry, json.dumps([batch, row.part, value_text(row.value)]))
        if number % PIPELINE_SIZE == 0:
            pipe.execute()
    pipe.execute()


def _set_again(shares: Iterable, client_factory: Callable[[], Any], group: str, batch: str, part: str) -> None:
    client = client_factory()
    for share in shares:
        pipe = client.pipeline(transaction=False)
        for number, (entry, value) in enumerate(client.hscan_iter(recovery_key(group, share.id)), 1):
            (kind, key, name), (written, belongs, text) = json.loads(entry), json.loads(value)
            if (written, belongs) == (batch, part):
                pipe.zadd(key, {name: float(text)}) if kind == "zset" else pipe.hset(key, name, text)
            if number % PIPELINE_SIZE == 0:
                pipe.execute()
        pipe.execute()


def _withdraw(client: Any, group: str) -> None:
    client.hset(recovery_key(group), DECLARED, "")
    for share in range(SHARES):
        client.delete(recovery_key(group, share))


def deliver_batch(kpis: DataFrame, offsets: DataFrame, client_factory: Callable[[], Any], group: str, batch: str) -> None:
    """Set the KPI rows and then the ``offsets`` rows of one batch, named ``batch``, so that a crash can be mended.

    Besides what :func:`write_key_value` needs, the client offers redis-py's ``hset``, ``hget``,
    ``delete`` and ``hscan_iter``.
    """
    both = kpis.withColumn("part", F.lit("kpis")).unionByName(offsets.withColumn("part", F.lit("offsets")))
    shared = both.withColumn("share", F.pmod(F.xxhash64("key", "field"), F.lit(SHARES)).cast("int"))
    shared.foreachPartition(partial(_write_down, client_factory=client_factory, group=group, batch=batch))
    client = client_factory()
    client.hset(recovery_key(group), DECLARED, batch)
    write_key_value(kpis, client_factory)
    write_key_value(offsets, client_factory)
    _withdraw(client, group)


def finish_delivery(spark: SparkSession, client_factory: Callable[[], Any], group: str) -> bool:
    """Set the values of a batch whose delivery was cut short again; tells whether there was one."""
    client = client_factory()
    batch = client.hget(recovery_key(group), DECLARED)
    batch = batch.decode() if isinstance(batch, bytes) else batch
    if batch:
        for part in ("kpis", "offsets"):
            again = partial(_set_again, client_factory=client_factory, group=group, batch=batch, part=part)
            spark.range(SHARES).foreachPartition(again)
    _withdraw(client, group)
    return bool(batch)


def _text(value: Any) -> str:
    return value.decode() if isinstance(value, bytes) else str(value)


def _read_keys(batches: Iterator[pd.DataFrame], client_factory: Callable[[], Any]) -> Iterator[pd.DataFrame]:
    client = client_factory()
    for keys in batches:
        for key in keys["key"]:
            if _text(client.type(key)) == "zset":
                rows = [("zset", key, _text(member), repr(score)) for member, score in client.zscan_iter(key)]
            else:
                rows = [("hash", key, _text(name), _text(value)) for name, value in client.hscan_iter(key)]
            yield pd.DataFrame(rows, columns=["kind", "key", "field", "value"])


def read_key_value(spark: SparkSession, client_factory: Callable[[], Any], group: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(kind, key, field, value)`` of all KPIs and the group's offsets in the key-value store.

    Keys, a handful a day, are listed by the driver; tasks read their fields.  The client also offers
    redis-py's ``scan_iter``, ``zscan_iter`` and ``type``.
    """
    client = client_factory()
    keys = [(_text(key),) for pattern in (f"{prefix}:*", f"*-{group}") for key in client.scan_iter(match=pattern)]
    listed = spark.createDataFrame(keys, "key string").distinct()
    rows = listed.mapInPandas(partial(_read_keys, client_factory=client_factory), "kind string, key string, field string, value string")
    return rows.withColumn("value", F.col("value").cast("decimal(38,4)"))
