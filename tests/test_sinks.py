"""Transactional copy into SQLite, idempotent key-value writes and store merges."""

import os
import sqlite3
import sys
import tempfile
from functools import partial

import pytest
from pyspark import cloudpickle
from topup_pulse.sinks.kv_store import apply_changes
from topup_pulse.sinks.landing import land_messages
from topup_pulse.sources.messages import read_messages
from compare import rows_of_spark

# Functions of this module run in Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailingConnection:
    """Wraps a connection and fails on commit, as a crash inside the transaction would."""

    def __init__(self, inner):
        self.inner = inner

    def cursor(self):
        return self.inner.cursor()

    def commit(self):
        raise RuntimeError("made-up failure before commit")

    def rollback(self):
        self.inner.rollback()

    def close(self):
        self.inner.close()


def _failing_connect(path):
    return FailingConnection(sqlite3.connect(path, timeout=60))


def _rows(path):
    with sqlite3.connect(path) as con:
        rows = con.execute("SELECT topic, `partition`, `offset`, word, cnt FROM t_wc ORDER BY 2, 3").fetchall()
        stored = con.execute("SELECT topic, part, `offset`, groupId FROM t_offsets ORDER BY 2").fetchall()
    return rows, stored


class FileClient:
    """A key-value client that records commands in SQLite (stands in for a store server)."""

    def __init__(self, path):
        self.con = sqlite3.connect(path, timeout=60)
        self.commands = []

    def pipeline(self, transaction=False):
        return self

    def hset(self, key, field, value):
        self.commands.append(("hash", key, field, str(value)))

    def zadd(self, key, mapping):
        for member, score in mapping.items():
            self.commands.append(("zset", key, member, str(score)))

    def hdel(self, key, field):
        self.con.execute("DELETE FROM kv WHERE kind = 'hash' AND key = ? AND field = ?", (key, field))

    def execute(self):
        self.con.executemany("INSERT OR REPLACE INTO kv VALUES (?, ?, ?, ?)", self.commands)
        self.con.commit()
        self.commands = []

    def close(self):
        self.con.close()


def _client(path):
    return FileClient(path)


def test_repaired_fields_are_set_and_removed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kv-test-"), "kv.sqlite")
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE kv (kind TEXT, key TEXT, field TEXT, value TEXT, PRIMARY KEY (kind, key, field))")
        con.execute("INSERT INTO kv VALUES ('hash', 'kpi:20181012', 'total', '9'), ('hash', 'kpi:20181012', 'old', '1')")
    changes = spark.sql(
        "SELECT * FROM VALUES ('changed', 'total', 9, 5), ('removed', 'old', 1, NULL), ('added', 'new', NULL, 2) "
        "AS t(change, field, old_value, new_value)"
    ).selectExpr("change", "'hash' AS kind", "'kpi:20181012' AS key", "field", "CAST(new_value AS DECIMAL(38,4)) AS new_value")
    apply_changes(changes, partial(_client, path))
    with sqlite3.connect(path) as con:
        assert con.execute("SELECT field, value FROM kv ORDER BY 1").fetchall() == [("new", "2"), ("total", "5")]


def test_landing_twice_gives_the_same_rows(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="landing-test-"), "landed")
    messages = read_messages(spark, odd)
    land_messages(messages, path)
    first = rows_of_spark(spark.read.parquet(path))
    land_messages(messages, path)
    again = spark.read.parquet(path)
    assert rows_of_spark(again) == first
    assert again.count() == messages.select("topic", "partition", "offset").distinct().count()


def test_landing_checks_the_schema(spark):
    with pytest.raises(ValueError):
        land_messages(spark.createDataFrame([("x",)], "value string"), tempfile.mkdtemp(prefix="landing-test-"))
