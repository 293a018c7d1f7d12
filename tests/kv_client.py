"""A key-value client over a SQLite file that stands in for a store server in the tests."""

import fnmatch
import sqlite3
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileClient:
    """redis-py's calls; with ``refuse`` it fails on writes to keys that match, as a crash there would."""

    def __init__(self, path, refuse=None):
        self.con = sqlite3.connect(path, timeout=60, isolation_level=None)
        self.con.execute("CREATE TABLE IF NOT EXISTS kv (kind, key, field, value, PRIMARY KEY (key, field))")
        self.refuse = refuse

    def pipeline(self, transaction=False):
        return self

    def execute(self):
        pass

    def _set(self, kind, key, field, value):
        if self.refuse and fnmatch.fnmatchcase(key, self.refuse):
            raise RuntimeError("made-up crash")
        self.con.execute("INSERT OR REPLACE INTO kv VALUES (?, ?, ?, ?)", (kind, key, field, value))

    def hset(self, key, field, value):
        self._set("hash", key, field, value)

    def zadd(self, key, scores):
        for member, score in scores.items():
            self._set("zset", key, member, score)

    def hget(self, key, field):
        found = self.con.execute("SELECT value FROM kv WHERE key = ? AND field = ?", (key, field)).fetchone()
        return found and found[0]

    def delete(self, key):
        self.con.execute("DELETE FROM kv WHERE key = ?", (key,))

    def type(self, key):
        return self.con.execute("SELECT kind FROM kv WHERE key = ?", (key,)).fetchone()[0]

    def scan_iter(self, match):
        return [key for key, in self.con.execute("SELECT DISTINCT key FROM kv") if fnmatch.fnmatchcase(key, match)]

    def hscan_iter(self, key):
        return self.con.execute("SELECT field, value FROM kv WHERE key = ?", (key,)).fetchall()

    zscan_iter = hscan_iter
