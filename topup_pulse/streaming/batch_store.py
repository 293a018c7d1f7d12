"""Per-batch outputs of a stream, written so that a replayed batch overwrites itself.

Layout under ``root``::

    <name>/batch_id=N/             any payload of batch N (per-batch sums, rows)
    commits/after=K/N.json         manifest of batch N, written last and at once
    <name>_chunks/chunk=K/         payload of many committed batches, up to batch K
    compactions/K.json             the chunks that hold everything up to batch K

A manifest names the payloads of its batch and the offsets that it took from each partition.
Readers use what manifests name, so a batch counts as a whole or not at all.

Compaction folds the batches since the previous one into a chunk per payload (sums are
summed again, intervals of offsets are joined).  Chunks are merged in levels: every tenth chunk
of a level takes the nine before it along into the next level.  A two-second trigger
makes 43,200 batches a day, yet after years a reader opens a few dozen folders.
A compaction that stops before its manifest is ignored and redone, so it is idempotent
like the batches.  Folders whose rows a later chunk holds are no longer read; they can
be deleted while the stream is stopped.

A batch may meet copies of messages that an earlier batch already took.  The driver knows the
next offset of every partition, so a batch that only moves forward needs no look-up.  Others are
compared with the intervals of offsets taken before: one row per partition and gap, however many
messages there were.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topup_pulse.operators import intervals
from topup_pulse.streaming.manifests import Manifests

INTERVAL_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)
RANGE_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), *INTERVAL_SCHEMA.fields, T.StructField("messages", T.LongType())])

# Chunks of one level that are merged into one of the next.
CHUNKS_PER_LEVEL = 10

# Payloads with a day are stored in one folder for each of this many groups of days.
DAY_GROUPS = 256


def day_group(day: Column | str = "day") -> Column:
    """The folder of a day's rows.  A day may be any text, so days are dealt into a fixed number of groups."""
    return (F.crc32(F.coalesce(day, F.lit(""))) % DAY_GROUPS).cast("int")


class BatchStore:
    """Idempotent per-batch storage for one stream, tied to that stream's checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Manifests of the batches committed after the last compaction, the level of each chunk by its
        # last batch, and the offset after the last message taken from each partition.
        self.manifests: dict[int, dict] = {}
        self.levels: dict[int, int] = {}
        self.ends: dict[tuple[str, int], int] = {}
        self.compaction: dict = {}

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def initialise(self) -> None:
        """Load the chunks and the committed batches of an earlier run of the same stream, if any."""
        self.levels, self.manifests, self.ends, self.compaction = {}, {}, {}, {}
        compactions = Manifests(self.spark, self.path("compactions"))
        if done := compactions.numbers():
            last = self.compaction = compactions.read(done[-1])
            self.levels = {int(chunk): level for chunk, level in last["levels"].items()}
            self.ends = {(topic, partition): end for topic, partition, end in last["ends"]}
        commits = self._commits()
        for batch_id in commits.numbers():
            self._take(batch_id, commits.read(batch_id))

    def _commits(self) -> Manifests:
        return Manifests(self.spark, f"{self.path('commits')}/after={self.compacted_upto}")

    def _take(self, batch_id: int, manifest: dict) -> None:
        self.manifests[batch_id] = manifest
        for topic, partition, _, until, _ in manifest["ranges"]:
            self.ends[topic, partition] = max(until, self.ends.get((topic, partition), until))

    @property
    def committed(self) -> set[int]:
        """Batches committed after the last compaction."""
        return set(self.manifests)

    @property
    def chunks(self) -> list[int]:
        """The last batch of each chunk in use, in order."""
        return sorted(self.levels)

    @property
    def compacted_upto(self) -> int:
        return max(self.levels, default=-1)

    def is_committed(self, batch_id: int) -> bool:
        return batch_id <= self.compacted_upto or batch_id in self.manifests

    def uncompacted(self) -> list[int]:
        """Committed batches after the last compaction, in order."""
        return sorted(self.manifests)

    def overlaps(self, ranges: list[Row]) -> bool:
        """Whether a batch with these offsets may hold messages that earlier batches took."""
        return any(r.from_offset < self.ends.get((r.topic, r.partition), r.from_offset) for r in ranges)

    def taken(self, ranges: list[Row]) -> DataFrame:
        """The intervals of offsets that committed batches took, within ``ranges``."""
        spans = self.spark.createDataFrame([(r.topic, r.partition, r.from_offset, r.until_offset) for r in ranges], INTERVAL_SCHEMA)
        return intervals.merge_intervals(intervals.clip_intervals(self._taken(self.chunks), spans))

    def _taken(self, chunks: list[int]) -> DataFrame:
        """What the given chunks and all uncompacted batches took.

        A range without gaps is an interval by itself; the others' are in the payload ``taken``.
        """
        whole = [tuple(r[:4]) for m in self.manifests.values() for r in m["ranges"] if r[3] - r[2] == r[4]]
        return self._held("taken", INTERVAL_SCHEMA, chunks).unionByName(self.spark.createDataFrame(whole, INTERVAL_SCHEMA))

    def write(self, name: str, df: DataFrame, batch_id: int, by: str | None = None) -> None:
        """Write payload ``name`` of a batch, in one folder for each value of column ``by`` if that is given."""
        writer = df.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(self.path(name, batch_id))

    def commit(self, batch_id: int, ranges: list[Row] = (), payloads: list[str] = (), **more) -> None:
        """Mark batch ``batch_id`` complete, after all its outputs: what it wrote, and what it took."""
        taken = [[r.topic, r.partition, r.from_offset, r.until_offset, r.messages] for r in ranges]
        manifest = {"ranges": taken, "payloads": list(payloads), **more}
        self._commits().write(batch_id, manifest)
        self._take(int(batch_id), manifest)

    def latest(self, name: str, default: Any = None) -> Any:
        """What the last committed batch, or else the last compaction, kept under ``name`` in its manifest."""
        last = self.manifests[max(self.manifests)] if self.manifests else self.compaction
        return last.get(name, default)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Payload ``name`` of all committed batches."""
        return self._held(name, schema, self.chunks)

    def _held(self, name: str, schema: T.StructType, chunks: list[int]) -> DataFrame:
        batches = [self.path(name, i) for i in self.uncompacted() if name in self.manifests[i]["payloads"]]
        folders = [(self.path(name), batches), (f"{self.path(name)}_chunks", [f"{self.path(name)}_chunks/chunk={k}" for k in chunks])]
        rows = [self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames()) for base, paths in folders if paths]
        if not rows:
            return self.spark.createDataFrame([], schema)
        return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])

    def ranges(self) -> DataFrame:
        """The offsets that each committed batch took from each partition."""
        latest = [(i, *r) for i, m in self.manifests.items() for r in m["ranges"]]
        return self._held("ranges", RANGE_SCHEMA, self.chunks).unionByName(self.spark.createDataFrame(latest, RANGE_SCHEMA))

    def compact(self, merges: dict[str, tuple[T.StructType, Callable[[DataFrame], DataFrame], str | None]], **more) -> None:
        """Fold the committed batches since the last compaction, and full levels of chunks, into one chunk per payload.

        ``merges`` maps a payload name to its schema, to the function that merges rows of many
        batches (for example summing per-batch sums), and to the column that has folders of its own.
        Offsets taken are always compacted.  ``more`` is kept in the compaction's manifest.
        """
        batches = self.uncompacted()
        if not batches:
            return
        upto, level, merged = batches[-1], 0, []
        while len(full := [k for k in self.chunks if self.levels[k] == level]) >= CHUNKS_PER_LEVEL - 1:
            merged, level = full + merged, level + 1
        latest = self.spark.createDataFrame([(i, *r) for i, m in self.manifests.items() for r in m["ranges"]], RANGE_SCHEMA)
        tables = {name: (merge(self._held(name, schema, merged)), by) for name, (schema, merge, by) in merges.items()}
        tables["taken"] = intervals.merge_intervals(self._taken(merged)).coalesce(1), None
        tables["ranges"] = self._held("ranges", RANGE_SCHEMA, merged).unionByName(latest), None
        for name, (rows, by) in tables.items():
            writer = rows.write.mode("overwrite")
            (writer.partitionBy(by) if by else writer).parquet(f"{self.path(name)}_chunks/chunk={upto}")
        levels = {k: v for k, v in self.levels.items() if k not in merged} | {upto: level}
        ends = [[*partition, end] for partition, end in self.ends.items()]
        Manifests(self.spark, self.path("compactions")).write(upto, {"levels": levels, "ends": ends, **more})
        self.levels, self.manifests, self.compaction = levels, {}, more
