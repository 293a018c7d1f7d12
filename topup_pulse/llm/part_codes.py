"""Compression of vectors to short codes: each part of a vector is replaced by its nearest codebook entry.

Distinct parts are read in lexicographic order, as a depth-first walk through the trie of their
numbers.  Distances to all codebook entries are added up dimension by dimension along the path, so
parts that begin alike share the sums of their common beginning.  A leaf takes the nearest entry and
adds its part, weighted by how often it occurs, to that entry's next position.  All arithmetic is in
whole numbers, so results don't depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.samples import stored

#: Steps into which the unit length is cut.
STEPS = 1024
#: Leaves of the trie whose distances a task holds at once.
LEAVES = 512
#: Numbers beyond this would overflow the sums of their squares.
LARGEST = 1 << 25


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest codebook entry, the first of equally near ones, and its squared distance.

    ``parts`` should be in lexicographic order: any order gives the same result, but shares less.
    """
    count, width = parts.shape
    # The first dimension in which a part leaves the path of the one before it.
    leaves = np.full(count, width)
    if count:
        differs = parts[1:] != parts[:-1]
        leaves[1:] = np.where(differs.any(1), differs.argmax(1), width)
        leaves[0] = 0
    path = np.zeros((width + 1, len(codebook)), np.int64)
    entry, distance = np.empty(count, np.int64), np.empty(count, np.int64)
    for start in range(0, count, LEAVES):
        rows, fresh = parts[start : start + LEAVES], leaves[start : start + LEAVES]
        above, at = path[:1], np.zeros(len(rows), np.int64)
        for depth in range(width):
            new = fresh <= depth
            # A level holds the node that the last block ended on, then each new one.
            level = np.concatenate([path[depth + 1 : depth + 2], above[at[new]] + (codebook[:, depth] - rows[new, depth, None]) ** 2])
            above, at = level, np.cumsum(new)
            path[depth + 1] = level[at[-1]]
        chosen = above.argmin(1)
        entry[start : start + LEAVES] = chosen[at]
        distance[start : start + LEAVES] = above[np.arange(len(above)), chosen][at]
    return entry, distance


def _whole_parts(vectors: DataFrame, parts: int) -> DataFrame:
    """Usable rows with ``whole``, their numbers in whole steps."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.when(F.exists("whole", lambda x: F.abs(x) > LARGEST), F.raise_error(F.lit(f"a number is beyond {LARGEST // STEPS}"))).otherwise(F.col("whole"))
    usable = vectors.where(fine & F.col("vec_id").isNotNull()).select("vec_id", "label", whole.alias("whole"))
    return usable.where((F.size("whole") > 0) & (F.size("whole") % parts == 0)).withColumn("whole", fits)


def _numbers(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _moved(distinct: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries moved to the mean, rounded down, of the parts nearest to them."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            place, weight, numbers = batch["place"].to_numpy(), batch["count"].to_numpy(), _numbers(batch["part"], len(batch))
            for p in np.unique(place):
                mine = place == p
                nearest, _ = nearest_entries(numbers[mine], codebooks[p])
                np.add.at(counts[p], nearest, weight[mine])
                np.add.at(sums[p], nearest, numbers[mine] * weight[mine, None])
        place, entry = np.nonzero(counts)
        lists = pa.array(list(sums[place, entry]), pa.list_(pa.int64()))
        yield pa.record_batch({"place": place, "entry": entry, "count": counts[place, entry], "sums": lists})

    added = distinct.mapInArrow(add_up, "place long, entry long, count long, sums array<long>")
    totals = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]
    moved = codebooks.copy()
    for place, entry, count, *sums in added.groupBy("place", "entry").agg(F.sum("count"), *totals).collect():
        moved[place, entry] = np.array(sums) // count
    return moved


def learn_codebooks(whole: DataFrame, *, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, position) that start as the parts of the smallest ids and move ``rounds`` times."""
    first = whole.orderBy("vec_id", "whole").select("whole").limit(entries).collect()
    codebooks = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = codebooks.shape[2]
    places = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.struct(p.cast("long").alias("place"), F.slice("whole", p * width + 1, width).alias("part")))
    distinct = whole.select(F.inline(places)).groupBy("place", "part").count()
    distinct = stored(distinct.repartitionByRange("place", "part").sortWithinPartitions("place", "part"), "distinct-parts")
    for _ in range(rounds):
        codebooks = _moved(distinct, codebooks)
    return codebooks


def compress(vectors: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` for every usable vector, and the codebooks that decode ``code``.

    ``code`` holds the index of the nearest entry for each of the ``parts`` equal parts of ``embedding``, and
    ``error`` the summed squared distances, in steps of 1/1024.  Vectors that are null, empty, or hold a
    null or a number that is not finite are left out, as are those that can't be cut into equal
    parts.  All others must have one length, and numbers within 32,768 of zero; else the job fails.
    Repeated vectors, ids and labels keep their rows.  An empty table gives empty codebooks.
    """
    whole = stored(_whole_parts(vectors, parts), "whole-vectors")
    if whole.isEmpty():
        return whole.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    codebooks = learn_codebooks(whole, parts=parts, entries=entries, rounds=rounds)

    @F.arrow_udf("struct<code: array<int>, error: long>")
    def encode(vector: pa.Array) -> pa.Array:
        numbers = _numbers(vector, len(vector)).reshape(len(vector), parts, -1)
        code, error = np.empty((len(numbers), parts), np.int32), np.zeros(len(numbers), np.int64)
        for p in range(parts):
            distinct, which = np.unique(numbers[:, p], axis=0, return_inverse=True)
            nearest, distance = nearest_entries(distinct, codebooks[p])
            code[:, p], error = nearest[which], error + distance[which]
        return pa.StructArray.from_arrays([pa.array(list(code), pa.list_(pa.int32())), pa.array(error)], ["code", "error"])

    return whole.select("vec_id", "label", F.inline(F.array(encode("whole")))), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers by part, entry and position, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
