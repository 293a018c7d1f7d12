"""Approximate nearest neighbours by multi-index hashing.

A rotation learned from a sample turns each vector into a binary code whose Hamming distances follow
the angles between vectors.  Codes are cut into bytes, and each byte position has its own index.  If
two codes differ in at most ``r`` bits, then in some byte they differ in at most ``r / bytes``, so
probing the near values of every byte finds all codes within the radius.  Those are ranked again by
the inner product of the original vectors.  Where a block of vectors has too few codes within a
query's radius, as for a vector far from all clusters, the query is compared with the whole block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topup_pulse.llm.samples import sample_by_key, stored

#: Rows that the rotation and the radius are learned from, at most, and queries that test the radius.
SAMPLE_ROWS, TEST_QUERIES = 8192, 200
#: Vectors and queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 16384, 2048
#: By distance, the byte values in order; entry ``v ^ near`` is a value near ``v``.
_BY_DISTANCE = np.argsort(np.bitwise_count(np.arange(256, dtype=np.uint8)), kind="stable").astype(np.uint8)
_WITHIN = np.cumsum([math.comb(8, d) for d in range(9)])


@dataclass(frozen=True)
class Coder:
    """Learned rotations, one for each group of code bits, and the radius that holds the neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def _learned_rotation(x: np.ndarray, bits: int, rounds: int = 20) -> np.ndarray:
    """Principal directions, rotated until the signs of the rotated vectors are close to the vectors."""
    _, _, directions = np.linalg.svd(x, full_matrices=False)
    draw = np.random.default_rng(0)
    rotations = []
    while sum(r.shape[1] for r in rotations) < bits:
        projected = x @ directions.T
        turn = np.linalg.qr(draw.standard_normal((projected.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (left @ right).T
        rotations.append(directions.T @ turn)
    return np.hstack(rotations)[:, :bits]


def fit_coder(sample: np.ndarray, *, bits: int = 256, neighbours: int = 20, recall: float = 0.97) -> Coder:
    """Learn the code from sampled vectors, and the radius that holds ``recall`` of their neighbours.

    In the whole table neighbours are nearer than in a sample, so the radius then holds more of them.
    """
    if len(sample) < 2:
        return Coder(np.zeros(sample.shape[1]), np.eye(sample.shape[1], 8), 8)
    centre = np.zeros(sample.shape[1])
    coder = Coder(centre, _learned_rotation(sample, bits), 0)
    codes = coder.codes(sample)
    step = max(1, len(sample) // TEST_QUERIES)
    distances = []
    for query in range(0, len(sample), step):
        score = sample @ sample[query]
        score[query] = -np.inf
        nearest = np.argsort(-score)[: min(neighbours, len(sample) - 1)]
        distances.append(np.bitwise_count(codes[nearest] ^ codes[query]).sum(1))
    return Coder(centre, coder.rotation, int(np.quantile(np.concatenate(distances), recall)))


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as 64-bit words, filled up with zeros, so that distances take few steps."""
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(np.uint64)


class ByteIndexes:
    """For each byte position of the codes, the rows that hold each value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.words = _words(codes)
        self.rows = np.argsort(codes, axis=0, kind="stable").astype(np.int32)
        self.starts = np.array([np.searchsorted(codes[self.rows[:, p], p], np.arange(257)) for p in range(codes.shape[1])])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in ``radius`` bits at most."""
        share = radius // self.codes.shape[1]
        seen = np.zeros(len(self.codes), bool)
        for position, value in enumerate(code):
            # Once half of the rows are candidates, checking the others too is cheaper than probing on.
            if share >= 8 or 2 * np.count_nonzero(seen) > len(seen):
                seen[:] = True
                break
            for near in value ^ _BY_DISTANCE[: _WITHIN[share]]:
                seen[self.rows[self.starts[position, near] : self.starts[position, int(near) + 1], position]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.words[found] ^ _words(code[None])).sum(1, dtype=np.int64) <= radius]


def search(vectors: DataFrame, queries: DataFrame, *, neighbours: int = 20, bits: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows of ``vectors`` for each row of ``queries``.

    Both have an integer ``vec_id`` and ``embedding``, an array of numbers.  Nearness is the inner
    product in double precision, ties go to the smaller id, and a row is never its own neighbour.
    Vectors that are null, all zero, or hold a null or a number that is not finite take no part, nor
    do vectors of another length than the most.  Every vector is indexed, and every query is
    compared with every block of vectors; the coder alone is fitted on a sample.  Every query gets
    ``neighbours`` rows, or all candidates if there are fewer.
    """
    usable = _usable(vectors)
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == length["n"])
    asked = _usable(queries).where(F.size("embedding") == length["n"])
    sample = np.array([r[0] for r in sample_by_key(usable, "vec_id", SAMPLE_ROWS).select("embedding").collect()])
    coder = fit_coder(sample, bits=bits, neighbours=neighbours)

    vector_blocks, query_blocks = max(1, usable.count() // BLOCK_ROWS), max(1, asked.count() // BLOCK_QUERIES)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A given number of partitions: comparing takes long for its few bytes, by which Spark would else join partitions.
    tasks = 2 * vector_blocks * query_blocks
    stock = usable.withColumns({"v": block(vector_blocks), "q": every(query_blocks)}).repartition(tasks, "v", "q")
    asked = asked.withColumns({"q": block(query_blocks), "v": every(vector_blocks)}).repartition(tasks, "v", "q")

    def compare(stock: pa.Table, asked: pa.Table) -> pa.Table:
        rows = _matrix(stock), _matrix(asked)
        ids, query_ids = stock["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        found: list[tuple[np.ndarray, ...]] = []
        if len(ids) and len(query_ids):
            index, codes = ByteIndexes(coder.codes(rows[0])), coder.codes(rows[1])
            for query_id, query, code in zip(query_ids, rows[1], codes):
                near = index.within(code, coder.radius)
                near = near[ids[near] != query_id]
                if len(near) < neighbours:
                    near = np.flatnonzero(ids != query_id)
                near, score = _highest(rows[0], near, query, neighbours)
                best = np.lexsort((ids[near], -score))[:neighbours]
                found.append((np.full(len(best), query_id), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    pairs = asked.groupBy("v", "q")
    nearest = stock.groupBy("v", "q").cogroup(pairs).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _highest(rows: np.ndarray, near: np.ndarray, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the rows ``near`` that may be among the ``most`` nearest, with their inner products.

    A matrix product adds up equal rows in different orders.  It only chooses here; the scores are
    summed in one order, so that equal vectors tie.
    """
    if len(near) > most:
        rough = rows[near] @ query
        doubt = 1e-12 * np.abs(rows[near]).max() * np.abs(query).sum()
        near = near[rough >= np.partition(rough, -most)[-most] - doubt]
    return near, (rows[near] * query).sum(1)


def _usable(vectors: DataFrame) -> DataFrame:
    numbers = F.col("embedding").cast("array<double>")
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(numbers, lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long"), numbers.alias("embedding")).where(F.col("vec_id").isNotNull() & fine)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1) if table.num_rows else flat.reshape(0, 1)
