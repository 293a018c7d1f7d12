"""Near-duplicate documents by SetSketch registers over word shingles.

A register holds the smallest of a document's exponentially distributed shingle hashes on a
logarithmic scale.  Two documents agree in a register about as often as their shingle sets
overlap, and the larger of two registers is the register of the union, so sketches of parts merge.
Bands of registers name candidate pairs, the likelihood of all registers drops those that can't be
similar enough, and the full shingle sets confirm the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.components import connected_components
from topup_pulse.llm.samples import stored
from topup_pulse.llm.texts import SPACED_BYTES, text_bytes, word_lists
from topup_pulse.operators.membership import split_by_keys

#: Registers in a band, and bands.  A pair of similarity 0.85 shares a band but for one time in 10^8.
BAND, BANDS = 8, 48
#: Base of the registers' scale, and rate of the hashes; values stay between 1 and 255 up to 10^9 shingles.
BASE, RATE = 1.3, 20.0
#: A band value of more documents than this is crowded; its documents are compared block by block.
CROWD = 50
#: Documents in a block.
BLOCK = 128
#: Shingles that a task hashes at once.
SLICE = 1 << 15
#: A pair is dropped when its registers are e^20 times likelier at another similarity.
DOUBT = 20.0

_draw = np.random.default_rng(11)
_TURNS = _draw.integers(0, 1 << 32, BAND * BANDS, dtype=np.uint32)
_FACTORS = _draw.integers(0, 1 << 32, BAND * BANDS, dtype=np.uint32) | np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles of ``words`` words.

    Fewer words make one shingle, none make none.  Only A-Z are lower-cased.
    """
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, part), np.uint64, len(part)) for part in word_lists(text, SPACED_BYTES)]
    hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    shingles = np.full(len(hashes) - width + 1, width, np.uint64)
    for place in range(width):
        shingles = _mixed(shingles + hashes[place : place + len(shingles)])
    return np.unique(shingles)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a shingle set, one byte a register; the sketch of a union is the larger of each two."""
    sketch = np.zeros(BAND * BANDS, np.uint8)
    for start in range(0, len(shingles), SLICE):
        part = (shingles[start : start + SLICE] >> np.uint64(32)).astype(np.uint32)
        step = max(1, SLICE // len(part))
        lowest = np.concatenate(
            [((part ^ _TURNS[i : i + step, None]) * _FACTORS[i : i + step, None]).min(1) for i in range(0, len(sketch), step)]
        )
        smallest = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
        sketch = np.maximum(sketch, np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 255).astype(np.uint8))
    return sketch


def _ahead(share: np.ndarray) -> np.ndarray:
    """Chance that a register is larger than its partner, by the share of shingles that only its set has."""
    return -np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def may_be_similar(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, least: float) -> np.ndarray:
    """Whether pairs of sketches, one a row, are likely enough to come from sets of similarity ``least``.

    The likelihood joins the registers that are larger, smaller and equal with the known sizes.
    """
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (a_size / (a_size + b_size))[:, None]
    most = np.minimum(a_size, b_size) / np.maximum(a_size, b_size)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        up, down = _ahead(share - (1 - share) * similarity), _ahead(1 - share - share * similarity)
        tiny = 1e-12
        equal = a.shape[1] - larger - smaller
        return larger * np.log(up + tiny) + smaller * np.log(down + tiny) + equal * np.log(np.maximum(1 - up - down, tiny))

    steps = np.linspace(0, 1, 41)
    anywhere = likelihood(most[:, None] * steps).max(1)
    similar = likelihood(least + np.maximum(most - least, 0)[:, None] * steps).max(1)
    return (most >= least) & (similar >= anywhere - DOUBT)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _sketched(documents: DataFrame, words: int) -> DataFrame:
    """``(doc_id, set_id, size, sketch)`` of every document; ``set_id`` is null without words."""

    @F.arrow_udf("struct<set_id: binary, size: long, sketch: binary>")
    def sketch(text: pa.Array) -> pa.Array:
        ids, sizes, sketches = [], [], []
        for t in text_bytes(text):
            shingles = shingle_set(t, words)
            ids.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            sizes.append(len(shingles))
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        columns = [pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["set_id", "size", "sketch"])

    return documents.select("doc_id", F.inline(F.array(sketch("text"))))


def _likely_pairs(keys: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)`` that share a band value, are not of one crowd, and whose registers allow them to be similar."""

    @F.arrow_udf("boolean")
    def likely(a: pa.Array, b: pa.Array, a_size: pa.Array, b_size: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        sizes = a_size.to_numpy(zero_copy_only=False), b_size.to_numpy(zero_copy_only=False)
        return pa.array(may_be_similar(_matrix(a), _matrix(b), *sizes, least))

    side = lambda name: keys.select("key", F.col("node").alias(name), F.col("crowd").alias(f"{name}_crowd"))
    apart = F.coalesce(F.col("a_crowd") != F.col("b_crowd"), F.lit(True))
    pairs = side("a").join(side("b"), "key").where((F.col("a") < F.col("b")) & apart).select("a", "b").distinct()
    for name in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch")), name)
    return pairs.where(likely("a_sketch", "b_sketch", "a_size", "b_size")).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    for name in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set")), name)
    return pairs.where(similar("a_set", "b_set")).select("a", "b")


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a group, at most one fewer than there are sets.

    Common shingles are counted by products of 0/1 matrices, some thousand shingles at a time.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[shingle] > 1
    number = np.cumsum(held > 1) - 1
    owner, shingle = owner[shared], number[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
        low, high = np.searchsorted(shingle, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[low:high], shingle[low:high] - start] = 1
        both += holds @ holds.T
    size = np.array([len(s) for s in sets])
    near = np.triu(100 * both >= percent * (size[:, None] + size - both), 1)
    low = np.arange(len(sets))
    links = []
    for a, b in zip(*np.nonzero(near)):
        if low[a] != low[b]:
            links.append((int(ids[a]), int(ids[b])))
            low[low == low[b]] = low[a]
    return links


def _links_in_crowds(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of each crowd ``(node, component)``, every two blocks of it compared once."""
    blocks = crowds.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = crowds.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.select("component", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("component", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        links = links_within(group["node"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return placed.join(sets, "node").groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_sets(documents: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents are linked when their sets of distinct shingles of ``words`` words have at least
    ``percent`` hundredths of their union in common; ``component_id`` is the smallest ``doc_id`` that a
    document reaches over links, itself included.  Documents with equal sets are one node, however
    many there are.  Null, empty and blank texts have no shingles and are linked with nothing.  Rows
    with a null ``doc_id`` are left out; a repeated ``doc_id`` keeps its rows, and its texts, if they differ,
    may be taken for one document's.
    """
    known = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    sketches = stored(_sketched(known, words), "sketches")
    nodes = sketches.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.max("size").alias("size"), F.max("sketch").alias("sketch"))
    nodes = stored(nodes, "sketch-nodes")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * BAND + 1, F.lit(BAND))))
    keys = stored(nodes.select("node", F.explode(bands).alias("key")), "bands")
    counts = keys.groupBy("key").count()
    several = keys.join(counts.where("count > 1"), "key")
    several = stored(several, "shared-bands")

    crowded = several.where(F.col("count") > CROWD)
    lowest = crowded.groupBy("key").agg(F.min("node").alias("low"))
    crowds = stored(connected_components(crowded.join(lowest, "key").select(F.col("node").alias("a"), F.col("low").alias("b"))), "crowds")
    uncrowded = several.where(F.col("count") <= CROWD).join(crowds.withColumnRenamed("component", "crowd"), "node", "left")
    pairs = stored(_likely_pairs(uncrowded, nodes, percent / 100), "likely-pairs")

    @F.arrow_udf("binary")
    def shingles(text: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t, words).tobytes() for t in text_bytes(text)], pa.binary())

    asked = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).unionAll(crowds.select("node")).distinct()
    asked = stored(asked, "compared-documents")
    compared = split_by_keys(known, asked, "doc_id")[0].join(asked, "doc_id", "left_semi")
    sets = compared.select(F.col("doc_id").alias("node"), shingles("text").alias("shingles"))
    # Blank texts are left out of the written table, not before: Spark would then hash all texts ahead of the join.
    sets = stored(sets, "shingle-sets").where(F.length("shingles") > 0)
    links = _confirmed(pairs, sets, percent).unionAll(_links_in_crowds(crowds, sets, percent))
    reached = connected_components(links)
    named = nodes.join(reached, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    found = sketches.join(named, "set_id", "left")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
