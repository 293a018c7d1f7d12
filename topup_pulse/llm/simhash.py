"""Near-duplicate documents by SimHash, with candidates filtered by the pigeonring principle.

Near copies share most of their shingles, so their fingerprints differ in few bits.  Lay the 64
bits on a ring of five segments.  If two fingerprints differ in at most four bits, then from some
segment on, every chain of ``n`` consecutive segments differs in at most ``4 * n / 5`` bits: none
in the first, one in the first two, and so on.  Chains of two are looked up by key, longer ones
checked on the pairs found, and only what is left has its whole distance taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.components import connected_components
from topup_pulse.llm.samples import stored
from topup_pulse.llm.texts import text_bytes

#: Seed of the shingles' XXH64.
SEED = 42
#: First bit and width of the ring's segments.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: By distance, SQL for the masks that flip up to half as many bits.
_FLIPS = {
    0: "array(0L)",
    2: "concat(array(0L), transform(sequence(0, 63), i -> shiftleft(1L, i)))",
    4: """concat(array(0L), flatten(transform(sequence(0, 63), i -> transform(sequence(i + 1, 64),
          j -> shiftleft(1L, i) ^ if(j < 64, shiftleft(1L, j), 0L)))))""",
}
#: A look-up key with more fingerprints than this is crowded, and its fingerprints meet at midpoints.
CROWD = 1000


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included; zero without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        spans = zip(starts[: 1 - words].tolist() if words > 1 else starts.tolist(), ends[words - 1 :].tolist())
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = np.array(hashes[start : start + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(documents: DataFrame, words: int, output: str = "fingerprint") -> DataFrame:
    """``documents`` with the SimHash of the whole ``text`` as a 64-bit integer in column ``output``."""

    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, words) for t in text_bytes(text)], pa.int64())

    return documents.withColumn(output, simhash("text"))


def _segment(bits: Column, place: int) -> Column:
    first, width = SEGMENTS[place % len(SEGMENTS)]
    return F.shiftrightunsigned(bits, first).bitwiseAND((1 << width) - 1)


def _key(place: int, first: Column, second: Column) -> Column:
    return F.lit(place).cast("long") * (1 << 26) + first * (1 << 13) + second


def _own_keys(bits: Column) -> Column:
    """One key for each chain of two segments."""
    return F.array(*(_key(i, _segment(bits, i), _segment(bits, i + 1)) for i in range(len(SEGMENTS))))


def _near_keys(bits: Column) -> Column:
    """The keys of all chains of two whose first segment is equal and whose second differs in one bit at most."""
    keys = []
    for i in range(len(SEGMENTS)):
        width = SEGMENTS[(i + 1) % len(SEGMENTS)][1]
        first, second = _segment(bits, i), _segment(bits, i + 1)
        keys += [_key(i, first, second.bitwiseXOR(F.lit(flip).cast("long"))) for flip in (0, *(1 << b for b in range(width)))]
    return F.array(*keys)


def _first_viable(difference: Column, most: int) -> Column:
    """The first segment from which every chain stays within its share of ``most`` bits; null if there is none."""
    apart = [F.bit_count(_segment(difference, i)) for i in range(len(SEGMENTS))]
    chosen = F.lit(None).cast("long")
    for start in reversed(range(len(SEGMENTS))):
        total, viable = F.lit(0), F.lit(True)
        for length in range(1, len(SEGMENTS) + 1):
            total = total + apart[(start + length - 1) % len(SEGMENTS)]
            viable = viable & (total <= most * length // len(SEGMENTS))
        chosen = F.when(viable, F.lit(start).cast("long")).otherwise(chosen)
    return chosen


def _midpoint_links(crowded: DataFrame, most: int) -> DataFrame:
    """Links of fingerprints that differ in ``most`` bits at most, without comparing any two.

    Two fingerprints are that close exactly if some value lies within half of ``most`` of both.
    Each fingerprint names the values around it, 2,081 for a distance of four, and each value
    links its fingerprints to the smallest of them.
    """
    around = crowded.select("node", F.explode(F.expr(_FLIPS[most])).alias("flip"), "bits")
    around = around.select("node", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits"))
    lowest = around.groupBy("bits").agg(F.min("node").alias("low"))
    return around.join(lowest, "bits").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()


def near_links(fingerprints: DataFrame, most: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``most`` bits of each other.

    ``fingerprints`` holds distinct 64-bit ``bits``, each with its integer ``node``.  Keys shared by
    up to ``crowd`` fingerprints give their close pairs.  In crowded keys, such as a page with
    thousands of slightly different copies, fingerprints are linked through the values between them
    instead, so that the work grows with the fingerprints and not with their pairs.
    """
    if most not in _FLIPS:
        raise ValueError(f"the ring of segments serves distances of {', '.join(map(str, _FLIPS))} bits, not {most}")
    own = fingerprints.select("node", "bits", F.explode(_own_keys(F.col("bits"))).alias("key"))
    near = fingerprints.select("node", "bits", F.explode(_near_keys(F.col("bits"))).alias("key"))
    crowded_keys = stored(own.groupBy("key").count().where(F.col("count") > crowd).select("key"), "crowded-keys")

    left = near.select(F.col("node").alias("a"), F.col("bits").alias("a_bits"), "key")
    right = own.join(crowded_keys, "key", "left_anti").select(F.col("node").alias("b"), F.col("bits").alias("b_bits"), F.col("key").alias("b_key"))
    difference = F.col("a_bits").bitwiseXOR(F.col("b_bits"))
    close = (
        (F.col("key") == F.col("b_key"))
        & (F.col("a") > F.col("b"))
        & (_first_viable(difference, most) == F.shiftrightunsigned("key", 26))
        & (F.bit_count(difference) <= most)
    )
    pairs = left.join(right, close).select("a", "b")

    crowded = own.unionAll(near).join(crowded_keys, "key", "left_semi").select("node", "bits").distinct()
    return pairs.unionAll(_midpoint_links(crowded, most))


def near_duplicates(documents: DataFrame, *, words: int = 4, most: int = 4, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over links, itself included.
    Exact copies and equal fingerprints are one node, however many there are.  Texts without words,
    null among them, have fingerprint zero and are linked like any other.  Rows with a null
    ``doc_id`` are left out; a repeated ``doc_id`` keeps its rows.
    """
    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    prints = stored(add_fingerprints(known, words, "bits").select("doc_id", "bits"), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    reached = connected_components(near_links(nodes, most, crowd))
    named = nodes.join(reached, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")
