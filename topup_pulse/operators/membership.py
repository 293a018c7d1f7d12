"""A small filter that tells which rows may have one of many keys, so that only those are shuffled.

Keys are hashed to the bits of a table with at most ``WORDS`` rows, which every task gets whatever the
number of keys.  A row whose bit is unset has none of the keys for certain.  A row whose bit is set
usually has one; an ordinary join among such rows gives the exact answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the filter, 64 keys' bits each: 16 million bits in a few megabytes.
WORDS = 1 << 18


def _bit(columns: tuple[str, ...]) -> tuple[Column, Column]:
    """The filter row of a key, and the key's bit there."""
    hashed = F.xxhash64(*columns)
    return F.pmod(F.shiftright(hashed, 6), F.lit(WORDS)), F.expr(f"shiftleft(1L, cast(xxhash64({', '.join(f'`{c}`' for c in columns)}) & 63 as int))")


def split_by_keys(rows: DataFrame, keys: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have one of ``keys`` in ``columns``, and all others, which have none for certain.

    Null is a key value like any other.  Rows are neither shuffled nor changed.
    """
    word, bit = _bit(columns)
    bits = keys.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    marked = rows.withColumn("__word", word).join(F.broadcast(bits), "__word", "left")
    possible = F.coalesce(F.col("__bits").bitwiseAND(bit), F.lit(0)) != 0
    return marked.where(possible).select(*rows.columns), marked.where(~possible).select(*rows.columns)
