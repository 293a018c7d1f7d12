"""URL filters: a blocked Bloom filter in front of an exact hash join.

Most URLs are on no list.  A filter of a few megabytes, sent to every task, lets nearly all of them
pass without a shuffle.  Only possible hits are joined with the list itself, which removes the
filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in a block of the filter: one cache line.
WORDS = 8
#: Listed URLs for each block, so about 16 bits a URL.
URLS_PER_BLOCK = 32
#: The filter has this many blocks at most, 4 MB; a longer list only sends more URLs to the join.
MOST_BLOCKS = 1 << 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and query without scheme, ``www.``, default port, closing slash and fragment; null without a host."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(?:80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), query))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One bit in each word of the key's block."""
    drawn = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(63).cast("int")) for i in range(WORDS)]


def bloom_blocks(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter as a table: a row for each block that has keys, with its words ``w0`` to ``w7``."""
    bits = {f"w{i}": bit for i, bit in enumerate(_bits(F.col(key)))}
    placed = keys.select(_block(F.col(key), blocks).alias("block"), *(bit.alias(name) for name, bit in bits.items()))
    return placed.groupBy("block").agg(*(F.bit_or(name).alias(name) for name in bits))


def mark_listed(pages: DataFrame, listed: DataFrame, output: str = "listed") -> DataFrame:
    """``pages`` with true in column ``output`` where the canonical ``url`` is on the list ``listed`` (``url``).

    URLs that are null or have no host are on no list.  Repeated list entries count once, and
    repeated pages keep their rows.  A column that already has the name ``output`` is replaced.
    """
    entries = listed.select(canonical_url(F.col("url")).alias("__url")).where("__url is not null").distinct()
    blocks = min(MOST_BLOCKS, max(1, entries.count() // URLS_PER_BLOCK))
    words = bloom_blocks(entries, "__url", blocks).select(F.struct("*").alias("__filter"))

    keyed = pages.drop(output).withColumn("__url", canonical_url(F.col("url")))
    tested = keyed.join(F.broadcast(words), _block(F.col("__url"), blocks) == F.col("__filter.block"), "left")
    possible = F.col("__filter").isNotNull() & F.col("__url").isNotNull()
    for i, bit in enumerate(_bits(F.col("__url"))):
        possible = possible & (F.col(f"__filter.w{i}").bitwiseAND(bit) != 0)
    possible = F.coalesce(possible, F.lit(False))
    passed = tested.where(~possible).withColumn(output, F.lit(False)).drop("__filter", "__url")
    hits = tested.where(possible).drop("__filter").join(entries.withColumn(output, F.lit(True)), "__url", "left")
    return passed.unionByName(hits.drop("__url").withColumn(output, F.coalesce(output, F.lit(False))))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as struct of ``rule`` and ``verdict``; null if none does.

    A rule ``host/path`` fits its host and all subdomains where the path starts with the rule's.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; without one, listed URLs are blocked and others allowed.
    Columns of these names are replaced.
    """
    marked = mark_listed(pages, listed).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return marked.withColumn("__rule", rule).withColumns(
        {"rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", by_list)}
    ).drop("__rule")
