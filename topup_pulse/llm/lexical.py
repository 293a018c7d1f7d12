"""Ranked lexical search with exact top results, stopped early by the Best Position Algorithm.

Documents are dealt into shards.  In a shard every query term has a list of its documents, highest
impact first.  The lists are read side by side.  A document met in one list is looked up in all
others at once, which also marks its positions there.  A list's best position is the end of its
unbroken run of marked positions; no document that is still unseen can score more than the impacts
at the best positions add up to, so a shard is done once that sum is below its last ranked score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topup_pulse.llm.samples import stored
from topup_pulse.llm.texts import text_bytes, word_lists

#: Documents in a shard, and bytes of query text searched for in one pass over the documents.
SHARD_ROWS, BLOCK_BYTES = 1 << 14, 8 << 20
#: Positions read from each list before the stop is tested again.
STRIDE = 64
#: Constants of the score: a term's saturation, and the share of it that grows with a document's length.
SATURATION, FIXED, BY_LENGTH = 20, 50, 50


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in the whole text."""
    counts: Counter[bytes] = Counter()
    for words in word_lists(text):
        counts.update(words)
    return counts


class ImpactLists:
    """The impact lists of one shard's documents, and each document's places in them."""

    def __init__(self, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int, documents: int) -> None:
        order = np.lexsort((-impact, term))
        self.owner, self.impact = owner[order], impact[order]
        self.ends = np.searchsorted(term[order], np.arange(terms + 1))
        by_owner = np.argsort(self.owner, kind="stable")
        self.places, self.place_terms = by_owner, term[order][by_owner]
        self.starts = np.searchsorted(self.owner[by_owner], np.arange(documents + 1))

    def _places_of(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of some documents, and which of the documents each belongs to."""
        first, count = self.starts[documents], np.diff(self.starts)[documents]
        which = np.repeat(np.arange(len(documents)), count)
        return np.arange(len(which)) - np.repeat(np.cumsum(count) - count - first, count), which

    def best(self, terms: np.ndarray, most: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` documents with the highest summed impact of ``terms``, and their scores; ties go to the smaller id."""
        wanted = np.zeros(len(self.ends) - 1, bool)
        wanted[terms] = True
        starts, ends = self.ends[terms], self.ends[terms + 1]
        marked = np.zeros(len(self.owner), bool)
        seen = np.zeros(len(self.starts) - 1, bool)
        position = starts.copy()
        kept, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth = 0
        while True:
            reads = [self.owner[a + depth : min(a + depth + STRIDE, b)] for a, b in zip(starts, ends) if a + depth < b]
            if not reads:
                return kept, scores
            depth += STRIDE
            new = np.unique(np.concatenate(reads))
            new = new[~seen[new]]
            seen[new] = True
            entries, which = self._places_of(new)
            asked = wanted[self.place_terms[entries]]
            entries, which = self.places[entries[asked]], which[asked]
            marked[entries] = True
            score = np.zeros(len(new), np.int64)
            np.add.at(score, which, self.impact[entries])
            kept, scores = np.concatenate([kept, new]), np.concatenate([scores, score])
            order = np.lexsort((ids[kept], -scores))[:most]
            kept, scores = kept[order], scores[order]
            threshold = 0
            for i, end in enumerate(ends):
                while position[i] < end:
                    window = marked[position[i] : min(position[i] + 4 * STRIDE, end)]
                    run = len(window) if window.all() else int(window.argmin())
                    position[i] += run
                    if run < len(window):
                        break
                if position[i] < end:
                    threshold += int(self.impact[position[i] - 1])
            if len(kept) == most and scores[-1] > threshold:
                return kept, scores


def _query_blocks(queries: DataFrame, item: str) -> Iterator[dict[object, set[bytes]]]:
    """The terms of each item, a bounded number of bytes at a time."""
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64(item), F.lit(blocks)) == block).select(item, "text").collect()
        terms: dict[object, set[bytes]] = {}
        for name, text in rows:
            terms.setdefault(name, set()).update(term_counts((text or "").encode()))
        yield terms


def _term_table(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: each document's length in terms and its counts of the numbered ones."""

    @F.arrow_udf("struct<n: long, terms: array<int>, counts: array<long>>")
    def count(text: pa.Array) -> pa.Array:
        sizes, terms, counts = [], [], []
        for t in text_bytes(text):
            found = term_counts(t)
            known = found.keys() & numbers.keys()
            sizes.append(found.total())
            terms.append([numbers[w] for w in known])
            counts.append([found[w] for w in known])
        columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n", "terms", "counts"])

    return documents.select("doc_id", F.inline(F.array(count("text"))))


def _search_block(documents: DataFrame, items: dict[object, set[bytes]], most: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of each shard, by the items' places in ``items``."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    lists = [np.array(sorted(numbers[t] for t in terms), np.int64) for terms in items.values()]
    table = stored(_term_table(documents, numbers), "document-terms")
    rows, known, total = table.agg(F.count("*"), F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, held in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * known + 2) / (2 * held + 1)))
    shards = max(1, rows // SHARD_ROWS)

    def rank(shard: pa.Table) -> pa.Table:
        ids, sizes = shard["doc_id"].to_numpy(), shard["n"].to_numpy()
        held = shard["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
        term, count = held.flatten().to_numpy(), shard["counts"].combine_chunks().flatten().to_numpy()
        length = FIXED + BY_LENGTH * sizes * known // total
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + SATURATION * length[owner]))
        counts = impact > 0
        index = ImpactLists(owner[counts], term[counts], impact[counts], len(weights), len(ids))
        found = [index.best(terms, most, ids) for terms in lists]
        query = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        best, scores = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        return pa.table({"query": query, "doc_id": ids[best], "score": scores})

    used = table.where(F.size("terms") > 0).withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    # A given number of partitions: ranking takes long for its few bytes, by which Spark would else join partitions.
    return used.repartition(2 * shards, "shard").groupBy("shard").applyInArrow(rank, "query long, doc_id long, score long")


def search_text(documents: DataFrame, queries: DataFrame, *, item: str = "item_id", most: int = 50) -> DataFrame:
    """``(item, rank, doc_id, score)``: the ``most`` highest-scoring documents of each query, ties by ``doc_id``.

    A document scores by how often it holds a query's distinct terms, rare terms weighing more and
    long documents less; scores are whole numbers and only those above 0 are listed.  All documents
    count, and the result is that of scoring each of them.  Null and empty texts have no terms, and rows
    without a ``doc_id`` are left out.  Rows of ``queries`` that share an item are one query.
    """
    documents = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    spark, kind = documents.sparkSession, queries.schema[item].dataType.simpleString()
    found = spark.createDataFrame([], f"{item} {kind}, doc_id long, score long")
    for items in _query_blocks(queries, item):
        names = spark.createDataFrame(list(enumerate(items)), f"query long, {item} {kind}")
        found = found.unionByName(_search_block(documents, items, most).join(names, "query").drop("query"))
    rank = F.row_number().over(Window.partitionBy(item).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select(item, "rank", "doc_id", "score")
