"""Ranked lexical search: the best documents for each of a set of queries, by weighted term frequencies.

Documents are first reduced to bags: how often each term of the queries occurs in them. Documents with
equal bags and equal lengths score alike for every query, whether they are copies or merely agree in
those terms. They form a class, found by a hash and confirmed on the bags themselves; each class is
scored once, and only the classes that win are expanded to their members.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import map_batches, text_of
from tierflow.sources.intermediate import discard, store

# Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Queries are answered in blocks of about this many bytes of text, so that a block's terms fit every task.
BLOCK_BYTES = 16 << 20
_ENTRIES = 1 << 21  # products of a class's term and a query that are in memory at once


def terms(text: str) -> list[bytes]:
    """The terms of a text, in order, in UTF-8."""
    return text.encode().translate(_FOLDED).split()


class QueryTerms:
    """The terms of a block of queries, numbered, and which queries hold each of them."""

    def __init__(self, texts: list[str | None]):
        held = [set(terms(t or "")) for t in texts]
        self.number = {t: k for k, t in enumerate(sorted(set().union(*held)))}
        pairs = sorted((self.number[t], q) for q, ts in enumerate(held) for t in ts)
        self.queries = np.array([q for _, q in pairs], np.int64)
        self.starts = np.searchsorted([t for t, _ in pairs], np.arange(len(self.number) + 1))
        self.n_queries = len(texts)

    def bag(self, found: list[bytes]) -> bytes:
        """The numbers of the query terms found and how often each occurs, as 32-bit integers."""
        counts = Counter(found)
        inside = sorted((self.number[t], n) for t, n in counts.items() if t in self.number)
        return np.array(inside, np.int32).T.tobytes()

    def scores(self, bags: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of each bag for each query, from the terms' weights and the bags' length factors."""
        split = [np.frombuffer(b, np.int32).reshape(2, -1).astype(np.int64) for b in bags]
        term, times = np.concatenate(split, axis=1)
        bag = np.repeat(np.arange(len(bags)), [s.shape[1] for s in split])
        value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[bag]))
        spread = self.starts[term + 1] - self.starts[term]
        out = np.zeros(len(bags) * self.n_queries)
        ends = np.cumsum(spread)
        for lo, hi in _slices(ends):
            n = spread[lo:hi]
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            query = self.queries[np.repeat(self.starts[term[lo:hi]], n) + inner]
            # Sums of whole numbers far below 2^53 are exact in doubles.
            out += np.bincount(np.repeat(bag[lo:hi], n) * self.n_queries + query, np.repeat(value[lo:hi], n), out.size)
        return out.reshape(len(bags), self.n_queries).astype(np.int64)


class Best:
    """The highest scores of each query so far, equal ones by ascending id, with what belongs to them."""

    def __init__(self, top: int, n_queries: int):
        self.top, self.least = top, np.ones(n_queries, np.int64)  # scores of 0 never count
        self.rows = [np.zeros(0, np.int64)] * 5 + [np.zeros(0, object)]  # query, score, id, and what was added

    def add(self, scores: np.ndarray, ids: np.ndarray, *more: np.ndarray) -> None:
        """Take in a matrix of scores (bags by queries) with the id and further columns of each bag."""
        bag, query = np.nonzero(scores >= self.least)
        new = [query, scores[bag, query], ids[bag], *[m[bag] for m in more]]
        rows = [np.concatenate(pair) for pair in zip(self.rows, new)]
        rows = [r[np.lexsort((rows[2], -rows[1], rows[0]))] for r in rows]
        rank = np.arange(len(rows[0])) - np.searchsorted(rows[0], rows[0])
        self.rows = [r[rank < self.top] for r in rows]
        last = rank == self.top - 1
        self.least[rows[0][last]] = rows[1][last]


def _slices(ends: np.ndarray):
    """Ranges of entries whose sizes, given as running sums, add up to about ``_ENTRIES`` each."""
    lo = 0
    while lo < len(ends):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + _ENTRIES, "right")))
        yield lo, hi
        lo = hi


def _best_for_block(docs: DataFrame, texts: list[str | None], top: int, id_col: str, text_col: str) -> DataFrame:
    """``(query, rank, id, score)`` for a block of queries, numbered by their place in ``texts``."""
    block = QueryTerms(texts)

    def to_bags(batches):
        for b in batches:
            found = [terms(t) for t in b["text"]]
            yield {"id": b["id"], "n": [len(f) for f in found], "bag": [block.bag(f) for f in found]}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    bags = store(map_batches(rows, "id long, n long, bag binary", to_bags).where("n > 0"), "search-bags")

    def count_documents(batches):
        held = np.zeros(len(block.number) + 1, np.int64)
        for b in batches:
            for bag in b["bag"]:
                np.add.at(held, np.frombuffer(bag, np.int32).reshape(2, -1)[0], 1)
        yield {"term": np.flatnonzero(held), "df": held[held > 0]}

    n_docs, n_terms = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(block.number), np.int64)
    counted = map_batches(bags.select("bag"), "term int, df long", count_documents)
    for r in counted.groupBy("term").agg(F.sum("df").alias("df")).collect():  # at most one row per query term
        df[r["term"]] = r["df"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    length = F.lit(10) + F.expr(f"(90 * n * {n_docs}) div {max(n_terms, 1)}")
    classed = bags.where(F.length("bag") > 0).select("id", "bag", length.alias("length")).withColumn(
        "class", F.xxhash64("bag", "length"))
    classes = classed.groupBy("class", "length", "bag").agg(F.min("id").alias("first_id"))

    def score_classes(batches):
        best = Best(top, block.n_queries)
        rows = max(1, _ENTRIES // 8 // block.n_queries)
        for b in batches:
            # A missing id comes after all others.
            first = np.array([np.iinfo(np.int64).max if i is None else i for i in b["first_id"]])
            length, key = np.array(b["length"], np.int64), np.array(b["class"], np.int64)
            bag = np.array([*b["bag"], None], object)[:-1]
            for lo in range(0, len(bag), rows):
                part = slice(lo, lo + rows)
                best.add(block.scores(bag[part], length[part], weights), first[part], length[part], key[part], bag[part])
        if len(best.rows[0]):
            yield dict(zip(("query", "score", "first_id", "length", "class", "bag"), best.rows))

    scored = map_batches(classes, "query int, score long, first_id long, length long, class long, bag binary",
                         score_classes)
    ranked = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("first_id").asc_nulls_last())
    # A class outside the first ``top`` has as many documents before its own first one.
    winners = scored.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= top).drop("place", "first_id")
    members = classed.join(winners, ["class", "length", "bag"])
    by_id = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    found = store(members.select("query", F.row_number().over(by_id).alias("rank"), "id", "score").where(
        F.col("rank") <= top), "search-results")
    discard(bags)
    return found


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each query: ``(query id, rank, document id, score)``.

    A term weighs more the fewer documents hold it; its further occurrences in a document add less and
    less, and less in long documents. Scores are whole numbers. Only documents with a score above 0 are
    returned, so a query may have fewer than ``top``, or none. Equal scores rank by ascending id, a
    missing id last. NULL texts hold no terms. Repeated query rows are answered one by one, and repeated
    documents all take part. Other columns are ignored. An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    asked = store(queries.select(F.col(query_id_col).alias("query_id"), text_of(query_text_col).alias("text")), "search-queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    schema = f"query_id {asked.schema['query_id'].dataType.simpleString()}, query int"
    out = None
    for k in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == k).collect() if blocks > 1 else asked.collect()
        names = spark.createDataFrame([(r["query_id"], i) for i, r in enumerate(mine)], schema)
        found = _best_for_block(docs, [r["text"] for r in mine], top, id_col, text_col).join(F.broadcast(names), "query")
        part = found.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
        out = part if out is None else out.unionByName(part)
    return out
