"""Near-duplicate documents by SetSketch registers, with exact confirmation.

A document is the set of its word shingles. Each register of its sketch holds the smallest of many
random exponential draws, one per shingle, on a logarithmic scale: the sketch of a union is the
register-wise maximum, and registers agree about as often as sets overlap. Documents that agree on
a whole band of registers are candidates; the likelihood of the registers' order, given both set
sizes, drops candidates that are far too different; the full sets decide about the rest.

Within a band's bucket, documents are compared with one hub rather than with each other. Two documents
that both differ from the hub can only be linked if their differences from it largely coincide. So the
documents around a hub that are not connected yet are matched by those differences: both must hold a
common element among the first few, in an order that puts the elements of the fewest documents first.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import map_batches, text_of
from tierflow.sources.intermediate import discard, store

BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
BASE = 1.001
FILTER_BITS = 1 << 26  # 8 MB, whatever the input
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_RANDOM = np.random.default_rng(20240229)
_MULTIPLY = _RANDOM.integers(1, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_ADD = _RANDOM.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A-Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; without words it has none.
    """
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in _WORDS.findall(text.encode().lower())], np.uint64)
    if not len(hashes):
        return hashes
    n = min(words, len(hashes))
    mixed = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ hashes[k:len(hashes) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(elements: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes.

    Each register sees a hash as a uniform number; its smallest value over the set is the smallest
    exponential draw, which is truncated to a power of ``BASE``.
    """
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    mixed = (elements ^ (elements >> np.uint64(32))).astype(np.uint32)
    for k in range(0, len(mixed), 256):
        part = mixed[k:k + 256, None] * _MULTIPLY + _ADD
        part ^= part >> np.uint32(16)
        part *= np.uint32(0x7FEB352D)
        part ^= part >> np.uint32(15)
        np.minimum(low, part.min(0), out=low)
    draws = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.floor(1 - np.log(draws) / np.log(BASE)).astype(np.int16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from their registers (rows) and sizes."""
    u = size_a / (size_a + size_b)
    v = 1 - u
    above, below = (a > b).sum(1), (a < b).sum(1)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))

    def share(x):  # the chance that one draw beats the other by a whole step
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    for j in np.linspace(0, 1, 101):
        up, down = share(u - v * j), share(v - u * j)
        same = np.clip(1 - up - down, 1e-9, 1)
        value = above * np.log(up) + below * np.log(down) + (a.shape[1] - above - below) * np.log(same)
        value = np.where(j <= np.minimum(u / v, v / u) + 0.005, value, -np.inf)
        better = value > best
        best, found = np.where(better, value, best), np.where(better, j, found)
    return found


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the undirected links (``a``, ``b``).

    Every node points to the smallest one it knows; the nodes it knows then learn that one. Chains
    halve in each round. Each round is written to shared storage.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        # Large step: larger neighbours connect to the smallest neighbour. Small step: so do the others.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").unionByName(
            low.select("a", F.col("m").alias("b")))
        new = store(small.distinct(), "links")
        # Done when every node has one link and no link's lower end has one itself.
        if not new.join(new.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count() and \
                not new.groupBy("a").count().where("count > 1").limit(1).count():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = new


def _places(ids: np.ndarray) -> list[np.ndarray]:
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [(mixed >> np.uint64(k)) & np.uint64(FILTER_BITS - 1) for k in (3, 35)]


def _held(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    found = np.ones(len(ids), bool)
    for at in _places(ids):
        found &= (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def id_filter(ids: DataFrame) -> bytes:
    """A Bloom filter (``FILTER_BITS`` bits) of the ids in the only column, merged slice by slice."""
    width = FILTER_BITS // 8 // 64

    def fill(batches):
        table = np.zeros(FILTER_BITS // 8, np.uint8)
        for b in batches:
            for at in _places(np.array(b["id"], np.int64)):
                np.bitwise_or.at(table, at >> np.uint64(3), np.left_shift(1, (at & np.uint64(7)).astype(np.uint8), dtype=np.uint8))
        for k in range(64):
            if (part := table[k * width:(k + 1) * width]).any():
                yield {"slice": [k], "bits": [zlib.compress(part.tobytes(), 1)]}

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole = np.zeros(width, np.uint8)
        for x in rows["bits"]:
            whole |= np.frombuffer(zlib.decompress(x), np.uint8)
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "bits": [zlib.compress(whole.tobytes(), 1)]})

    table = bytearray(FILTER_BITS // 8)
    merged = map_batches(ids, "slice int, bits binary", fill).groupBy("slice").applyInPandas(merge, "slice int, bits binary")
    for row in merged.collect():
        table[row["slice"] * width:(row["slice"] + 1) * width] = zlib.decompress(row["bits"])
    return bytes(table)


def difference(a: np.ndarray, b: np.ndarray, common: np.ndarray, similarity: float) -> tuple[int, float, list[int], range]:
    """How set ``a`` differs from its hub ``b``, as far as a search for linked sets needs it.

    Returns the size of the difference, the largest difference ``a`` may have from a linked set, and
    the elements of the difference with their places. A set that may be linked with another although
    their differences have nothing in common also gets the element 0 at place -1.
    """
    apart = np.r_[np.setdiff1d(a, common, assume_unique=True), np.setdiff1d(b, common, assume_unique=True)]
    ratio = (1 - similarity) / similarity
    reach = ratio * len(a) + 1e-6
    elements = apart.view(np.int64).tolist()
    linked = len(common) >= similarity * (len(common) + len(apart))
    if len(apart) <= (ratio * reach if linked else reach):
        return len(apart), reach, [0, *elements], range(-1, len(apart))
    return len(apart), reach, elements, range(len(apart))


def rarest_first(members: DataFrame) -> DataFrame:
    """The elements by which members of a hub may meet: one row per member and ``key`` (hub and element).

    What only members of one component differ in brings no two components together. It comes first in a member's
    order and is left out. The rest follows, the elements of the fewest members first, so that what nearly all
    members differ in hardly ever decides. ``rest`` counts the elements from this one to the last; those too late
    to be the first one that two linked sets share are left out too. ``real`` is false for the element 0.
    """
    keys = members.withColumn("element", F.explode("apart")).select(
        "hub", "node", "component", "size", "reach", F.xxhash64("hub", "element").alias("key"), (F.col("element") != 0).alias("real"))
    held = keys.groupBy("key").agg(F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high"))
    ordered = keys.join(held.where("low < high").select("key", "held"), "key").groupBy("hub", "node", "component", "size", "reach").agg(
        F.sort_array(F.collect_list(F.struct("real", "held", "key"))).alias("parts"))
    return ordered.select("node", "component", "size", "reach", F.size("parts").alias("all"), F.posexplode("parts").alias("at", "part")).select(
        "part.key", "part.real", "node", "component", "size", "reach", (F.col("all") - F.col("at")).alias("rest")).where(
        "not real or size - rest <= reach")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity`` between shingle sets.

    Returns one row per input row: the id, ``n_shingles`` (set size), ``component_id`` (the smallest
    id reachable over links, its own included) and ``kept`` (the id is its group's smallest). Links
    are confirmed on the full sets. A NULL text or one without words has no shingles and no links.
    Rows that repeat an id are separate documents with the same number. Rows without an id come
    last in a group. Other columns are ignored, whatever their names. An empty table gives no rows.
    """
    spark, hundredths = docs.sparkSession, round(similarity * 100)
    base = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"), text_of(text_col).alias("text"))

    def digests(batches):
        for b in batches:
            sets = [shingles(t, words) for t in b["text"]]
            yield {"id": b["id"], "n": [len(s) for s in sets],
                   "set": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                   "registers": [sketch(s).tobytes() if len(s) else None for s in sets]}

    signed = store(map_batches(base, "id long, n long, set binary, registers binary", digests), "sketches")
    # Documents with equal sets are one node, named by the smallest id among them (ids repeat at most
    # where rows do, so a node is its id and set together).
    nodes = store(signed.where("n > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers"))
        .withColumn("node", F.struct("id", "set")), "nodes")

    def bands(batches):
        for b in batches:
            registers = np.frombuffer(b"".join(b["registers"]), np.int16).reshape(-1, BANDS, ROWS)
            keys = [[xxhash.xxh3_64_intdigest(part.tobytes(), k) - (1 << 63) for k, part in enumerate(r)] for r in registers]
            yield {"id": np.repeat(np.array(b["id"], np.int64), BANDS), "set": [s for s in b["set"] for _ in range(BANDS)],
                   "bucket": [k for r in keys for k in r]}

    placed = map_batches(nodes.select("id", "set", "registers"), "id long, set binary, bucket long", bands).select(
        "bucket", F.struct("id", "set").alias("node"))
    # The hub of a bucket is the document that shares the most buckets with others. It lies in the middle of
    # its group, so few members miss it, and what they lack of it says something about them.
    shared_by = placed.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    crowded = store(placed.join(shared_by, "bucket"), "crowded-buckets")
    central = crowded.groupBy("node").agg(F.sum("held").alias("met"))
    hubs = crowded.join(central, "node").groupBy("bucket").agg(F.min(F.struct(-F.col("met"), "node"))["node"].alias("hub"))
    members = store(crowded.select("bucket", "node").join(hubs, "bucket").where(F.col("node") != F.col("hub")), "buckets")
    discard(crowded)

    # Every member of a bucket with the bucket's hub, on their full sets.
    pairs = store(members.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), "hub-pairs")
    discard(members)
    needed = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct()
    shared = spark.sparkContext.broadcast(id_filter(needed.select("a.id")))

    def rebuild(batches):
        table = np.frombuffer(shared.value, np.uint8)
        for b in batches:
            wanted = np.flatnonzero(_held(table, np.array(b["id"], np.int64)))
            found = [shingles(b["text"][k], words) for k in wanted]
            yield {"id": [b["id"][k] for k in wanted], "elements": [s.tobytes() for s in found],
                   "set": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found]}

    # The Bloom filter lets a few others through; the join drops them.
    rebuilt = map_batches(base, "id long, set binary, elements binary", rebuild).select(F.struct("id", "set").alias("a"), "elements")
    sets = store(rebuilt.join(needed, "a", "left_semi").dropDuplicates(["a"]), "sets")
    kind = pairs.schema["a"].dataType.simpleString()

    def compared(pairs: DataFrame, label: str) -> DataFrame:
        """Whether the sets of the pairs (``a``, ``b``) are linked, and how ``a`` differs from ``b``."""
        both = pairs.join(sets.toDF("a", "e_a"), "a").join(sets.toDF("b", "e_b"), "b")

        def confirm(batches):
            for b in batches:
                linked, apart = [], []
                for x, y in zip(b["e_a"], b["e_b"], strict=True):
                    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                    common = np.intersect1d(x, y, assume_unique=True)
                    linked.append(100 * len(common) >= hundredths * (len(x) + len(y) - len(common)))
                    apart.append(difference(x, y, common, similarity))
                size, reach, elements, _ = zip(*apart, strict=True)
                yield {"pair": b["row"], "linked": linked, "size": size, "reach": reach, "apart": elements}

        exact = map_batches(both.select(F.struct("a", "b").alias("row"), "e_a", "e_b"),
                            f"pair struct<a:{kind},b:{kind}>, linked boolean, size long, reach double, "
                            "apart array<long>", confirm)
        return store(exact.select("pair.*", "linked", "size", "reach", "apart"), label)

    around = compared(pairs, "hub-links")
    links = around.where("linked").select("a", "b")
    groups = components(links)

    # Members around a hub that are not all connected yet: pairs whose differences from the hub may coincide.
    of = groups.select("node", "component")
    named = around.join(of.toDF("a", "of_a"), "a", "left").join(of.toDF("b", "of_b"), "b", "left").select(
        F.col("b").alias("hub"), F.col("a").alias("node"), F.xxhash64(F.coalesce("of_a", "a")).alias("component"),
        F.xxhash64(F.coalesce("of_b", "b")).alias("hub_component"), "size", "reach", "apart")
    open_ = named.where("component != hub_component").select("hub").distinct()
    parts = store(rarest_first(named.join(open_, "hub", "left_semi")), "differences")
    x, y = parts.alias("x"), parts.where("size - rest <= reach / 2").alias("y")
    # Linked sets differ by at most this much, so they share the rest of their differences, all from the first shared one on.
    most = F.least("x.reach", "y.reach", (F.col("x.reach") + F.col("y.reach")) * similarity / (1 + similarity))
    least = (F.col("x.size") + F.col("y.size") - most) / 2
    candidates = store(x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                              & (F.col("x.size") >= F.col("y.size")) & (F.least("x.rest", "y.rest") >= least) & (F.col("x.real") | (least <= 0)))
                       .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct(), "candidates")
    discard(parts)

    def estimate(batches):
        for b in batches:
            ra, rb = (np.frombuffer(b"".join(b[k]), np.int16).reshape(-1, REGISTERS) for k in ("r_a", "r_b"))
            yield {"pair": b["row"], "likely": likely_similarity(ra, rb, np.array(b["n_a"], float), np.array(b["n_b"], float))}

    sketched = nodes.select("node", "n", "registers")
    guessed = map_batches(
        candidates.join(sketched.toDF("a", "n_a", "r_a"), "a").join(sketched.toDF("b", "n_b", "r_b"), "b").select(
            F.struct("a", "b").alias("row"), "n_a", "n_b", "r_a", "r_b"), f"pair struct<a:{kind},b:{kind}>, likely double", estimate)
    # Five standard errors below the similarity asked for; no pair that matters is given up.
    likely = guessed.where(F.col("likely") >= similarity - 5 * (similarity * (1 - similarity) / REGISTERS) ** 0.5)
    more = compared(likely.select("pair.*"), "more-links").where("linked").select("a", "b")
    if more.limit(1).count():
        groups = components(links.unionByName(more))
    discard(sets, pairs, candidates)

    smallest = nodes.select("set", "node", "id").join(groups, "node", "left").select(
        F.col("set").alias("of"), F.coalesce(F.col("component.id"), F.col("id")).alias("component"))
    out = signed.join(smallest, F.col("set") == F.col("of"), "left")
    component = F.coalesce("component", "id")
    none = F.lit((1 << 63) - 1)
    return out.select(F.nullif("id", none).alias(id_col), F.col("n").alias("n_shingles"),
                      F.nullif(component, none).alias("component_id"), (F.col("id") == component).alias("kept"))
