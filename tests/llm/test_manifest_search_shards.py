"""The dataset manifest, lexical search and sharding against plain Python on made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm.lexical_search import QueryTerms, search
from tierflow.llm.manifest import addresses, row_digest, verify_documents
from tierflow.llm.sharding import ROW_BYTES, shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, node string, score string"
WORDS = "river Stone lantern-42 meadow COPPER thistle harbor É éÉ ½ x_y 7".split()


def _rows():
    rng = np.random.default_rng(4)
    texts = [" ".join(WORDS[k] for k in rng.integers(0, len(WORDS), rng.integers(1, 30))) for _ in range(40)]
    texts += [None, "", " \n", "river\nstone", "river " * 5000] + texts[:30] + ["a copy\nof this"] * 900
    out = [(k * 7 % 2003, t, "en" if k % 3 else None, None if k % 11 == 0 else "hot" if k > 60 else "bé"[k % 2:],
            len(t or ""), "x", "y", "z") for k, t in enumerate(texts)]
    return [*out, (None, "no id", None, "hot", None, "x", "y", "z"), out[5], out[5]]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, at):
    out = []
    for level in levels[:-1]:
        first = at - at % 3
        out.append(("".join(level[first:at]), "".join(level[at + 1:first + 3])))
        at //= 3
    return out


def test_manifest_equals_a_plain_hash_tree(docs, rows):
    leaf = row_digest(*[F.col(c) for c in ("doc_id", "source", "text")])
    found = row_digest(F.col("doc_id"), F.col("source"), F.replace("text", F.lit("\n"), F.lit("")))
    got = Counter(tuple(r) for r in verify_documents(docs, leaf, found).collect())
    trees = {}
    for r in rows:
        trees.setdefault((r[3] is not None, (r[3] or "").encode()), []).append(
            ((r[0] is not None, r[0] or 0), _leaf(r[0], r[3], r[1]), _leaf(r[0], r[3], r[1] and r[1].replace("\n", "")), r[0]))
    order = sorted(trees)
    levels = {s: _levels([leaf for _, leaf, *_ in sorted(trees[s])]) for s in order}
    crown = _levels([levels[s][-1][0] for s in order])
    root, expected = crown[-1][0], Counter()
    for s in order:
        for k, (_, leaf, found, doc) in enumerate(sorted(trees[s])):
            path, folded = _siblings(levels[s], k) + _siblings(crown, order.index(s)), found
            for before, after in path:
                folded = _h(before, folded, after)
            expected[doc, leaf, levels[s][-1][0], root, _h(*["".join(p) for p in path]), folded, folded == root] += 1
    assert len(trees[True, b"hot"]) > 729  # more than one subtree
    assert got == expected and {r[-1] for r in got} == {True, False}


def test_manifest_of_few_rows(spark, docs):
    leaf = row_digest(F.col("doc_id"))
    assert verify_documents(docs.limit(0), leaf).count() == 0
    (one,) = verify_documents(docs.where("text = 'no id'"), leaf).collect()
    assert one.leaf == one.subroot == one.root == one.folded_root == _h("-") and one.proof_sha256 == _h() and one.verified


@pytest.mark.parametrize("levels", range(1, 8))
def test_layout_gives_every_node_its_own_place_and_halves_the_height(levels):
    places = addresses(levels)
    assert [len(p) for p in places] == [3 ** k for k in range(levels)]
    assert sorted(np.concatenate(places)) == list(range((3 ** levels - 1) // 2))
    upper = sum(3 ** k for k in range(levels // 2))
    assert all((p < upper).all() for p in places[:levels // 2])


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_search_equals_scoring_every_document(spark, docs, rows):
    items = [(0, "River, stone! river"), (1, None), (2, "É copy of"), (3, "unheard"), (4, "42 lantern 7 ½"), (4, "harbor"), (None, "y")]
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("clash"))
    got = Counter(tuple(r) for r in search(docs, queries).collect())
    bags = [(r[0], Counter(_terms(r[1]))) for r in rows]
    bags = [(i, b, sum(b.values())) for i, b in bags if b]
    n, total, df = len(bags), sum(b[2] for b in bags), Counter(t for _, b, _ in bags for t in b)
    expected = Counter()
    for item, text in items:
        scores = []
        for i, b, size in bags:
            m = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * b[t] // (1000 * b[t] + 8 * m))
                        for t in set(_terms(text)) if t in b)
            scores += [(-score, i is None, i)] if score else []
        for rank, (score, _, i) in enumerate(sorted(scores)[:10], 1):
            expected[item, rank, i, -score] += 1
    assert len(expected) > 30 and got == expected
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0


def test_search_in_blocks_of_queries(spark, docs, monkeypatch):
    queries = spark.createDataFrame([(k, w) for k, w in enumerate(WORDS)], "item_id int, text string")
    whole = Counter(tuple(r) for r in search(docs, queries, top=3).collect())
    monkeypatch.setattr("tierflow.llm.lexical_search.BLOCK_BYTES", 40)
    monkeypatch.setattr("tierflow.llm.lexical_search._ENTRIES", 50)
    assert Counter(tuple(r) for r in search(docs, queries, top=3).collect()) == whole


def test_bag_counts_only_query_terms():
    block = QueryTerms(["b a", None, "a c"])
    assert np.frombuffer(block.bag([b"a", b"z", b"c", b"a"]), np.int32).tolist() == [0, 2, 2, 1]


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_contiguous_balanced_and_gapless(docs, rows, shards):
    out = shard_documents(docs, shards, keep=["text", "shard"]).collect()
    sizes = [len((r[1] or "").encode()) + ROW_BYTES for r in rows]
    assert Counter((r.doc_id, r.text, r.size, r.text_crc32) for r in out) == Counter(
        (r[0], r[1], s, zlib.crc32((r[1] or "").encode())) for r, s in zip(rows, sizes))
    groups = {}
    for r in out:
        groups.setdefault(r.shard, []).append(r)
    assert min(groups) >= 0 and max(groups) < shards
    ids = []
    for k in sorted(groups):
        held = sorted(groups[k], key=lambda r: r.slot)
        assert [r.slot for r in held] == list(range(len(held)))
        assert sum(r.size for r in held) <= sum(sizes) / shards + max(sizes)
        ids += [(r.doc_id is not None, r.doc_id or 0) for r in held]
    assert ids == sorted(ids)


def test_shards_of_an_empty_table(docs):
    assert shard_documents(docs.limit(0)).count() == 0
