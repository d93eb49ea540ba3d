"""Mixing, packing, fingerprints and languages on made-up texts of odd lengths, against plain Python."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_to_weights, run
from tierflow.llm import fingerprints as fp
from tierflow.llm.jobs import document_fingerprints, word_tokenizer
from tierflow.llm.language import LanguageModel
from tierflow.llm.mixing import mix_sources
from tierflow.llm.packing import cut_to_powers, pack_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, part string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "river stone, Lantern meadow. copper x1 harbor velvet naïve İx 北京 cinder".split(" ")


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, None, s, 0, "x", "y") for i, t, s in rows], SCHEMA).repartition(4)


def _targets(sizes, weights=(1, 2, 3), most=3):
    """Share all words by weight; a source at its limit leaves the excess to the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    return target


def test_mix_meets_targets_also_with_one_very_long_document(spark):
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(rng.choice(WORDS, 1 + k % 9)), "ab"[k % 2] if k % 5 else None) for k in range(300)]
    rows += [(900, "river " * 20_000, "a"), (901, None, "b"), (902, " \n", "c"), (903, "one", "d"), (903, "one", "d")]
    found = mix_sources(_docs(spark, rows)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(SPACE.findall(text or ""))
    assert len(found) == len(rows)
    wanted = _targets(sizes)
    for r in found:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size + r.part
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(k, f"a{k}  b{k}\nc{k} ", "xy"[k % 2]) for k in range(20)] + [(50, " w" * 100, "x")]
    docs = _docs(spark, rows)
    texts = [r.text for r in mix_to_weights(spark, docs, "").collect()]
    words = sum(len(SPACE.findall(t)) for t in texts)
    assert abs(words - sum(r.target for r in mix_sources(docs).groupBy("source").agg(F.first("target").alias("target")).collect())) <= 2
    whole = {t for _, t, _ in rows}
    assert sum(t not in whole for t in texts) <= 2 and all(any(w.startswith(t) for w in whole) for t in texts)


@pytest.mark.parametrize("total", [1, 2, 3, 700, 2047, 2048])
def test_short_sequences_become_powers_of_two(total):
    content = [(k, 5, n) for k, n in enumerate([total // 3, total // 2, total - total // 3 - total // 2]) if n]
    parts = cut_to_powers(content, 2048)
    lengths = [sum(n for *_, n in part) for part in parts]
    assert lengths == [1 << k for k in range(12)[::-1] if total >> k & 1]
    at = defaultdict(lambda: 5)
    for i, start, n in (piece for part in parts for piece in part):
        assert start == at[i] and n > 0
        at[i] += n
    assert {i: at[i] - 5 for i, *_ in content} == {i: n for i, _, n in content}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer vocabularies")
def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_buffer(word_tokenizer()), np.random.default_rng(6)
    marks = ["", ".", ",", "!?", "'s", "-", "́"]
    rows = [(k, "".join(w + rng.choice(marks) + rng.choice([" ", "\n", "\t "]) for w in rng.choice(WORDS, 1 + k % 40)), "a")
            for k in range(200)]
    rows += [(500, None, "a"), (501, "", "a"), (502, "river " * 5000, "a"), (503, "a b \x1c c", "a")]
    rows += [(k, "x", "a") for k in range(1000, 3500)]  # short documents fill sequences too
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(_docs(spark, rows), word_tokenizer()).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        ids = [x for _, part, _ in sorted(pieces[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {n for *_, n in pieces[i]} == {len(ids)}
    for held in sequences.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and held[0][0] == 0
        total = sum(n for _, n in held)
        assert total <= 2048 and total & (total - 1) == 0


def test_likeness_of_long_repetitive_texts(spark):
    df = spark.createDataFrame([("word " * 160_000, "word " * 107_000 + "other words here now " * 13_000)], "a string, b string")
    for c in "ab":
        df = df.withColumn(f"{c}_parts", fp.passages(F.col(c))).withColumn(f"{c}_lanes", fp.fingerprint_lanes(F.col(f"{c}_parts")))
    near = fp.likeness(F.col("a_lanes"), F.size("a_parts"), F.col("b_lanes"), F.size("b_parts"))
    assert 0.7 < df.select(near).first()[0] <= 1


def test_fingerprints_of_missing_and_repeated_texts(spark, scratch):
    rows = [(1, None, "a"), (2, "", "a"), (3, "one two", "a"), (4, "one two", None), (5, "two one three four five", "a")]
    _docs(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in document_fingerprints(spark, scratch).collect()}
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint == found[4].fingerprint
    assert found[4].near_next == 1 and found[5].n_chars == 23 and found[1].n_chars == 0
    assert fp.fingerprint_documents(_docs(spark, rows).limit(0)).count() == 0


def test_texts_without_letters_have_no_language():
    model = LanguageModel(("de",), np.zeros((1, 1 << 15), np.float32), np.ones(1 << 15, np.float32), 1.0)
    assert [model.predict(t)[0] for t in (None, "", "½ ²", "12 _ ٣", "x", "½ é", "北")] == ["und"] * 4 + ["de"] * 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer vocabularies")
def test_pipeline_packs_what_its_stages_kept(spark, scratch):
    rng = np.random.default_rng(8)
    text = {k: " ".join(rng.choice(["the", "and", "not", "is"] if k % 2 else ["der", "die", "nicht", "ist"], 60)) + f" w{k}"
            for k in range(80)}
    rows = [(k, t, "en" if k % 2 else "de", "ab"[k % 2]) for k, t in text.items()]
    rows += [(200, text[1], "en", "a"), (201, "½ 12", None, "a"), (202, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.length("text").cast("long")).write.parquet(f"{scratch}/documents.parquet")
    held = {r.doc_id for r in run(spark, scratch).collect()}
    assert held and held <= set(text)
