"""The text operators on small made-up rows: NULLs, empty texts, ties, repeated rows, clashing columns."""

import hashlib
import itertools
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group, mix_to_weights
from tierflow.llm import fingerprints as fp
from tierflow.llm import near_dedup
from tierflow.llm.common import BATCH_BYTES, map_batches
from tierflow.llm.exact_dedup import exact_duplicates
from tierflow.llm.language import fit_language_model, identify_language
from tierflow.llm.line_dedup import drop_repeated_lines
from tierflow.llm.mixing import mix_sources
from tierflow.llm.near_dedup import components, difference, near_duplicates
from tierflow.llm.packing import fill_sequences
from tierflow.llm.personal_data import find_personal_data
from tierflow.llm.scoring import DEPTH, START, bit_cost, byte_sequences, descend, score_documents, tree_levels
from tierflow.llm.toxicity import fit_toxicity_model, labelled_sample, score_toxicity
from tierflow.sources.intermediate import store

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string, row int"
WORDS = "river stone lantern meadow copper thistle harbor velvet cinder maple orchard tundra".split()


def _text(seed, n=40):
    return " ".join(WORDS[int(k)] for k in np.random.default_rng(seed).integers(0, len(WORDS), n))


TEXTS = [_text(1), _text(1).upper(), _text(1) + " end", None, "", " \n ", "one", "One", "a shared line of text\nown",
         "A SHARED line of text \nother\na shared line of text", _text(2, 3000), "héllo wörld ñ", _text(1)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts; the last id is missing, and the extra columns clash with result names."""
    rows = [(k, t, "en" if k % 2 else None, "ab"[k % 2] if k % 5 else None, "x", "y", k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "en", "a", "x", "y", 0)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_compare_bytes_even_with_colliding_fingerprints(docs, empty):
    for bits in (64, 3):
        rows = {r.doc_id: r for r in exact_duplicates(docs, bits=bits).collect()}
        assert len(rows) == len(TEXTS) + 1
        folded = [(t or "").encode().lower() for t in TEXTS]
        for k, t in enumerate(folded):
            same = [j for j, other in enumerate(folded) if other == t]
            assert (rows[k].keep_id, rows[k].group_size, rows[k].kept) == (max(same), len(same), k == max(same))
            assert rows[k].text_sha256 == hashlib.sha256(t).hexdigest()
    assert exact_duplicates(empty).count() == 0


def test_repeated_lines_stay_only_in_the_first_document(docs, empty):
    rows = {r.doc_id: r for r in drop_repeated_lines(docs, filter_bits=1 << 10).collect()}
    assert rows[8].text == TEXTS[8]
    assert (rows[9].text, rows[9].n_lines, rows[9].n_dropped) == ("other", 3, 2)
    assert (rows[3].text, rows[3].n_lines) == ("", 1)
    assert (rows[1].text, rows[12].text) == ("", "")  # the whole text is one repeated line
    assert rows[6].text == "one" and rows[7].text == "One"  # short lines never count as repeats
    assert rows[9].score == "x" and rows[9].row == 9
    assert drop_repeated_lines(empty).count() == 0


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark, empty):
    base = [WORDS[k % 12] + str(k) for k in range(60)]
    texts = []
    for k in range(60):  # variants of one text, each with a few words of its own, so that links form chains
        words = list(base)
        for j in range(k % 5):
            words[(7 * k + j) % 60] = f"new{k}x{j}"
        texts.append(" ".join(words))
    texts += [None, "", "two words", "TWO words", *TEXTS[:3]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r for r in near_duplicates(df, words=3, similarity=0.85).collect()}
    sets = [_shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [rows[k].component_id for k in range(len(texts))] == group
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())
    assert near_duplicates(empty).count() == 0


def test_near_copies_of_one_text_bring_few_candidates(spark, monkeypatch):
    """Texts too far from the middle of their group must not be compared with the whole group."""
    rng, texts, tables = np.random.default_rng(3), [], {}
    for k in range(240):  # made-up copies of one text, each with up to six words of its own
        words = [f"w{j}" for j in range(120)]
        for j in rng.choice(120, int(rng.integers(1, 7)), replace=False):
            words[j] = f"new{k}x{j}"
        texts.append(" ".join(words))

    def keep(df, label):
        tables[label] = store(df, label)
        return tables[label]

    monkeypatch.setattr(near_dedup, "store", keep)
    monkeypatch.setattr(near_dedup, "discard", lambda *tables: None)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates(df).collect()}
    sets, group = [_shingles(t, 5) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [found[k] for k in range(len(texts))] == group and len(set(group)) > 10
    assert tables["candidates"].count() < len(texts)


def test_corpus_stages_keep_rows_with_missing_or_repeated_ids(spark):
    texts = [_text(k) for k in range(8)]
    ids = [None, None, None, 7, 7, 7, 9, 8]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip([*ids, 3, None], [*texts, texts[6], texts[0]], strict=True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    wanted = sorted(zip([*ids[:6], 3, 8], texts, strict=True), key=str)  # of the copies 3 and 9, the smaller id stays
    once = keep_one_of_each_group(spark, df, "")
    assert sorted(((r.doc_id, r.text) for r in once.collect()), key=str) == wanted
    assert sorted(((r.doc_id, r.text) for r in mix_to_weights(spark, once, "").collect()), key=str) == wanted


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 51)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert {found[k] for k in range(1, 31)} == {0} and found[51] == 50


def test_fingerprints_add_up_and_ignore_line_order(spark):
    df = spark.createDataFrame([("one two three\nfour five", "four five\none two three", "one two three", "four five")],
                               "a string, b string, c string, d string")
    lanes = {c: fp.fingerprint_lanes(fp.passages(F.col(c))) for c in df.columns}
    row = df.select(lanes["a"].alias("a"), lanes["b"].alias("b"), fp.add(lanes["c"], lanes["d"]).alias("sum"),
                    fp.remove(lanes["a"], lanes["d"]).alias("rest"), lanes["c"].alias("c")).first()
    assert row.a == row.b == row["sum"] and row.rest == row.c and row.a != row.c


def test_next_row_by_descending_id(spark):
    ids = [5, 3, 900, 77, 12, 4]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.after for r in fp.with_next_by_id(df, "doc_id", {"after": "text"}).collect()}
    order = sorted(ids, reverse=True)
    assert found == {i: f"t{order[(k + 1) % len(order)]}" for k, i in enumerate(order)}


def test_personal_data_spans(spark, empty):
    # Made-up contact data.
    texts = ["mail jo.doe@mail.example.org now", "ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111.",
             "call +1 (456) 555-0123 today", None, "", "é 😀 +44 20 5550 0100", "1" * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    base = {r.doc_id: r.base for r in find_personal_data(df).collect()}
    assert base == {0: "email:5:28", 1: "ip:3:13", 2: "card:5:24", 3: "phone:5:22", 4: "", 5: "", 6: "phone:4:20", 7: ""}
    assert find_personal_data(empty).count() == 0


def test_personal_data_adds_loose_phones_and_addresses(spark):
    # Made-up phone numbers, addresses, dates and order numbers.
    rows = []
    for k in range(1600):
        phone, address = f"({200 + k % 700}) 555-{1000 + k}", f"name{k} [at] host [dot] org"
        text = f"We met {phone} on 2024-0{1 + k % 9}-15 and {address}. Then order {47110000 + k} or 4711-{100000 + k} came"
        at = [text.index(x) for x in (address, phone)]
        rows.append((k, text, f"email:{at[0]}:{at[0] + len(address)},phone:{at[1]}:{at[1] + len(phone)}"))
    df = spark.createDataFrame(rows, "doc_id long, text string, wanted string").repartition(3)
    found = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert all(found[k].base == "" for k, _, _ in rows)
    assert [found[k].spans for k, _, _ in rows] == [wanted for _, _, wanted in rows]


def test_mix_reaches_targets(spark, docs, empty):
    df = spark.createDataFrame([(k, _text(k, 5 + k % 30), "abc"[k % 3]) for k in range(900)],
                               "doc_id long, text string, source string")
    rows = mix_sources(df).collect()
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    assert sorted(mix_sources(df.repartition(7)).collect()) == sorted(rows)
    assert mix_sources(docs).count() == len(TEXTS) + 1
    assert mix_sources(empty).count() == 0


def test_sequences_respect_every_limit():
    tokens, loss = [50, 7, 1, 30, 64, 3], [10, 7, 0, 30, 64, 1]
    bins = list(fill_sequences(tokens, loss, (64, 3, 40)))
    taken = [0] * len(tokens)
    for content in bins:
        assert sum(n for _, _, n in content) <= 64 and len(content) <= 3
        bearing = 0
        for i, start, n in content:
            assert start == taken[i]
            taken[i] += n
            bearing += max(0, start + n - max(start, tokens[i] - loss[i]))
        assert bearing <= 40
    assert taken == tokens


def test_language_and_toxicity_models(spark, docs, empty):
    german, english = "der die und nicht ist ein schön", "the and not is a of nice"
    rows = [(k, " ".join(np.random.default_rng(k).permutation((german if k % 2 else english).split() * 3)),
             "de" if k % 2 else "en", int(k % 10 == 0)) for k in range(300)]
    rows = [(k, t + (" horrid" if toxic else ""), lang, toxic) for k, t, lang, toxic in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit_language_model(df.where("doc_id < 200"))
    assert identify_language(df.where("doc_id >= 200"), model).where("lang_pred = lang").count() == 100
    und = {r.doc_id: r.score for r in identify_language(docs, model).where("lang_pred = 'und'").collect()}
    assert und == {3: 0.0, 4: 0.0, 5: 0.0}
    assert identify_language(docs, fit_language_model(empty)).where("lang_pred = 'und'").count() == len(TEXTS) + 1

    judge = fit_toxicity_model(df.where("doc_id < 200"))
    scored = score_toxicity(df.where("doc_id >= 200"), judge)
    assert scored.where((F.col("score") >= 0.3) != (F.col("toxic") == 1)).count() == 0
    assert score_toxicity(docs, judge).where("score between 0 and 1").count() == len(TEXTS) + 1
    assert score_toxicity(docs, fit_toxicity_model(df.limit(0))).count() == len(TEXTS) + 1


def test_labelled_sample_is_bounded_for_copies_of_a_text(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"), F.lit(1).alias("toxic"))
    assert 300 < labelled_sample(df, "text", "toxic", "doc_id", 400).count() < 500


def test_scores_prefer_the_training_vocabulary(spark, docs, empty):
    df = spark.createDataFrame([(k, _text(k), "en") for k in range(50)] + [(50, "qzx wvk jjq " * 13, "en")],
                               "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in score_documents(df, F.col("doc_id") < 40, class_col="lang").collect()}
    assert rows[0].train_tokens == 40 * 41 and rows[45].n_known == 41 and rows[50].n_known == 1
    assert rows[45].score > rows[50].score
    assert score_documents(docs, F.col("doc_id") > 5).count() == len(TEXTS) + 1
    assert score_documents(empty, F.lit(True)).count() == 0


def test_scores_depend_on_the_order_of_words(spark):
    phrase = " ".join(WORDS)
    rows = [(k, " ".join([phrase] * 5), True) for k in range(20)]
    rows += [(100, phrase, False), (101, " ".join(np.random.default_rng(1).permutation(WORDS).tolist()), False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    found = {r.doc_id: r for r in score_documents(df, F.col("learn")).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 3


def test_context_trees_match_a_recursive_mixture():
    """Spelling costs equal those of a plain recursion over every context, bit by bit."""
    counted = {b"then": 7, b"the": 30, b"hen": 2, b"abcdefghijk": 1, b"new": 0, "z\u00fcrich".encode(): 3}
    seen = []  # context (nearest byte first), bits before, bit, count
    for word, n in counted.items():
        text = b"\0" * DEPTH + b" " + word + b" "
        for at in range(DEPTH + 1, len(text)):
            bits = f"{text[at]:08b}"
            seen += [(text[at - DEPTH:at][::-1], bits[:k], bits[k], n) for k in range(8)]

    def counts(context, before):
        return [sum(n for c, b, bit, n in seen if c.startswith(context) and b == before and bit == v) for v in "01"]

    def kt(zeros, ones):
        return math.exp(math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1)) / math.pi

    def weighted(context, before):
        own = kt(*counts(context, before))
        if len(context) == DEPTH:
            return own
        longer = {c[:len(context) + 1] for c, b, _, _ in seen if c.startswith(context) and b == before}
        return own / 2 + math.prod(weighted(c, before) for c in longer) / 2

    def chance(context, before, bit):
        mixed, left, p = 0.0, 1.0, 0.5
        for depth in range(DEPTH + 1):
            n = counts(context[:depth], before)
            if sum(n):
                p = (n[int(bit)] + 0.5) / (sum(n) + 1)
                stay = left * (1 if depth == DEPTH else kt(*n) / 2 / weighted(context[:depth], before))
                mixed, left = mixed + stay * p, left - stay
        return mixed + left * p

    found, starts = byte_sequences(list(counted))
    weights = np.repeat(list(counted.values()), np.diff(np.r_[starts, len(found)]))
    known, where = np.unique(found, return_inverse=True)
    costs = []
    for bit in range(8):
        levels, place, one = tree_levels(known, np.bincount(where, weights), bit)
        levels[0].parent = np.zeros(len(levels[0].keys), int)
        costs.append(bit_cost(place, one, descend(levels, START))[where])
    expected = [math.log(chance(*row[:3])) for row in seen]
    assert np.allclose(np.transpose(costs), np.reshape(expected, (-1, 8)))


def test_linked_sets_share_an_early_difference_from_their_hub():
    """Sets around a hub, linked with each other but not both with the hub, always meet by their differences."""
    rng, met = np.random.default_rng(5), 0
    for _ in range(3000):
        hub = np.unique(rng.integers(1, 1 << 62, 120).astype(np.uint64))
        extra = rng.integers(1, 1 << 62, 40).astype(np.uint64)
        core = np.r_[hub[int(rng.integers(0, 40)):], extra[:int(rng.integers(0, 30))]]
        x, y = (np.unique(np.r_[core[rng.random(len(core)) > rng.random() * 0.1],
                                rng.integers(1, 1 << 62, int(rng.integers(0, 8))).astype(np.uint64)]) for _ in range(2))
        near = [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) >= 0.85 for a, b in ((x, y), (x, hub), (y, hub))]
        if not near[0] or (near[1] and near[2]):
            continue
        met += 1
        (n, far_x, first_x, at_x), (m, far_y, first_y, at_y) = sorted(
            (difference(a, hub, np.intersect1d(a, hub), 0.85) for a in (x, y)), key=lambda d: -d[0])
        least = (n + m - min(far_x, far_y)) / 2
        assert any(e == f and q <= far_y / 2 and min(n - p, m - q) >= least and (p >= 0 or least <= 0)
                   for e, p in zip(first_x, at_x, strict=True) for f, q in zip(first_y, at_y, strict=True))
    assert met > 100


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for b in batches:
            yield {"row": b["row"], "held": [sum(map(len, b["text"]))] * len(b["text"])}

    texts = spark.range(0, 300, 1, 1).select(F.struct("id").alias("row"), F.repeat(F.lit("word "), 20_000).alias("text"))
    found = map_batches(texts, "row struct<id:bigint>, held long", sizes).collect()
    assert [r.row.id for r in found] == list(range(300))
    assert max(r.held for r in found) <= BATCH_BYTES


def test_languages_of_texts_in_a_column_of_bytes(spark, docs):
    model = fit_language_model(docs)
    as_bytes = docs.withColumn("text", F.col("text").cast("binary"))
    found, expected = identify_language(as_bytes, model), identify_language(docs, model)
    assert found.columns == expected.columns and dict(found.dtypes)["text"] == "binary"
    assert sorted(map(str, found.withColumn("text", F.col("text").cast("string")).collect())) == sorted(map(str, expected.collect()))
