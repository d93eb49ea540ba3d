"""Language-model scores of documents by context-tree weighting over bytes.

The model predicts a word byte by byte, and a byte bit by bit. For every bit there is a tree of
contexts: the bytes before it in the text, across words, nearest first. Each context keeps a
Krichevsky-Trofimov estimate from its counts, and the tree mixes the estimates of all depths, each
context weighing itself against its longer ones by how well they explained the training text.

Above the trees stands one more choice: a word is either repeated as a whole, by its frequency, or
spelled byte by byte in its context.

1. every block of documents counts its words and byte sequences, and keeps each document as word numbers;
2. the distinct byte sequences go to the contexts' trees, shared out by their last two context bytes,
   and the distinct words to counters, shared out by a hash;
3. the sequences' code lengths and the words' frequencies return to the blocks, and add up there.

Sequences and words travel as packed arrays, one for each block and part. Costs and counts come back in
the same order, so the blocks need no join to find them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import map_batches, text_of
from tierflow.sources.intermediate import discard, store

DEPTH = 7  # bytes of context
PARTS = 512  # into which the trees, and the vocabulary, are divided
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_END = b"\n"  # stands for the end of a text; no word holds it
BLOCK_WORDS, BLOCK_BYTES = 400_000, 8_000_000


def byte_sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One number per byte of each text and of the space that closes it, and where each text starts.

    The lowest eight bits are the byte, above it stand the ``DEPTH`` bytes before it, the nearest highest.
    Contexts end with a space before the text; beyond it stand zeros.
    """
    data = bytes(DEPTH - 1) + b" " + b" ".join(texts) + b" "
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    # Eight bytes read at every place, the last one highest; turning them by a byte puts it lowest.
    out = np.ndarray((len(data) - DEPTH,), "<u8", data, strides=(1,)).astype(np.uint64)
    out = out << np.uint64(8) | out >> np.uint64(56)
    for place in range(DEPTH - 1):  # here contexts would reach into the text before
        out[starts[lengths > place] + place] &= np.uint64((1 << 64) - (1 << 56 - 8 * place) | 0xFF)
    return out, starts


def part_of(sequences: np.ndarray) -> np.ndarray:
    """The part of the trees that holds each sequence, the same for equal two nearest context bytes."""
    return ((sequences >> np.uint64(48)) * np.uint64(40503) % np.uint64(65536) * np.uint64(PARTS) // np.uint64(65536)).astype(np.uint16)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting small arguments up."""
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - 1.1447298858494002


# Most contexts are rare, so their estimates are looked up.
_FEW = 128
_KT_OF_FEW = _log_kt(*np.divmod(np.arange(_FEW * _FEW, dtype=float), _FEW))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    out = _KT_OF_FEW[(np.minimum(zeros, _FEW - 1) * _FEW + np.minimum(ones, _FEW - 1)).astype(np.int64)]
    many = np.flatnonzero(np.maximum(zeros, ones) >= _FEW)
    out[many] = _log_kt(zeros[many], ones[many])
    return out


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of runs in sorted keys, and each row's run."""
    new = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    return np.flatnonzero(new), np.cumsum(new) - 1


def in_parts(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, rising, and the places where it does."""
    order, ends = np.argsort(parts, kind="stable"), np.bincount(parts, minlength=PARTS).cumsum()
    return ((p, places) for p, places in enumerate(np.split(order, ends[:-1])) if len(places))


def _sums(starts: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    return [np.add.reduceat(c, starts) if len(starts) else c for c in columns]


class Level:
    """Contexts of one depth: counts and weighted probabilities.

    A key names the bit (a one and the bits before it) in its highest byte; the context's bytes
    follow, nearest first. So the contexts below a shorter one lie side by side in sorted keys.
    ``parent`` is each context's place among those one byte shorter.
    """

    def __init__(self, keys, zeros, ones, below, parent=None):
        self.keys, self.zeros, self.ones, self.parent = keys, zeros, ones, parent
        self.weighted, self.itself = _estimate(zeros, ones), None
        if below is not None:  # half the weight for the context itself, half for its longer ones; the deepest stands alone
            ahead = self.weighted - below
            small = np.exp(-np.abs(ahead))
            self.weighted = np.maximum(self.weighted, below) + np.log((1 + small) / 2)
            self.itself = np.where(ahead > 0, 1, small) / (1 + small)

    def shorter(self, depth: int) -> Level:
        """The contexts of ``depth`` bytes, one less than here."""
        keys = _cut(self.keys, depth)
        starts, self.parent = _group(keys)
        return Level(keys[starts], *_sums(starts, self.zeros, self.ones, self.weighted))


def _cut(keys: np.ndarray, depth: int) -> np.ndarray:
    rest = np.uint64(8 * (DEPTH - depth))
    return keys >> rest << rest


def tree_levels(sequences: np.ndarray, counts: np.ndarray, bit: int, top: int = 0) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Levels from depth ``top`` to ``DEPTH`` of the context trees of one bit (0 to 7, the highest first) of a
    byte, from rising counted sequences; each sequence's place in the deepest level; and its bit."""
    byte = (sequences & np.uint64(0xFF)).astype(np.uint16)
    names, one = (1 << bit | byte >> (8 - bit)).astype(np.uint8), (byte >> (7 - bit) & 1).astype(bool)
    order = np.argsort(names, kind="stable")  # leaves the contexts of a name in their order
    starts, run = _group(keys := (sequences >> np.uint64(8) | names.astype(np.uint64) << np.uint64(56))[order])
    place = np.empty(len(keys), np.int64)
    place[order] = run
    levels = [Level(keys[starts], *_sums(starts, np.where(one, 0.0, counts)[order], np.where(one, counts, 0.0)[order]), None)]
    for depth in range(DEPTH - 1, top - 1, -1):
        levels.append(levels[-1].shorter(depth))
    return levels[::-1], place, one


# Before any context: nothing mixed yet, all weight left, and even odds.
START = (np.zeros(1), np.ones(1), np.full(1, 0.5))


def descend(levels: list[Level], state: tuple) -> tuple:
    """Mix the estimates of ever longer contexts: the probability of a one mixed so far, the weight left
    for longer contexts, and the estimate of the longest one that occurred in training."""
    for level in levels:
        mixed, left, p = (x[level.parent] for x in state)
        n = level.zeros + level.ones
        p = np.where(n > 0, (level.ones + 0.5) / (n + 1), p)
        stay = np.where(n > 0, left if level.itself is None else left * level.itself, 0)
        state = mixed + stay * p, left - stay, p
    return state


def bit_cost(place: np.ndarray, one: np.ndarray, state: tuple) -> np.ndarray:
    """Natural logarithm of the mixed probability of each sequence's bit after its context.

    Weight that a context leaves to longer ones stays with the longest one that occurred in training.
    """
    mixed, left, p = state
    chance = (mixed + left * p)[place]
    return np.log(np.maximum(np.where(one, chance, 1 - chance), 1e-300))


def merged(pieces: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct sequences of packed pieces, rising, with their counts; where each piece's sequences
    stand among them, and where the next piece starts."""
    halves = [np.split(unpack(x), 2) for x in pieces]
    known, where = np.unique(np.concatenate([h[0] for h in halves]).view(np.uint64), return_inverse=True)
    return known, np.bincount(where, np.concatenate([h[1] for h in halves])), where, np.cumsum([len(h[0]) for h in halves])


def sequence_scores(pieces: DataFrame) -> DataFrame:
    """The natural logarithm of the model's probability of every sequence in ``pieces``.

    ``pieces`` has a ``block``, a ``part`` of the trees and ``sequences``: rising sequences of that part,
    then their counts, packed. Returns ``block``, ``part`` and ``costs``, packed in the same order.

    A task holds one part of the trees, one bit at a time, below the two nearest context bytes. The few
    contexts of depth 0 and 1 are built from the parts' sums.
    """
    def roots(rows: pd.DataFrame) -> pd.DataFrame:
        known, n, _, _ = merged(rows["sequences"])
        tops = [tree_levels(known, n, bit, 2)[0][0] for bit in range(8)]
        return pd.concat([pd.DataFrame({"key": _cut(t.keys, 1).astype(np.int64), "zeros": t.zeros, "ones": t.ones,
                                        "weighted": t.weighted}) for t in tops])

    # At most 2^16 rows, whatever the corpus: one context byte and 255 bits.
    parts = pieces.groupBy("part").applyInPandas(roots, "key long, zeros double, ones double, weighted double")
    summed = store(parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]), "contexts")
    tops = summed.toPandas()
    discard(summed)
    keys = tops["key"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    one_byte = Level(keys[order], *(tops[c].to_numpy(float)[order] for c in ("zeros", "ones")), tops["weighted"].to_numpy(float)[order])
    no_byte = one_byte.shorter(0)
    no_byte.parent = np.zeros(len(no_byte.keys), np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast((one_byte.keys, descend([no_byte, one_byte], START)))

    def costs(rows: pd.DataFrame) -> pd.DataFrame:
        known, n, where, ends = merged(rows["sequences"])
        above, state = shared.value
        cost = np.zeros(len(known))
        for bit in range(8):
            levels, place, one = tree_levels(known, n, bit, 2)
            levels[0].parent = np.searchsorted(above, _cut(levels[0].keys, 1))
            cost += bit_cost(place, one, descend(levels, state))
        # Half precision: off by a two-thousandth at most, and either way.
        each = np.split(cost.astype(np.float16)[where], ends[:-1])
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "costs": [pack(c) for c in each]})

    return pieces.groupBy("part").applyInPandas(costs, "block long, part int, costs binary")


def pack(values: np.ndarray) -> bytes:
    """Numbers compressed with equal bytes of all values side by side."""
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    """What ``pack`` was given, if its values were of that kind."""
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def word_counts(pieces: DataFrame, width: int) -> DataFrame:
    """How often the words of each piece occur in all of them.

    ``pieces`` has a ``block``, a ``part`` of the vocabulary, ``vocabulary`` (distinct words of that part)
    and ``counts`` (for each of ``width`` classes how often each word occurs in the block's training texts).
    The counts become those of all blocks. One more row for each part, without a block, has its ``totals``: the
    occurrences by class, the words that occur and those that occur once.
    """
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        listed = [zlib.decompress(x).split(b" ") for x in rows["vocabulary"]]
        ends = np.cumsum([len(x) for x in listed])
        where, words = pd.factorize(np.array([w for x in listed for w in x], object))
        here = np.concatenate([unpack(x).reshape(width, -1) for x in rows["counts"]], axis=1)
        summed = np.stack([np.bincount(where, c, len(words)) for c in here]).astype(np.int64)
        n = summed.sum(0)
        out = rows.assign(counts=[pack(c.ravel()) for c in np.split(summed[:, where], ends[:-1], axis=1)], totals=None)
        return pd.concat([out, pd.DataFrame({"part": rows["part"].iloc[:1], "totals": [[*summed.sum(1), (n > 0).sum(), (n == 1).sum()]]})])

    return pieces.groupBy("part").applyInPandas(
        count, "block long, part int, vocabulary binary, numbers binary, counts binary, totals array<long>")


def count_sequences(learned: list[bytes], others: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of all texts, rising, and how often each occurs in the learned ones."""
    found = []
    for texts in (learned, others):
        ordered = np.sort(byte_sequences(texts)[0]) if texts else np.zeros(0, np.uint64)
        starts, _ = _group(ordered)
        found.append((ordered[starts], np.diff(np.r_[starts, len(ordered)])))
    (known, times), (rest, _) = found
    rest = np.setdiff1d(rest, known, assume_unique=True)
    at = np.searchsorted(known, rest)
    return np.insert(known, at, rest), np.insert(times, at, 0)


def sequence_costs(texts: list[bytes], packed: list[bytes]) -> np.ndarray:
    """The cost of every byte of the texts, from the packed costs of their distinct sequences in each part."""
    found, _ = byte_sequences(texts)
    order = np.argsort(found)
    found = found[order]
    starts, run = _group(found)
    cost = np.empty(len(starts), np.float32)
    cost[np.argsort(part_of(found[starts]), kind="stable")] = np.concatenate([unpack(x, np.float16) for x in packed])
    out = np.empty(len(found), np.float32)
    out[order] = cost[run]
    return out


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                    class_col: str | None = None, max_classes: int = 16) -> DataFrame:
    """Score every text with a model of the texts for which ``learn`` is true.

    A text is a sequence of words (A-Z lower-cased) and one end. Returns one row per input row: the
    id, ``n_tokens`` (words and the end), ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed token frequencies) and
    ``score`` (log10 probability under the model: bytes, so a new word costs only what its letters do).
    ``learned`` repeats the condition.

    With ``class_col`` (such as the language), word frequencies are kept for each of the
    ``max_classes`` most frequent classes of the training texts, all others together, and a text's
    probability is the mixture over all classes. A text's own class is not looked at. It is also the
    mixture over two shares of spelled words: that of new words, and one half, which lets the words
    before a word count more.

    A NULL text counts as empty: just its end. A NULL condition counts as false. Repeated rows are
    counted and scored each. Other columns are ignored, whatever their names. An empty table gives
    no rows; without training texts every estimate starts from nothing.
    """
    learned = F.coalesce(learn, F.lit(False))
    classes = [] if class_col is None else [r[0] for r in docs.where(learned).groupBy(F.col(class_col).cast("string")).count()
                                            .orderBy(F.desc("count"), class_col).limit(max_classes).collect()]
    of = F.lit(len(classes))
    for k, name in enumerate(classes):
        of = F.when(F.col(class_col).cast("string").eqNullSafe(F.lit(name)), k).otherwise(of)
    width = len(classes) + 1
    rows = docs.select(F.col(id_col).alias("id"), learned.alias("learned"), of.alias("class"), text_of(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def blocks(batches):
        """Blocks of documents: a row per document with its words as numbers, and for every part of the
        vocabulary and of the trees a row with the block's words or byte sequences."""
        block, words, learned, texts, held = TaskContext.get().partitionId() << 24, {}, np.zeros((1024, width), np.int64), ([], []), 0
        columns = ("id", "learned", "words", "part", "vocabulary", "numbers", "counts", "sequences")

        def row(n, **given):
            return {"block": [block] * n} | dict.fromkeys(columns, [None] * n) | given

        def contents():
            listed = list(words)
            for p, numbers in in_parts(np.array([zlib.crc32(w) % PARTS for w in listed], np.uint16)):
                yield row(1, part=[p], vocabulary=[zlib.compress(b" ".join([listed[i] for i in numbers]), 1)],
                          numbers=[pack(numbers)], counts=[pack(learned[numbers].T.ravel())])
            found, times = count_sequences(texts[1], texts[0])
            for p, places in in_parts(part_of(found)):
                yield row(1, part=[p], sequences=[pack(np.r_[found[places].view(np.int64), times[places]])])

        for b in batches:
            of, packed = [], []
            for yes, kind_of, text in zip(b["learned"], b["class"], b["text"], strict=True):
                if len(words) > BLOCK_WORDS or held > BLOCK_BYTES:
                    yield from contents()
                    block, words, learned, texts, held = block + 1, {}, np.zeros((1024, width), np.int64), ([], []), 0
                found = [*_WORD.findall(text.encode().lower()), _END]
                numbers = np.array([words.setdefault(w, len(words)) for w in found], np.int64)
                if len(words) > len(learned):
                    learned = np.concatenate([learned, np.zeros((len(words), width), np.int64)])
                if yes:
                    np.add.at(learned[:, kind_of], numbers, 1)
                texts[yes].append(b" ".join(found))
                held += len(texts[yes][-1])
                of.append(block)
                packed.append(pack(numbers))
            yield row(len(of), block=of, id=b["id"], learned=b["learned"], words=packed)
        if words:
            yield from contents()

    split = store(map_batches(rows, f"block long, id {kind}, learned boolean, words binary, part int, vocabulary binary, "
                              "numbers binary, counts binary, sequences binary", blocks), "word-blocks")
    costs = store(sequence_scores(split.where("sequences is not null").select("block", "part", "sequences")), "sequence-costs")
    counted = store(word_counts(split.where("vocabulary is not null").select(
        "block", "part", "vocabulary", "numbers", "counts"), width), "word-counts")
    texts = store(split.where("words is not null").select(F.col("block").alias("of"), "id", "learned", "words"), "texts-as-words")
    discard(split)
    *sizes, distinct, once = counted.where("totals is not null").agg(
        *[F.coalesce(F.sum(F.col("totals")[k]), F.lit(0)) for k in range(width + 2)]).first()
    total, sizes = sum(sizes), np.array(sizes, float)
    shares = ((once + 1) / (total + 2), 0.5)  # how often a word is new, as words seen once suggest; and even odds
    # What a block needs to know: its words with their counts by class, and the costs of its sequences.
    back = counted.where("totals is null").drop("totals").unionByName(costs, allowMissingColumns=True)

    def added(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        named = known["vocabulary"].notna()
        vocabulary, priced = known[named], known[~named].sort_values("part")
        order = np.argsort(np.concatenate([unpack(x) for x in vocabulary["numbers"]]))
        listed = [w for x in vocabulary["vocabulary"] for w in zlib.decompress(x).split(b" ")]
        words = [listed[i] for i in order]
        by_class = np.concatenate([unpack(x).reshape(width, -1) for x in vocabulary["counts"]], axis=1).T[order].astype(float)
        lengths, n = np.array([len(w) + 1 for w in words]), by_class.sum(1)
        numbers_of = [unpack(x) for x in texts["words"]]
        costs = sequence_costs([b" ".join([words[i] for i in part]) for part in numbers_of], list(priced["costs"]))
        at = 0  # the first byte not yet added up
        prior = np.log((sizes + 1e-3) / (sizes + 1e-3).sum()) - np.log(len(shares))
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        whole = by_class / np.maximum(sizes, 1)
        out = []
        for k in range(0, len(texts), 256):
            parts = numbers_of[k:k + 256]
            numbers, firsts = np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
            ends = np.cumsum(lengths[numbers])
            spelled = np.add.reduceat(costs[at:at + ends[-1]].astype(float), np.r_[0, ends[:-1]])
            at += ends[-1]
            # A text's probability for every share of spelled words and every class.
            each = []
            for s in shares:
                either = s * np.exp(spelled)[:, None] + (1 - s) * whole[numbers]
                tiny = either < 1e-280  # a long word that no text of the class has
                each.append(prior + np.add.reduceat(np.where(
                    tiny, (np.log(s) + spelled)[:, None], np.log(np.where(tiny, 1, either))), firsts))
            out.append(pd.DataFrame({
                "n_tokens": [len(x) for x in parts], "n_known": np.add.reduceat((n[numbers] > 0).astype(np.int64), firsts),
                "base_score": np.add.reduceat(base[numbers], firsts),
                "score": np.logaddexp.reduce(np.concatenate(each, axis=1), axis=1) / np.log(10)}))
        result = pd.concat(out, ignore_index=True)
        return pd.concat([texts[["id", "learned"]].reset_index(drop=True), result], axis=1)

    out = texts.groupBy("of").cogroup(back.groupBy("block")).applyInPandas(
        added, f"id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return out.select(F.col("id").alias(id_col), "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                      "base_score", "score")
