"""Language identification by sparse multinomial logistic regression on character n-grams.

A text becomes counts of its hashed 1- to 3-grams of characters, damped, weighted by inverse
document frequency and scaled to length 1. The weights are trained with the follow-the-regularised-
leader rule, whose L1 part keeps most of them at zero and whose L2 part keeps the rest small. A
temperature fitted on documents left out of the training turns the scores into probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import map_batches

FEATURES = 1 << 15
UNDETERMINED = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of the lower-cased text: features present and their damped counts."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    one = c * np.uint32(0x9E3779B1)
    two = one[:-1] + c[1:] * np.uint32(0x85EBCA6B) + np.uint32(1)
    three = two[:-1] + c[2:] * np.uint32(0xC2B2AE35) + np.uint32(1)
    grams = np.concatenate([one, two, three])
    grams ^= grams >> np.uint32(15)
    counts = np.bincount((grams * np.uint32(0x2C1B3C6D)) >> np.uint32(17), minlength=FEATURES)
    present = np.flatnonzero(counts)
    return present, np.log1p(counts[present]).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, one row of weights for each, inverse document frequencies and the temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 for a text without letters."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        p = _softmax(_logits(self.weights, *self.scaled(*ngram_counts(text))) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])

    def scaled(self, present, counts):
        return present, _unit(counts * self.idf[present])


def _unit(x):
    return x / max(float(np.sqrt(x @ x)), 1e-9)


def _logits(weights, present, values):
    return weights[:, present] @ values


def _softmax(x):
    e = np.exp(x - x.max())
    return e / e.sum()


def train_ftrl(examples, labels, classes: int, epochs: int = 3, alpha: float = 2.0, beta: float = 1.0,
               l1: float = 0.02, l2: float = 0.01, seed: int = 5) -> np.ndarray:
    """Weights (classes x features) from ``(features, values)`` examples, with an elastic-net penalty."""
    z, n = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def weights(at):
        part = z[:, at]
        return np.where(np.abs(part) <= l1, 0.0,
                        -(part - np.sign(part) * l1) / ((beta + np.sqrt(n[:, at])) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            at, x = examples[i]
            w = weights(at)
            error = _softmax(w @ x)
            error[labels[i]] -= 1
            g = error[:, None] * x
            grown = n[:, at] + g * g
            z[:, at] += g - (np.sqrt(grown) - np.sqrt(n[:, at])) / alpha * w
            n[:, at] = grown
    return weights(slice(None)).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the given scores explain the labels best."""
    def loss(t):
        x = logits / t
        top = x.max(1, keepdims=True)
        return float(np.mean(np.log(np.exp(x - top).sum(1)) + top[:, 0] - x[np.arange(len(x)), labels]))
    return float(min(np.geomspace(0.02, 20, 120), key=loss)) if len(labels) else 1.0


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       max_per_language: int = 800) -> LanguageModel:
    """Learn from the given documents whose text and language are not NULL.

    Document frequencies count every such document. The weights are fitted on a sample of about
    ``max_per_language`` documents of each language, so what the driver gathers does not grow with
    the table. Without any labelled document the model knows no language.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
        F.xxhash64(*docs.columns).alias("draw"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), 1.0)

    def frequencies(batches):
        total, rows = np.zeros(FEATURES, np.int64), 0
        for b in batches:
            rows += len(b["text"])
            for t in b["text"]:
                total[ngram_counts(t)[0]] += 1
        if rows:
            yield {"at": range(FEATURES + 1), "n": np.r_[total, rows]}

    found = map_batches(known.select("text"), "at int, n long", frequencies).groupBy("at").agg(F.sum("n").alias("n"))
    counted = np.zeros(FEATURES + 1)
    for r in found.collect():
        counted[r["at"]] = r["n"]
    idf = (np.log((1 + counted[-1]) / (1 + counted[:-1])) + 1).astype(np.float32)

    # A repeatable sample: rows whose hash lies below their language's share. The hash covers all columns, so
    # that copies of a text are drawn one by one.
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_per_language / n))])
    draw = F.pmod("draw", F.lit(1 << 40)) / float(1 << 40)

    def vectors(batches):
        for b in batches:
            found = [ngram_counts(t) for t in b["text"]]
            yield {"lang": b["lang"], "at": [f.astype(np.uint16).tobytes() for f, _ in found],
                   "x": [v.tobytes() for _, v in found]}

    sample = map_batches(known.where(draw < share[F.col("lang")]), "lang string, at binary, x binary", vectors)
    rows = sample.limit(2 * max_per_language * len(languages)).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["lang"], r["x"], r["at"]))
    examples = []
    for r in rows:
        at = np.frombuffer(r["at"], np.uint16).astype(np.int64)
        examples.append((at, _unit(np.frombuffer(r["x"], np.float32) * idf[at])))
    labels = np.array([languages.index(r["lang"]) for r in rows], int)
    spare = np.arange(len(rows)) % 5 == 4
    train = np.flatnonzero(~spare)
    weights = train_ftrl([examples[i] for i in train], labels[train], len(languages))
    left = np.array([_logits(weights, *examples[i]) for i in np.flatnonzero(spare)]).reshape(-1, len(languages))
    return LanguageModel(languages, weights, idf, fit_temperature(left, labels[spare]))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the probability of that language) to every document.

    Only the text is read. A NULL text or one without letters gets ``und`` and score 0, as does every
    text if the model knows no language. Input columns with these two names are replaced; all rows
    stay, repeated ones too.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights a language
    # The text travels once, as the last field of the row.
    others = [c for c in kept if c != text_col]
    rows = docs.select(F.struct(*others, F.col(text_col).cast("string").alias(text_col)).alias("row"))

    def predict(batches):
        for b in batches:
            found = [shared.value.predict(t) for t in b["row"].field(len(others)).to_pylist()]
            yield {"row": b["row"], "lang_pred": [x for x, _ in found], "score": [p for _, p in found]}

    out = map_batches(rows, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double", predict)
    return out.select(*[F.col("row")[c].cast(docs.schema[c].dataType).alias(c) for c in kept], "lang_pred", "score")


def confident(min_score: float = 0.5) -> Column:
    """Documents whose language is clear: one was found, with at least ``min_score``."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
