"""Toxicity scores by weak supervision.

Many simple voters look at a text: terms that are typical of toxic documents (whole words and word
beginnings, found in a labelled sample), and patterns such as shouting. A generative label model
estimates by expectation maximisation how reliable each voter is, and how much voters repeat each
other, and so turns votes into a probability that a document is toxic. A linear classifier is then
trained on these probabilities, and calibrated on the labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import map_batches, text_of

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)
_PATTERNS = (re.compile(r"!{2,}"), re.compile(r"\b[A-Z]{4,}\b"), re.compile(r"\w\*{2,}"), re.compile(r"[?!]{3,}"))


def terms(text: str) -> set[str]:
    """The text's words in lower case, and the beginnings of longer ones (marked with a star)."""
    words = set(_WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in _STEMS if len(w) > n}


@dataclass(frozen=True)
class ToxicityModel:
    """Voting terms with their place among the features, the features' weights and the bias."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def votes(self, text: str) -> list[int]:
        """Voters that call the text toxic, by number; the patterns follow the terms."""
        words = set(_WORD.findall(text.lower()))
        found = {self.voters[w] for w in words if w in self.voters}
        for n in _STEMS:
            found.update(self.voters[s] for w in words if len(w) > n and (s := f"{w[:n]}*") in self.voters)
        return sorted(found) + [len(self.voters) + k for k, p in enumerate(_PATTERNS) if p.search(text)]

    def score(self, text: str) -> float:
        z = self.bias + float(self.weights[self.votes(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int, most: int) -> list[str]:
    """Terms far more frequent in toxic documents, from ``(term, toxic, clean)`` document counts."""
    scored = []
    for term, a, b in counts:
        p, q = (a + 0.1) / (toxic + 1), (b + 0.5) / (clean + 1)
        if a >= 3 and p > 5 * q:
            scored.append((-(a * np.log(p / q)), term))
    return [t for _, t in sorted(scored)[:most]]


def label_model(votes: np.ndarray, known: np.ndarray, prior: float, rounds: int = 20) -> np.ndarray:
    """Probability that each document is toxic, from 0/1 votes of many voters.

    The human label is one more voter, taken as right 98 times in 100. Voters that fire together
    beyond what the classes explain share one vote: each counts by one over the sum of its residual
    correlations.
    """
    label = np.where(known == 1, np.log(0.98 / 0.02), np.where(known == 0, np.log(0.02 / 0.98), 0.0))
    odds = np.log(prior / (1 - prior))
    p = 1 / (1 + np.exp(-(odds + label)))
    for _ in range(rounds):
        hit = [(w @ votes + 0.05) / (w.sum() + 1.0) for w in (1 - p, p)]
        centred = votes - np.outer(p, hit[1]) - np.outer(1 - p, hit[0])
        spread = np.sqrt((centred**2).mean(0)) + 1e-6
        shared = np.abs(centred.T @ centred / len(votes) / np.outer(spread, spread))
        share = 1 / np.maximum(1.0, np.where(shared > 0.1, shared, 0).sum(0))
        yes, no = np.log(hit[1] / hit[0]), np.log((1 - hit[1]) / (1 - hit[0]))
        z = odds + label + votes @ (share * (yes - no)) + (share * no).sum()
        new = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        if np.abs(new - p).max() < 1e-4:
            break
        p = new
    return new


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method: weights and bias."""
    x = np.c_[x, np.ones(len(x))]
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def labelled_sample(docs: DataFrame, text_col: str, label_col: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` of the documents with a label of 0 or 1, or all if there are fewer: ``text``, ``label``.

    Id and text decide together, so copies of a text are drawn one by one and reruns draw the same.
    """
    known = docs.where(F.col(label_col).isin(0, 1)).select(
        text_of(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.col(id_col).alias("id"))
    total = known.count()
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40)) / float(1 << 40)
    return known.where(draw < min(1.0, most / max(total, 1))).select("text", "label")


def fit_toxicity_model(docs: DataFrame, text_col: str = "text", label_col: str = "toxic", max_labelled: int = 16_000,
                       max_terms: int = 400, id_col: str = "doc_id") -> ToxicityModel:
    """Learn from a sample of at most about ``max_labelled`` documents with a label of 0 or 1.

    At most ``max_terms`` terms become voters. Without documents of both labels every text scores
    the share of toxic ones (0.5 if there is no label at all).
    """
    sample = labelled_sample(docs, text_col, label_col, id_col, max_labelled)

    def counted(batches):
        found: dict[str, list[int]] = {}
        for b in batches:
            for text, label in zip(b["text"], b["label"], strict=True):
                for t in terms(text):
                    found.setdefault(t, [0, 0])[label] += 1
            if len(found) > 500_000:  # hand over early, so a task's memory stays bounded
                yield {"term": list(found), "toxic": [n[1] for n in found.values()], "clean": [n[0] for n in found.values()]}
                found = {}
        yield {"term": list(found), "toxic": [n[1] for n in found.values()], "clean": [n[0] for n in found.values()]}

    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        share = min(max(toxic / (toxic + clean), 0.001), 0.999) if toxic + clean else 0.5
        return ToxicityModel({}, np.zeros(len(_PATTERNS)), float(np.log(share / (1 - share))))
    counts = map_batches(sample, "term string, toxic long, clean long", counted).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Only terms at least five times as frequent in toxic documents can vote.
    typical = counts.where((F.col("toxic") >= 3) & (F.col("toxic") / toxic > 5 * F.col("clean") / clean)).orderBy(
        F.desc(F.col("toxic") * F.log((F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean))), "term").limit(4 * max_terms)
    chosen = choose_terms([tuple(r) for r in typical.collect()], toxic, clean, max_terms)
    voters = {t: k for k, t in enumerate(chosen)}
    blank = ToxicityModel(voters, np.zeros(len(voters) + len(_PATTERNS)), 0.0)

    def cast(batches):
        for b in batches:
            yield {"votes": [blank.votes(t) for t in b["text"]], "label": b["label"]}

    rows = map_batches(sample, "votes array<int>, label int", cast).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["label"], r["votes"]))
    votes, labels = np.zeros((len(rows), len(blank.weights)), np.float32), np.array([r["label"] for r in rows])
    for k, r in enumerate(rows):
        votes[k, r["votes"]] = 1
    posterior = label_model(votes, labels, toxic / (toxic + clean))
    weights, bias = fit_linear(votes, posterior)
    # Calibrate: one slope and one shift that make the classifier's scores fit the labels.
    slope, shift = fit_linear((votes @ weights + bias)[:, None], labels.astype(float), ridge=0.1)
    slope = max(float(slope[0]), 0.1)
    return ToxicityModel(voters, weights * slope, bias * slope + shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic, to every document.

    Only the text is read, whole. A NULL text counts as empty and gets the score of a text without
    any vote. An input column named ``score`` is replaced; all rows stay, repeated ones too.
    """
    kept = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred terms
    rows = docs.select(F.struct(*kept).alias("row"), text_of(text_col).alias("text"))

    def score(batches):
        for b in batches:
            yield {"row": b["row"], "score": [shared.value.score(t) for t in b["text"]]}

    out = map_batches(rows, f"row {rows.schema['row'].dataType.simpleString()}, score double", score)
    return out.select(*[F.col("row")[c].alias(c) for c in kept], "score")
