"""Toxicity from document labels alone, by multiple-instance learning.

A document is toxic if at least one of its sentences is.  Each sentence with a
weighted word or word beginning has a logistic score; the document's score is
that of its most toxic sentence, so that length alone never makes a text toxic.
Training sees only document labels, through the noisy-or of the same
sentences, yet the fitted sentence scores point at the offending ones.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editcorpus.llm.labels import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
#: Letters of the word beginnings that count as features beside the word, so
#: that inflected and compounded forms share what is learned about a stem.
STEMS = range(3, 10)


def features(word: str) -> list[str]:
    """The word itself and its proper beginnings, marked by a trailing hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if n < len(word))]


def sentence_features(sentence: str) -> set[str]:
    return {f for w in set(WORD.findall(sentence)) for f in features(w)}


class SentenceModel:
    """Weights of word features and the bias of a sentence's logistic score."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._weighted = lru_cache(1 << 16)(self._find)

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias)

    def _find(self, word: str) -> tuple[str, ...]:
        return tuple(f for f in features(word) if f in self.weights)

    def sentences(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and start, end and score of its sentences that hold a weighted feature."""
        lowered = text.lower()
        if len(lowered) != len(text):  # a letter whose lower case is longer: keep positions
            lowered = "".join(c.lower()[0] for c in text)
        found = []
        if any(map(self._weighted, set(WORD.findall(lowered)))):
            for m in SENTENCE.finditer(lowered):
                if hits := {f for w in WORD.findall(m.group()) for f in self._weighted(w)}:
                    found.append((m.start(), m.end(), self.bias + sum(self.weights[f] for f in sorted(hits))))
        scored = [(a, b, float(1 / (1 + np.exp(-s)))) for a, b, s in found]
        return max((p for _, _, p in scored), default=0.0), scored


def _document_counts(texts: list[str], y: np.ndarray) -> dict[str, list[int]]:
    """In how many documents of either label each feature is, for features that may be in 5 or more.

    A first pass counts hashes in a fixed table, so that the many rare
    features never have to be held at once.
    """
    rough = np.zeros(1 << 22, np.int32)
    for text in texts:
        rough[[crc32(f.encode()) & (len(rough) - 1) for f in sentence_features(text)]] += 1
    counts: dict[str, list[int]] = {}
    for text, label in zip(texts, y):
        for f in sentence_features(text):
            if rough[crc32(f.encode()) & (len(rough) - 1)] >= 5:
                counts.setdefault(f, [0, 0])[int(label)] += 1
    return counts


def fit(sample: pd.DataFrame, n_words: int = 2000, steps: int = 300, rate: float = 0.1, l2: float = 2e-6, min_lift: float = 3.0, emphasis: float = 5.0) -> SentenceModel:
    """Fit to ``text``, ``label`` and ``weight`` of whole documents.

    The ``n_words`` word features whose document frequency differs most between the
    labels are used.  Noisy-or likelihood is maximised by Adam steps
    with a small L2 penalty; sentences without any of the features take no part.
    Toxic documents count ``emphasis`` times, so that words seen in few of them
    still get enough weight.
    Without a document of either label every score is near 0.
    """
    if sample["label"].nunique() < 2:
        return SentenceModel({}, -20.0)
    y, weight = sample["label"].to_numpy(bool), sample["weight"].to_numpy(float)
    weight = np.where(y, emphasis * weight, weight)
    weight /= weight.mean()
    texts = [t.lower() for t in sample["text"]]
    n = np.bincount(y, minlength=2)
    lift = {}
    for w, seen in _document_counts(texts, y).items():
        if sum(seen) >= 5:
            a, b = seen[1] / n[1], seen[0] / n[0]
            lift[w] = abs(a - b) / np.sqrt(a / n[1] + b / n[0])
    words = sorted((w for w in lift if lift[w] >= min_lift), key=lambda w: (-lift[w], w))[:n_words]
    column = {w: i for i, w in enumerate(words)}
    bag, row, col, k = [], [], [], 0
    for d, text in enumerate(texts):
        for s in SENTENCE.findall(text):
            if hits := [column[w] for w in sentence_features(s) & column.keys()]:
                row += [k] * len(hits)
                col += hits
                bag.append(d)
                k += 1
    bag, row, col = (np.array(a, np.int64) for a in (bag, row, col))
    theta = np.zeros(len(words) + 1)
    theta[-1] = -5.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(row, theta[col], k)
        p = 1 / (1 + np.exp(-z))
        clean = np.maximum(np.bincount(bag, np.logaddexp(0, z), len(y)), 1e-12)
        pull = weight * np.where(y, -1 / np.expm1(np.minimum(clean, 500)), 1.0) / len(y)
        each = p * pull[bag]
        gradient = np.append(np.bincount(col, each[row], len(words)) + l2 * theta[:-1], each.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({w: float(theta[i]) for w, i in column.items() if abs(theta[i]) > 0.05}, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = 2500, max_chars: int = 20_000, seed: int = 8) -> SentenceModel:
    """Fit a model to a bounded sample: at most ``per_label`` documents of each label."""
    return fit(labelled_sample(docs, labels, label, per_label, max_chars, seed))


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``(doc_id, score, sentences)`` for every row.

    ``sentences`` lists start, end (code points) and score of each sentence
    that holds a weighted word.  Null and empty texts have no sentence and
    score 0.  Repeated rows are scored alike; other columns are ignored.
    """

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.sentences(t or "") for t in texts], columns=["score", "sentences"])

    scored = docs.select("doc_id", score("text").alias("found"))
    return scored.select("doc_id", "found.score", "found.sentences")


def keep_clean(docs: DataFrame, model: SentenceModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns kept."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.sentences(t or "")[0]).astype("float64")

    return docs.where(score("text") < threshold)
