"""Text quality by compression with dictionaries of good and bad text.

Text compresses better with a dictionary built from its own kind.  Each text
is cut into blocks, every block is compressed with both dictionaries, and the
difference of the compressed sizes, as a share of the text's own size, is
calibrated to the probability that the text is good.  Endless repetition
shrinks to nothing with either dictionary, so its difference is near 0, well
below that of good prose.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editcorpus.llm.labels import labelled_sample

#: Bytes compressed at once: short enough for the dictionary to matter throughout a long text.
BLOCK = 2048


@dataclass
class CompressionModel:
    """Dictionaries for bad and good text and the calibration of their size difference."""

    dictionaries: tuple[bytes, bytes]
    #: Rising edges of the size difference and the score at each.
    edges: list[float] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    #: The share of good text, which texts without a byte score.
    prior: float = 0.5
    level: int = 3

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def difference(self, text: str) -> float:
        """How much smaller ``text`` gets with the good dictionary, as a share of its size."""
        if self._compressors is None:
            options = {"level": self.level, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self._compressors = []
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(content)
                known.precompute_compress(level=self.level)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=known, **options))
        data = text.encode("utf-8", "replace")
        bad, good = (sum(len(c.compress(data[i : i + BLOCK])) for i in range(0, len(data), BLOCK)) for c in self._compressors)
        return (bad - good) / max(1, len(data))

    def score(self, text: str | None) -> float:
        if not text or not self.edges:
            return self.prior
        return float(np.interp(self.difference(text), self.edges, self.scores))


def fit(sample: pd.DataFrame, dictionary_bytes: int = 112_640) -> CompressionModel:
    """Fit to ``text``, ``label`` (1 is good) and ``weight``.

    Half of the sample builds the dictionaries; the other half calibrates the
    difference, by pooling neighbours until the share of good texts rises
    with it.  Without enough text of either label every score is the share of
    label 1, or 0.5 without labels.
    """
    total = sample["weight"].sum()
    prior = float((sample["weight"] * sample["label"]).sum() / total) if total else 0.5
    build, calibrate = sample.iloc[::2], sample.iloc[1::2]
    dictionaries = []
    for label in (0, 1):
        data = [t.encode("utf-8", "replace") for t in build.loc[build["label"] == label, "text"]]
        blocks = [d[i : i + BLOCK] for d in data for i in range(0, len(d), BLOCK)]
        try:
            dictionaries.append(zstandard.train_dictionary(min(dictionary_bytes, sum(map(len, blocks)) // 4), blocks).as_bytes())
        except (zstandard.ZstdError, ValueError):  # too little text to build one
            return CompressionModel((b"", b""), prior=prior)
    model = CompressionModel(tuple(dictionaries), prior=prior)
    calibrate = calibrate[calibrate["text"] != ""]
    x = np.array([model.difference(t) for t in calibrate["text"]])
    if not len(x):
        return model
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # sum of x, good weight, weight
    w, y = calibrate["weight"].to_numpy()[order], calibrate["label"].to_numpy()[order]
    for xi, yi, wi in zip(x[order], y, w):
        pools.append([xi * wi, yi * wi, wi])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    model.edges = [a / n for a, _, n in pools]
    model.scores = [(good + prior) / (n + 1) for _, good, n in pools]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 3000, max_chars: int = 20_000, seed: int = 1) -> CompressionModel:
    """Fit a model to a bounded sample: at most ``per_label`` documents of each label."""
    return fit(labelled_sample(docs, labels, label, per_label, max_chars, seed))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts score the share of good text.

    Whole texts are scored, repeated rows alike; other columns are ignored.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return docs.select("doc_id", score("text").alias("score"))
