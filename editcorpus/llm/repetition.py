"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Every text is read once.  Polynomial rolling hashes give all its n-grams of
any length from one prefix sum; equal hashes are compared word by word, so a
chance collision never counts as a repeat.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")

MIN_WORDS = 20
#: Words of the windows behind ``n_repeat_words``, and the largest share of words inside repeated ones.
WINDOW, MAX_REPEAT_SHARE = 8, 0.3
#: Largest share of a text's word characters inside repeated n-grams, by n.
NGRAM_LIMITS: Mapping[int, float] = {5: 0.4, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.3}
#: Largest share of a text's word characters on lines that stand in it more than once.
LINE_LIMIT = 0.35

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, line_share double, ngram_shares array<double>"


class Measures(NamedTuple):
    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    line_share: float = 0.0
    ngram_shares: tuple[float, ...] = ()


class Rolling:
    """Hashes of every run of consecutive ids, of any length, modulo 2^64."""

    def __init__(self, ids: np.ndarray, seed: int = 0):
        base = 0x9E3779B97F4A7C15 + 2 * seed  # odd, so it has an inverse
        steps = np.ones(len(ids) + 1, np.uint64)
        steps[1:] = base
        back = steps.copy()
        back[1:] = pow(base, -1, 1 << 64)
        self.back = np.multiply.accumulate(back)
        mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * np.multiply.accumulate(steps)[:-1], dtype=np.uint64)])

    def of(self, n: int, starts: np.ndarray) -> np.ndarray:
        """The hashes of the n-grams that start at ``starts``."""
        return (self.sums[starts + n] - self.sums[starts]) * self.back[starts]


def repeated(ids: np.ndarray, lengths: Iterable[int]) -> dict[int, np.ndarray]:
    """For each length n, which of ``ids`` lie inside an n-gram that occurs more than once."""
    inside = {n: np.zeros(len(ids), bool) for n in lengths}
    rolling, seed = Rolling(ids), 0
    starts = np.arange(len(ids))  # where n-grams that may repeat start: a longer one repeats only if its beginning does
    for n in sorted(inside):
        starts = starts[starts <= len(ids) - n]
        while len(starts):
            hashes = rolling.of(n, starts)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            same = np.flatnonzero(hashes[1:] == hashes[:-1])
            a, b = starts[order[same]], starts[order[same + 1]]
            if all(np.array_equal(ids[a + k], ids[b + k]) for k in range(n)):
                starts = np.union1d(a, b)
                edges = np.zeros(len(ids) + 1, np.int64)
                edges[starts] += 1
                edges[starts + n] -= 1
                inside[n] = np.cumsum(edges[:-1]) > 0
                break
            seed += 1  # two different n-grams met in one hash: hash anew
            rolling = Rolling(ids, seed)
    return inside


def measure(text: str | None, lengths: tuple[int, ...] = tuple(NGRAM_LIMITS)) -> Measures:
    """All measures of one text; a null text has no words."""
    words = WORD.findall(text or "")
    if not words:
        return Measures(n_symbols=len(SYMBOL.findall(text or "")), ngram_shares=(0.0,) * len(lengths))
    known: dict[str, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    chars = int(sizes.sum())
    inside = repeated(ids, {WINDOW, *lengths})
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return Measures(
        len(words),
        chars,
        len(SYMBOL.findall(text)),
        lines.total() - len(lines),
        int(inside[WINDOW].sum()),
        sum(n * sum(map(len, WORD.findall(line))) for line, n in lines.items() if n > 1) / chars,
        tuple(float(sizes[inside[n]].sum() / chars) for n in lengths),
    )


def judge_repetition(docs: DataFrame, ngram_limits: Mapping[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with the measures of its whole ``text``, ``base_failed`` and ``kept``.

    The base rules ask for ``MIN_WORDS`` words and at most ``MAX_REPEAT_SHARE``
    of them in repeated windows; texts that meet them are kept if no share of
    characters is above its limit.  ``ngram_shares`` follows ``ngram_limits``.
    Null and empty texts have no words and fail; repeated rows are judged
    alike; an empty table gives no rows.
    """
    lengths = tuple(ngram_limits)

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, lengths) for t in texts], columns=Measures._fields)

    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > F.lit(MAX_REPEAT_SHARE).cast("decimal(4,3)") * F.col("n_words"))
    limits = F.array(*[F.lit(float(x)) for x in ngram_limits.values()])
    over = F.exists(F.zip_with("ngram_shares", limits, lambda share, limit: share > limit), lambda x: x)
    measured = docs.select(F.struct("*").alias("doc"), measures("text").alias("m")).select("doc", "m.*")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~over & (F.col("line_share") <= line_limit))


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_repetition` keeps."""
    return judge_repetition(docs).where("kept").select("doc.*")
