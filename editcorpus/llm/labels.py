"""Bounded, reproducible samples of labelled documents for fitting small models."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editcorpus.functions.hashing import stable_hash


def fold(doc_id: Column, n_folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``n_folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % n_folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int, max_chars: int, seed: int) -> pd.DataFrame:
    """``text``, ``label`` and ``weight`` of at most ``per_label`` documents for each of 0 and 1.

    The ids with the smallest hashes are taken from ``labels`` before any text
    is read; their whole texts follow, those over ``max_chars`` characters
    left out.  The weights restore the share of each label among the labelled
    rows and average 1.  Ids labelled more than once count once, with their
    largest label.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    size = dict(known.groupBy("label").count().collect())
    parts = []
    for value in sorted(size):
        chosen = known.where(F.col("label") == value).orderBy(stable_hash(seed, "doc_id"), "doc_id").limit(per_label)
        # At most per_label ids, so they can go to every task.
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= max_chars)
        picked = texts.join(F.broadcast(chosen), "doc_id").toPandas().drop_duplicates().sort_values(["doc_id", "text"])
        parts.append(picked[["text", "label"]].sample(frac=1, random_state=seed))
        parts[-1]["weight"] = size[value] / max(1, len(parts[-1]))
    sample = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"text": [], "label": [], "weight": []})
    sample["weight"] /= np.mean(sample["weight"]) if len(sample) else 1
    return sample
