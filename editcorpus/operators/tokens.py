"""Token-array operators: length filters, stop sequences, splits and batches.

All of them are Spark array expressions over ``ARRAY<INT>`` columns, so
they run inside the JVM.  Splits and batches need a global order; it
comes from ``ranking.with_global_rank`` (range-partitioned numbering), not
from a single-partition window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editcorpus.functions.hashing import hash_threshold, stable_hash
from editcorpus.operators.ranking import among_smallest, with_global_rank

EOS_ID = 50256
# Token ids of "</AFTER>" in the byte-level BPE vocabulary, the default stop.
AFTER_STOP = (3556, 8579, 5781, 29)
IGNORE_LABEL = -100


def within_token_limit(ids: Column, max_length: int = 1024) -> Column:
    """At most ``max_length + 1`` ids (the +1 leaves room for the shifted label)."""
    return F.size(ids) <= max_length + 1


def filter_token_length(df: DataFrame, max_length: int = 1024, col: str = "input_ids") -> DataFrame:
    return df.where(within_token_limit(F.col(col), max_length))


def stop_end(ids: Column, stop: tuple[int, ...]) -> Column:
    """Smallest 1-based end position at which ``ids`` completes ``stop``, else NULL."""
    m = len(stop)
    target = F.array(*[F.lit(int(t)) for t in stop])
    ends = F.filter(
        F.sequence(F.lit(m), F.size(ids)),
        lambda e: F.slice(ids, e - m + 1, m) == target,
    )
    return F.when(F.size(ids) >= m, F.array_min(ends))


def first_stop_end(ids: Column, stops: list[tuple[int, ...]]) -> Column:
    ends = [stop_end(ids, tuple(s)) for s in stops]
    return ends[0] if len(ends) == 1 else F.least(*ends)


def truncate_at_stop(df: DataFrame, stops: list[tuple[int, ...]] | None = None, col: str = "output_ids") -> DataFrame:
    """Cuts ``col`` after the first completed stop; adds ``stopped`` and ``n_kept``.

    NULL arrays stay NULL (``stopped`` false, ``n_kept`` NULL).
    """
    stops = stops or [AFTER_STOP]
    ids = F.col(col)
    cut = first_stop_end(ids, stops)
    return (
        df.withColumn("_cut", cut)
        .withColumn("_orig_len", F.size(ids))
        .withColumn(col, F.when(F.col("_cut").isNull(), ids).otherwise(F.slice(ids, 1, F.col("_cut"))))
        .withColumn("stopped", F.col("_cut").isNotNull())
        .withColumn("n_kept", F.size(col).cast("int"))
    )


def exact_test_count(n_rows: int, test_size: float) -> int:
    """``ceil(test_size * N)`` in doubles (101 rows at 0.01 give 2)."""
    return int(math.ceil(float(test_size) * float(n_rows)))


def exact_split(df: DataFrame, key_cols: list[str], test_size: float = 0.01, seed: int = 41) -> DataFrame:
    """Adds ``split``: the ``ceil(test_size * N)`` rows with the smallest key hash are 'test'."""
    hashed = df.withColumn("_h", stable_hash(seed, *key_cols))
    keys = hashed.select("_h", *key_cols)
    test = among_smallest(keys, "_h", key_cols, exact_test_count(keys.count(), test_size))
    return hashed.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_h")


def threshold_split(df: DataFrame, key_cols: list[str], test_size: float = 0.01, seed: int = 41) -> DataFrame:
    """Adds ``split`` by a hash threshold: no count, no ordering, no shuffle."""
    limit = hash_threshold(test_size)
    return df.withColumn(
        "split",
        F.when(stable_hash(seed, *key_cols) < F.lit(limit), F.lit("test")).otherwise(F.lit("train")),
    )


def number_batches(df: DataFrame, order_cols: list[str], batch_size: int = 8) -> DataFrame:
    """Adds ``batch_id`` (rank div batch_size) and ``pos`` (rank mod batch_size)."""
    ranked = with_global_rank(df, order_cols, "_rank")
    return ranked.withColumns(
        {
            "batch_id": (F.col("_rank") / batch_size).cast("bigint"),
            "pos": (F.col("_rank") % batch_size).cast("int"),
        }
    ).drop("_rank")


def assign_batches(df: DataFrame, order_cols: list[str], batch_size: int = 8, col: str = "input_ids") -> DataFrame:
    """Adds ``batch_id``, ``pos`` and the size of the ``longest`` row of the batch.

    ``order_cols`` are a key.  Ranks and lengths are found on the keys alone and
    joined back, so the token arrays are shuffled once at most.
    """
    sizes = df.select(*order_cols, F.size(col).alias("longest"))
    longest = F.max("longest").over(Window.partitionBy("batch_id"))
    places = number_batches(sizes, order_cols, batch_size).withColumn("longest", longest)
    return df.join(places, order_cols).select(*df.columns, "batch_id", "pos", "longest")


def collate(df: DataFrame, pad_id: int = EOS_ID, side: str = "right", col: str = "input_ids") -> DataFrame:
    """Pads each row of :func:`assign_batches` to its batch's longest; adds ``attention_mask`` and ``labels``.

    Labels equal the padded ids except ``-100`` wherever the id is the
    pad id (real end tokens included, since pad is the end token); they
    are not shifted.
    """
    if side not in ("left", "right"):
        raise ValueError("side must be 'left' or 'right'")
    ids = F.col(col)
    n_pad = F.col("longest") - F.size(ids)
    pad = F.array_repeat(F.lit(pad_id), n_pad)
    ones = F.array_repeat(F.lit(1), F.size(ids))
    zeros = F.array_repeat(F.lit(0), n_pad)
    if side == "right":
        padded, mask = F.concat(ids, pad), F.concat(ones, zeros)
    else:
        padded, mask = F.concat(pad, ids), F.concat(zeros, ones)
    out = df.withColumns({col: padded, "attention_mask": mask})
    return out.withColumn(
        "labels",
        F.transform(F.col(col), lambda x: F.when(x == pad_id, F.lit(IGNORE_LABEL)).otherwise(x)),
    ).drop("longest")
