"""Corpus profile: length features, equal-width histograms, bands, quantiles.

Histograms follow NumPy's equal-width rule exactly: edges are
``lo + k * ((hi - lo) / bins)`` in doubles with the last edge ``hi``,
bins are half-open except the last, and a constant column spans
``value - 0.5 .. value + 0.5``.  A value's bin is estimated by scaling,
clamped, then moved by one when it lies outside its double edges, so it
agrees with ``numpy.histogram`` on every edge case.  The only global
values are min and max per metric (one row per metric, broadcast).  The
values alone are first stored in the checkpoint folder, so an expensive
input is evaluated once; they are then counted straight into bins, and only
partial bin counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editcorpus.functions.text import code_points
from editcorpus.session import ensure_checkpoint_dir

LENGTH_FEATURES = ("before_len", "after_len", "total_len", "diff_len", "diff_len_norm")


def length_features(records: DataFrame) -> DataFrame:
    """Adds the five length measures of a record (code points)."""
    b = code_points("before")
    a = code_points("after")
    return records.withColumns(
        {
            "before_len": b,
            "after_len": a,
            "total_len": b + a,
            "diff_len": F.abs(a - b),
            "diff_len_norm": F.try_divide(F.abs(a - b).cast("double"), F.greatest(b, a).cast("double")),
        }
    )


def metric_values(features: DataFrame, metrics: dict[str, list[str]]) -> DataFrame:
    """``(metric, value)`` rows; a metric may pool several columns."""
    parts = []
    for metric, cols in metrics.items():
        for c in cols:
            parts.append(F.struct(F.lit(metric).alias("metric"), F.col(c).cast("double").alias("value")))
    return features.select(F.explode(F.array(*parts)).alias("mv")).select("mv.metric", "mv.value")


def _edge(lo: Column, hi: Column, k: Column, bins: int) -> Column:
    return F.when(k >= bins, hi).otherwise(lo + k.cast("double") * ((hi - lo) / F.lit(float(bins))))


def histogram(values: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram of ``value`` per ``metric``; every bin appears.

    ``values`` has columns ``metric`` and ``value`` (NULL and NaN are
    left out).  Returns ``metric, bin, lo, hi, count``.
    """
    v = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    ensure_checkpoint_dir(values.sparkSession)
    v = v.checkpoint()
    stats = v.groupBy("metric").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    stats = stats.select(
        "metric",
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    )
    lo, hi, x = F.col("lo"), F.col("hi"), F.col("value")
    est = ((x - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int")
    est = F.when(est >= bins, F.lit(bins - 1)).otherwise(est)
    down = F.when(x < _edge(lo, hi, est, bins), est - 1).otherwise(est)
    up = F.when((x >= _edge(lo, hi, down + 1, bins)) & (down != bins - 1), down + 1).otherwise(down)
    # stats holds one row per metric: a bounded broadcast.
    counts = v.join(F.broadcast(stats), "metric").groupBy("metric", up.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = stats.select("metric", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["metric", "bin"], "left").select(
        "metric",
        F.col("bin").cast("int").alias("bin"),
        _edge(lo, hi, F.col("bin"), bins).alias("lo"),
        _edge(lo, hi, F.col("bin") + 1, bins).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def column_histogram(df: DataFrame, value: Column, bins: int = 100) -> DataFrame:
    """Histogram of one expression: ``bin, lo, hi, count``."""
    vals = df.select(F.lit("value").alias("metric"), value.cast("double").alias("value"))
    return histogram(vals, bins).drop("metric")


def in_band(value: Column, lo: float, hi: float, inclusive: bool = True) -> Column:
    if inclusive:
        return (value >= lo) & (value <= hi)
    return (value > lo) & (value < hi)


def band(features: DataFrame, column: str = "diff_len", lo: float = 30000, hi: float = 40000, inclusive: bool = True) -> DataFrame:
    """Records whose ``column`` lies in ``[lo, hi]`` (or ``(lo, hi)``)."""
    return features.where(in_band(F.col(column), lo, hi, inclusive))


def rows_at(df: DataFrame, order_col: str, offset: int, n: int) -> DataFrame:
    """Rows ``offset .. offset + n - 1`` by ``order_col`` with their 0-based ``rank``.

    A spot check: only ``offset + n`` rows reach the final task.
    """
    picked = df.orderBy(order_col).limit(offset + n)
    ranked = picked.withColumn(
        "rank",
        (F.row_number().over(Window.orderBy(order_col)) - 1).cast("int"),
    )
    return ranked.where(F.col("rank") >= offset)


def quantiles(values: DataFrame, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per metric (rank error about 1/accuracy) and exact counts."""
    v = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    agg = v.groupBy("metric").agg(
        F.percentile_approx("value", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "metric",
        F.posexplode("q").alias("i", "value"),
        "n",
    ).select(
        "metric",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"),
        "n",
    )

