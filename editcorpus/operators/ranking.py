"""Global row numbers without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.
Here rows are first cut into value ranges of the leading sort column
(bounds from ``percentile_approx``, fixed once on the driver as at most
``n_buckets`` literals), each range is numbered by its own window task,
and a per-range offset (one row per range, broadcast) makes the numbers
global.  The result equals a global ``row_number`` over the same total
order whatever the partitioning, and it stays stable when tasks are
retried because the bounds are literals in the plan.

Leading columns that are uniform hashes (shuffle and split keys) give
ranges of equal size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per range aimed at when the number of ranges is chosen from the count.
ROWS_PER_RANGE = 2_000_000
# Small tables are cut into ranges as well, so the plan is the same at every size.
MIN_RANGES = 16
MAX_RANGES = 65_536


def count_below(bounds: Column, value: Column, steps: int = 32) -> Column:
    """How many elements of the sorted array ``bounds`` are smaller than ``value``."""
    init = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))

    def step(acc: Column, _: Column) -> Column:
        mid = ((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(bounds, mid + 1) < value
        return F.when(acc["lo"] >= acc["hi"], acc).otherwise(
            F.struct(
                F.when(go_right, mid + 1).otherwise(acc["lo"]).alias("lo"),
                F.when(go_right, acc["hi"]).otherwise(mid).alias("hi"),
            )
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["lo"])


def range_bounds(df: DataFrame, col: str, n_ranges: int) -> list:
    """At most ``n_ranges - 1`` sorted, distinct cut points of ``col``."""
    if n_ranges <= 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    row = df.agg(F.percentile_approx(col, probs, 10_000).alias("q")).first()
    q = row["q"] if row is not None else None
    return sorted(set(q)) if q else []


def with_global_rank(
    df: DataFrame, order_cols: list[str], name: str = "rank", n_ranges: int | None = None
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row by ``order_cols``.

    ``order_cols`` must be a total order (a key); its first column must
    be numeric or a timestamp.
    """
    lead = order_cols[0]
    if n_ranges is None:
        total = df.count()
        n_ranges = max(MIN_RANGES, min(MAX_RANGES, math.ceil(total / ROWS_PER_RANGE)))
    bounds = range_bounds(df, lead, n_ranges)
    dtype = df.schema[lead].dataType.simpleString()
    if bounds:
        lit_bounds = F.array(*[F.lit(b).cast(dtype) for b in bounds])
        ranged = df.withColumn("_range", count_below(lit_bounds, F.col(lead)))
    else:
        ranged = df.withColumn("_range", F.lit(0))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: at most MAX_RANGES rows, so the window and the
    # broadcast below are bounded.
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    w = Window.partitionBy("_range").orderBy(*order_cols)
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    return numbered.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + F.col("_rn") - 1).cast("bigint").alias(name)
    )


def among_smallest(keys: DataFrame, hash_col: str, key_cols: list[str], n: int, bits: int = 60) -> Column:
    """A condition that holds for the ``n`` smallest rows by ``hash_col``, then ``key_cols``.

    ``hash_col`` is uniform over ``bits`` bits.  Rows are counted by its
    leading 16 bits, and only the keys that share those of the n-th row are
    sorted to find it.  Rows are then told by comparison, without a shuffle.
    """
    lead = F.shiftright(hash_col, bits - 16)
    left, place = n, None
    for value, count in sorted(keys.groupBy(lead.alias("lead")).count().collect()):
        if left <= count:
            place = value
            break
        left -= count
    if n <= 0 or place is None:
        return F.lit(n > 0)
    order = [hash_col, *key_cols]
    first = keys.where(lead == place).select(*order).orderBy(*order).limit(left)
    last = first.orderBy(*[F.desc(c) for c in order]).first()
    return F.struct(*order) <= F.struct(*[F.lit(last[c]).cast(keys.schema[c].dataType).alias(c) for c in order])
