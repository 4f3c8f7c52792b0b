"""Distinct pages and revisions edited in any range of days, estimated from daily sketches.

A day's HyperLogLog sketches have a fixed largest size and merge without loss:
the union of several days' sketches is the sketch of all their edits, so a page
edited on many days counts once, and so does a revision delivered again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editcorpus.sources import tables

#: 2^14 registers: a standard error of about 0.8 %, in at most some 16 kB.
PRECISION = 14


def daily_sketches(revisions: DataFrame) -> DataFrame:
    """``day, pages, revisions``: sketches of the ids edited on each day of ``rev_ts``."""
    sketches = [F.hll_sketch_agg(c, PRECISION).alias(name) for c, name in (("page_id", "pages"), ("rev_id", "revisions"))]
    return revisions.groupBy(F.to_date("rev_ts").alias("day")).agg(*sketches)


def add_edits(revisions: DataFrame, path: str) -> None:
    """Merge newly arrived revisions into the daily sketches stored at ``path``; rows known before change nothing."""
    new = daily_sketches(revisions)
    stored = tables.read_table(revisions.sparkSession, path, "day", keys=new.select("day"))
    if stored is not None:
        new = new.unionByName(stored).groupBy("day").agg(*[F.hll_union_agg(c).alias(c) for c in ("pages", "revisions")])
    tables.merge_by_key(new, path, "day")


def edits_between(spark: SparkSession, path: str, ranges: list[tuple[date, date]]) -> DataFrame:
    """Estimated distinct pages and revisions of each range of days, both ends included; 0 where nothing was edited."""
    asked = spark.createDataFrame(sorted(set(ranges)), "first_day date, last_day date")
    days = tables.read_table(spark, path, "day")
    if days is None:
        days = spark.createDataFrame([], "day date, pages binary, revisions binary")
    # The list of ranges comes from the caller and is sent to all tasks; sketches merge before they are shuffled.
    found = days.join(F.broadcast(asked), F.col("day").between(F.col("first_day"), F.col("last_day")))
    found = found.groupBy("first_day", "last_day").agg(*[F.hll_union_agg(c).alias(c) for c in ("pages", "revisions")])

    def estimate(c: str):
        return F.coalesce(F.hll_sketch_estimate(c).cast("double"), F.lit(0.0))

    return asked.join(found, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", estimate("pages").alias("n_pages"), estimate("revisions").alias("n_revisions")
    )
