"""Training and test records that share neither a page nor a longer line of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editcorpus.functions.hashing import HASH_BITS, stable_hash
from editcorpus.functions.text import lines, py_strip
from editcorpus.operators.components import connected_components
from editcorpus.operators.tokens import exact_test_count
from editcorpus.session import ensure_checkpoint_dir


def record_groups(records: DataFrame, min_len: int = 40) -> DataFrame:
    """``page_id, group_id``: pages that are linked by lines of ``min_len`` characters in their records.

    Lines are compared without outer white space.  A group is named by its
    smallest page.  A line is linked to the smallest page that has it, so one
    that stands on very many pages gives a link for each, not for each pair.
    """
    sides = F.array_distinct(F.transform(F.concat(lines("before"), lines("after")), py_strip))
    found = records.select("page_id", F.explode(F.filter(sides, lambda x: F.length(x) >= min_len)).alias("line"))
    found = found.select("page_id", F.sha2("line", 256).alias("line")).distinct()
    smallest = found.groupBy("line").agg(F.min("page_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = found.join(smallest, "line").select("a", F.col("page_id").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("page_id"), F.col("component").alias("group_id"))
    pages = records.select("page_id").distinct()
    return pages.join(groups, "page_id", "left").select("page_id", F.coalesce("group_id", "page_id").alias("group_id"))


def _last_that_fits(groups: DataFrame, room: int) -> tuple[int, int]:
    """``hash, group_id`` of the last group in hash order up to which all sizes together fit into ``room``.

    Sizes are summed by the leading 16 bits of the hash; only the groups that
    share those of the place looked for are brought together.
    """
    lead = F.shiftright("hash", HASH_BITS - 16)
    sums = sorted(groups.groupBy(lead.alias("lead")).agg(F.sum("n")).collect())
    last = (-1, -1)
    for place, n in sums:
        if n > room:
            for row in groups.where(lead == place).orderBy("hash", "group_id").toLocalIterator():
                if row["n"] > room:
                    return last
                room -= row["n"]
                last = (row["hash"], row["group_id"])
        room -= n
        last = (((place + 1) << (HASH_BITS - 16)) - 1, (1 << 63) - 1)
    return last


def split_without_overlap(records: DataFrame, test_size: float = 0.01, min_len: int = 40, seed: int = 41) -> DataFrame:
    """``record_id, page_id, group_id, split``; every group of :func:`record_groups` is wholly 'test' or 'train'.

    Groups enter the test set in a random order that depends on the seed and
    their names alone, as long as the set has at most ``ceil(test_size * N)``
    records; after the first that is too large, smaller ones fill the rest.
    """
    ensure_checkpoint_dir(records.sparkSession)
    placed = records.select("record_id", "page_id").join(record_groups(records, min_len), "page_id").checkpoint()
    groups = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).withColumn("hash", stable_hash(seed, "group_id")).checkpoint()
    room = exact_test_count(placed.count(), test_size)
    drawn: Column = F.lit(False)
    while True:  # each pass leaves less room than the first group it could not take needs
        open_ = groups.where((F.col("n") <= room) & ~drawn)
        if open_.isEmpty():
            break
        hash_, group_id = _last_that_fits(open_, room)
        up_to = F.struct("hash", "group_id") <= F.struct(F.lit(hash_).cast("long").alias("hash"), F.lit(group_id).cast("long").alias("group_id"))
        taken = (F.col("n") <= room) & up_to
        room -= open_.where(taken).agg(F.sum("n")).first()[0]
        drawn = drawn | taken
    named = groups.select("group_id", F.when(drawn, "test").otherwise("train").alias("split"))
    return placed.join(named, "group_id").select("record_id", "page_id", "group_id", "split")
