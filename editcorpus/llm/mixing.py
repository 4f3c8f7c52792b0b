"""Mix sources to target weights with Pareto order sampling.

Each source gets a target number of words.  A document's expected number of
copies is its source's rate, times its own preference if it has one; the whole
part is certain, and the fraction is its inclusion probability in one sample
for each source.  Documents enter that sample in the order of their random
odds divided by their inclusion odds until the source's target is met, so its
size is fixed while inclusion stays proportional.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editcorpus.functions.hashing import HASH_BITS, stable_hash
from editcorpus.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the sampling order whose sizes are summed to find the one in which a source's target is met.
RANGES = 4096
RATES = "nth int, source string, source_size long, target double, rate double"


def source_targets(sizes: pd.DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0) -> pd.Series:
    """Target words for each row of ``sizes(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn and
    share ``share`` times all words.  No target exceeds ``max_copies`` times
    its source; the excess is shared again by weight among the others.
    """
    order = sizes["source"].map(lambda s: (s is None, (s or "").encode("utf-32-be"))).sort_values().index
    weight = pd.Series([float(weights[i % len(weights)]) for i in range(len(order))], index=order).reindex(sizes.index)
    limit = max_copies * sizes["source_size"].astype(float)
    target, open_ = pd.Series(0.0, index=sizes.index), sizes["source_size"] > 0
    while open_.any():
        left = share * sizes["source_size"].sum() - target[~open_].sum()
        want = weight[open_] * left / weight[open_].sum()
        full = want.index[want >= limit[open_]]
        if full.empty:
            target[open_] = want
            break
        target[full] = limit[full]
        open_[full] = False
    return target


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0, preference: str | None = None, seed: int = 2
) -> DataFrame:
    """``docs`` with ``_mix``: ``size``, ``source_size``, ``target`` and ``copies`` of each row.

    An own column of that name is left out.  ``size`` counts words, 0 for a null text.  ``preference`` names a column
    of positive factors on the copies of a document; null and negative ones
    count as 0.  Taken words end within half a document of the target unless
    ``max_copies`` leaves no more to take.  Choices depend on the seed and the
    ids alone; rows alike in id and text are chosen together, and a null
    source is a source of its own.  Only one row for each source reaches the
    driver, and no text is shuffled.
    """
    mixed = _mixed(docs, weights, share, max_copies, preference, seed)
    return mixed.select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c != "_mix"], "_mix")


def _mixed(docs: DataFrame, weights: tuple[float, ...], share: float, max_copies: float, preference: str | None, seed: int) -> DataFrame:
    """Each row as a struct ``_doc``, with its ``_mix``."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    factor = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0)) if preference else F.lit(1.0)
    text = F.coalesce("text", F.lit(""))
    # What a row's choice depends on; the same expressions apply to the narrow table and to whole documents.
    row_key = F.struct(
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        ((stable_hash(seed, F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) + 0.5) / float(1 << HASH_BITS)).alias("u"),
        factor.alias("factor"),
        F.struct("doc_id", F.xxhash64(text).alias("text")).alias("tie"),
    )
    narrow = docs.select("source", row_key.alias("row")).select("source", "row.*").checkpoint()
    totals = narrow.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    totals["target"] = source_targets(totals, weights, share, max_copies)
    totals["rate"] = _rates(narrow, totals, max_copies)
    rates = spark.createDataFrame([(*map(_plain, row),) for row in totals.reset_index().itertuples(index=False)], RATES)

    ranked = _ranked(_with_source(narrow, rates), max_copies)
    # At most RANGES + 1 rows for each source, whatever its size.
    source = Window.partitionBy("nth")
    earlier = source.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranked.groupBy("nth", "target", "range")
        .agg(F.sum(F.when(F.col("rank") < 1, F.col("size")).otherwise(0)).alias("extra"), F.sum(F.col("whole") * F.col("size")).alias("certain"))
        .withColumn("room", F.col("target") - F.sum("certain").over(source) - F.coalesce(F.sum("extra").over(earlier), F.lit(0)))
    )
    edges = ranges.where("room > 0 AND extra >= room").select("nth", "range", "room").collect()
    inside = ranked.join(spark.createDataFrame(edges, "nth int, range long, room double"), ["nth", "range"])
    so_far = F.sum("size").over(source.orderBy("rank", "tie").rowsBetween(Window.unboundedPreceding, -1))
    lasts = (
        inside.withColumn("before", F.coalesce(so_far, F.lit(0)))
        .where(F.col("before") + F.col("size") / 2 <= F.col("room"))
        .groupBy("nth")
        .agg(F.max(F.struct("rank", "tie")).alias("last"))
    )
    edge, last = {n: r for n, r, _ in edges}, dict(lasts.collect())
    # A source's sample takes the rows before its edge range and those up to the last one in it.
    cuts = spark.createDataFrame(
        [(*row, edge.get(row.nth), last.get(row.nth)) for row in rates.collect()],
        f"{RATES}, edge long, last struct<rank:double,tie:struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},text:long>>",
    )
    whole_rows = docs.select(F.struct("*").alias("_doc"), "source", row_key.alias("row")).select("_doc", "source", "row.*")
    joined = _ranked(_with_source(whole_rows, cuts), max_copies)
    sampled = (F.col("rank") < 1) & (
        F.col("edge").isNull()
        | (F.col("range") < F.col("edge"))
        | ((F.col("range") == F.col("edge")) & (F.struct("rank", "tie") <= F.col("last")))
    )
    copies = F.col("whole") + F.when(F.coalesce(sampled, F.lit(False)), 1).otherwise(0)
    return joined.select("_doc", F.struct("size", "source_size", "target", copies.cast("int").alias("copies")).alias("_mix"))


def _plain(value):
    return value.item() if hasattr(value, "item") else value


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Joins what is known of each row's source, a null source included.

    ``sources`` has one row for each source and comes from the driver, so it
    is small enough to send to every task.
    """
    right = F.broadcast(sources.withColumnRenamed("source", "_source"))
    return rows.join(right, rows["source"].eqNullSafe(right["_source"])).drop("_source")


def _ranked(rows: DataFrame, max_copies: float) -> DataFrame:
    """Adds ``whole`` copies, ``rank`` and its ``range``; rank 1 stands for no chance.

    The rank is the Pareto order within a source, mapped to 0-1: scaled by the
    source's own odds, it is spread evenly over the ranges.
    """
    copies = F.least(F.col("rate") * F.col("factor"), F.lit(float(max_copies)))
    whole = F.floor(copies)
    chance = copies - whole
    usual = F.greatest(F.least(F.col("rate") - F.floor("rate"), F.lit(1 - 1e-9)), F.lit(1e-9))
    odds = F.col("u") / (1 - F.col("u")) * (usual / (1 - usual)) / (chance / (1 - chance))
    rank = F.when(chance > 1e-12, odds / (1 + odds)).otherwise(1.0)
    return rows.withColumn("whole", whole).withColumn("rank", rank).withColumn("range", F.floor(F.col("rank") * RANGES))


def _rates(narrow: DataFrame, totals: pd.DataFrame, max_copies: float) -> pd.Series:
    """Copies for a factor of 1, for each source, so that expected words equal the target."""
    spark, rates = narrow.sparkSession, pd.Series(0.0, index=totals.index)
    capped, capped_before = pd.Series(0.0, index=totals.index), None
    place = {s: i for i, s in enumerate(totals["source"])}
    while capped_before is None or not capped.equals(capped_before):
        capped_before = capped
        known = spark.createDataFrame(list(zip(totals["source"], map(float, rates))), "source string, rate double")
        above = F.col("rate") * F.col("factor") >= max_copies
        sums = (
            _with_source(narrow, known)
            .groupBy("source")
            .agg(F.sum(F.when(above, F.col("size")).otherwise(0)), F.sum(F.when(above, 0.0).otherwise(F.col("size") * F.col("factor"))))
            .collect()
        )
        capped = pd.Series(0.0, index=totals.index)
        for source, full, rest in sums:
            i = place[source]
            capped[i] = max_copies * full
            if rest > 0:
                rates[i] = (totals["target"][i] - capped[i]) / rest
    return rates


def repeat_documents(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0, preference: str | None = None, seed: int = 2
) -> DataFrame:
    """``docs`` with each row as often as :func:`mix_sources` takes it."""
    mixed = _mixed(docs, weights, share, max_copies, preference, seed).where("_mix.copies > 0")
    return mixed.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).select("_doc.*")
