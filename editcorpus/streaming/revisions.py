"""Revision feeds as Structured Streaming jobs.

A feed is a folder that receives Parquet files of revisions in arrival
order.  Three jobs run over it, each restartable from its checkpoint:

* ``ingest_revisions`` keeps a table with one row per revision, the
  first arrival time and the number of deliveries.  Each micro-batch is
  aggregated per ``rev_id`` and added to what earlier batches counted.
* ``page_counts`` keeps per-page counts of distinct revisions with
  Spark's streaming deduplication and aggregation state, written out in
  update mode and merged by page.
* ``maintain_corpus`` keeps the diff corpus equal to the corpus of all
  revisions seen so far.  A batch touches only the pages it brings
  revisions for, and within them only the pairs next to a new revision:
  neighbours are found on revision metadata, texts are attached to the
  new pairs only, and records of pairs that a late revision splits are
  deleted.

Every batch is merged under its own id and reads the tables as they were
before it, so a batch replayed after a failure writes the same rows again.
No watermark is used: late revisions of any age must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editcorpus.operators.history import ORDER_COLS, ordered_history
from editcorpus.plans.corpus import corpus_from_pairs, record_key
from editcorpus.sources import tables as ST
from editcorpus.sources.revisions import REVISION_SCHEMA

CONTENT = ("page_id", "title", "rev_ts", "comment", "text")


def revision_feed(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of revision rows read with the declared schema."""
    return (
        spark.readStream.schema(REVISION_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ------------------------------------------------------------------ ingest


def merge_revision_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch of deliveries into the revisions table."""
    arrived = batch.groupBy("rev_id").agg(
        *[F.first(c).alias(c) for c in CONTENT],
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    old = ST.read_table(batch.sparkSession, table, "rev_id", before=batch_id, keys=batch.select("rev_id"))
    if old is not None:
        counted = old.select("rev_id", F.col("first_ingest_ts").alias("_first"), F.col("n_deliveries").alias("_n"))
        arrived = arrived.join(counted, "rev_id", "left").select(
            "rev_id",
            *CONTENT,
            F.least("first_ingest_ts", "_first").alias("first_ingest_ts"),
            (F.col("n_deliveries") + F.coalesce("_n", F.lit(0))).alias("n_deliveries"),
        )
    ST.merge_by_key(arrived, table, "rev_id", version=batch_id)


def ingest_revisions(feed: DataFrame, table: str, checkpoint: str) -> None:
    """Run the feed to its end (restartable) into the revisions table."""
    _run(feed, lambda b, i: merge_revision_batch(b, i, table), checkpoint)


def read_revisions_table(spark: SparkSession, table: str) -> DataFrame:
    """The revisions received so far, each once, with its first arrival and deliveries."""
    return ST.read_table(spark, table, "rev_id").select("rev_id", *CONTENT, "first_ingest_ts", "n_deliveries")


# ------------------------------------------------------------------ counts


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a store.

    Deduplication without a watermark keeps one entry per revision ever
    seen; RocksDB holds it on the executors' local disks (not the JVM
    heap), looks keys up per batch, and checkpoints only the changes.  A
    query restarted from a checkpoint keeps the store it was started with.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
    if spark.conf.get(CHANGELOG, None) is None:
        spark.conf.set(CHANGELOG, "true")


def page_counts_stream(feed: DataFrame) -> DataFrame:
    """Streaming per-page counts over distinct revisions (state keyed by rev_id and page)."""
    # What the counts need of a text is taken first, so that no text is shuffled.
    seen = feed.select("rev_id", "page_id", "rev_ts", F.col("text").isNull().alias("hidden"), (F.col("text") == "").alias("blank"))
    return seen.dropDuplicates(["rev_id"]).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_if("hidden").alias("n_hidden"),
        F.count_if("blank").alias("n_blank"),
        F.max("rev_ts").alias("last_rev_ts"),
    )


def page_counts(feed: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the per-page counts table current (update mode, merged by page)."""
    use_disk_state(feed.sparkSession)
    _run(
        page_counts_stream(feed),
        lambda b, i: ST.merge_by_key(b, table, "page_id", version=i),
        checkpoint,
        output_mode="update",
    )


# ------------------------------------------------------------------ corpus


def _pairs_of(meta: DataFrame) -> DataFrame:
    """Adjacent pairs of revision metadata; ``touches_new`` if either side is new."""
    return ordered_history(meta, previous=("is_new",)).where(F.col("prev_rev_id").isNotNull()).select(
        "page_id",
        F.col("prev_rev_id").alias("old_rev_id"),
        F.col("rev_id").alias("new_rev_id"),
        (F.col("prev_is_new") | F.col("is_new")).alias("touches_new"),
    )


def merge_corpus_batch(batch: DataFrame, batch_id: int, revisions_table: str, corpus_table: str) -> None:
    """Apply one micro-batch to the corpus and to the store of revisions seen.

    Only metadata of the touched pages is ordered.  Texts are read for the
    pairs next to a new revision and for no others.
    """
    spark = batch.sparkSession

    def seen(keys: DataFrame, on: str = "rev_id") -> DataFrame:
        stored = ST.read_table(spark, revisions_table, "rev_id", before=batch_id, keys=keys, on=on)
        return batch.select("rev_id", *CONTENT).limit(0) if stored is None else stored

    arrived = batch.dropDuplicates(["rev_id"]).select("rev_id", *CONTENT)
    new = arrived.join(seen(batch).select("rev_id"), "rev_id", "left_anti").checkpoint()
    if new.isEmpty():
        return
    meta = ("page_id", *ORDER_COLS)
    # A revision never changes its page, so the pages are picked before versions are compared.
    old_meta = seen(new.select("page_id").distinct(), "page_id").select(*meta, F.lit(False).alias("is_new"))
    old_meta = old_meta.checkpoint()
    key = ["page_id", "old_rev_id", "new_rev_id"]
    pairs = _pairs_of(old_meta.unionByName(new.select(*meta, F.lit(True).alias("is_new")))).checkpoint()
    split = _pairs_of(old_meta).join(pairs, key, "left_anti")
    touched = pairs.where("touches_new").select(*key)
    sides = touched.select(F.explode(F.array("old_rev_id", "new_rev_id")).alias("rev_id")).distinct()
    revisions = seen(sides).unionByName(new)
    older = revisions.select(F.col("rev_id").alias("old_rev_id"), F.col("text").alias("old_text"))
    newer = revisions.select(
        F.col("rev_id").alias("new_rev_id"), "title", F.col("comment").alias("revision_comment"), F.col("text").alias("new_text")
    )
    records = corpus_from_pairs(touched.join(older, "old_rev_id").join(newer, "new_rev_id"))
    ST.merge_by_key(records, corpus_table, "record_id", split.select(record_key().alias("record_id")), batch_id)
    ST.merge_by_key(new, revisions_table, "rev_id", version=batch_id)


def maintain_corpus(feed: DataFrame, revisions_table: str, corpus_table: str, checkpoint: str) -> None:
    """Keep the corpus table equal to the corpus of every revision received."""
    _run(feed, lambda b, i: merge_corpus_batch(b, i, revisions_table, corpus_table), checkpoint)
