"""Ordered page histories: deduplication, numbering and adjacent pairs.

A feed may deliver a revision several times, late, and out of order; one
page (a sandbox, say) may hold a large share of all rows.  The history
operators therefore

* order each page by ``(rev_ts, rev_id)`` with a window, so no driver or
  single task ever sees a whole table;
* split pages with more than ``rows_per_bucket`` rows into contiguous
  time buckets, so one hot page is spread over many window tasks.  Bucket
  bounds come from a deterministic hash sample of the page's timestamps;
  the last revision of each bucket is copied ("carried") into the next
  non-empty bucket so that ``lag`` across bucket borders stays exact;
* drop repeated deliveries inside the same window pass: copies of a
  revision are adjacent in the order, so a row whose predecessor has the
  same ``rev_id`` is a copy.  No separate deduplication shuffle is needed,
  and the text column crosses the network exactly once.

Only page-level aggregates (one row per hot page or per bucket, bounded by
``total rows / rows_per_bucket``) are ever broadcast.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editcorpus.functions.hashing import stable_hash
from editcorpus.operators.ranking import among_smallest, count_below
from editcorpus.session import ensure_checkpoint_dir

ORDER_COLS = ("rev_ts", "rev_id")

# Pages above this many delivered rows are split into buckets.  A task holds
# the texts of one bucket; hot pages have at most one bucket per this many rows.
DEFAULT_ROWS_PER_BUCKET = 10_000
# Timestamps sampled per planned bucket when choosing bucket bounds.
SAMPLES_PER_BUCKET = 16
_SAMPLE_SCALE = 1 << 20


def hot_page_bounds(revisions: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``(page_id, bounds)`` for pages with more than ``rows_per_bucket`` rows.

    ``bounds`` is a sorted array of distinct timestamps; a row falls into
    bucket ``count(bounds < rev_ts)``, so equal timestamps (and therefore
    all copies of a revision) share a bucket.  The sample is a hash of
    ``rev_id``, so bounds are the same on every recomputation.
    """
    counts = revisions.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_rows"))
    hot = counts.where(F.col("n_rows") > rows_per_bucket).select(
        "page_id", F.ceil(F.col("n_rows") / rows_per_bucket).cast("int").alias("n_buckets")
    )
    rate = min(1.0, SAMPLES_PER_BUCKET / rows_per_bucket)
    keep = F.pmod(F.xxhash64("rev_id"), F.lit(_SAMPLE_SCALE)) < F.lit(int(rate * _SAMPLE_SCALE) + 1)
    # At most total_rows / rows_per_bucket hot pages: a bounded broadcast.
    sample = (
        revisions.select("page_id", "rev_id", "rev_ts")
        .where(keep)
        .join(F.broadcast(hot), "page_id")
        .groupBy("page_id")
        .agg(
            F.first("n_buckets").alias("n_buckets"),
            F.sort_array(F.collect_list("rev_ts")).alias("ts"),
        )
    )
    return sample.select(
        "page_id",
        F.array_distinct(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.col("n_buckets") - 1, F.lit(1))),
                lambda k: F.element_at(
                    F.col("ts"),
                    F.greatest(F.lit(1), (k * F.size("ts") / F.col("n_buckets")).cast("int")),
                ),
            )
        ).alias("bounds"),
    ).where(F.col("n_buckets") > 1)


def _with_bucket(df: DataFrame, bounds: DataFrame) -> DataFrame:
    # bounds has one row per hot page (bounded, see hot_page_bounds).
    joined = df.join(F.broadcast(bounds), "page_id", "left")
    return joined.withColumn(
        "bucket",
        F.when(F.col("bounds").isNull(), F.lit(0)).otherwise(
            count_below(F.col("bounds"), F.col("rev_ts"))
        ),
    ).drop("bounds")


def _bucket_edges(revisions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per bucket of a hot page: its last revision, next bucket and offset."""
    meta = _with_bucket(
        revisions.select("page_id", "rev_id", "rev_ts").join(
            F.broadcast(bounds.select("page_id")), "page_id", "left_semi"
        ),
        bounds,
    )
    per_bucket = meta.groupBy("page_id", "bucket").agg(
        F.max(F.struct(*ORDER_COLS)).alias("last"),
        F.count_distinct("rev_id").alias("n_revs"),
    )
    w = Window.partitionBy("page_id").orderBy("bucket")
    return per_bucket.select(
        "page_id",
        "bucket",
        F.col("last.rev_id").alias("last_rev_id"),
        F.lead("bucket").over(w).alias("next_bucket"),
        F.coalesce(
            F.sum("n_revs").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("seq_offset"),
    )


def extra_partitions(rows: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_BUCKET) -> list[int]:
    """The partition count to put first in a ``repartition`` of rows with texts, if the session's is too small.

    With a fixed number of partitions a task's memory would grow with the
    table.  Where the session's number is enough none is given, so that Spark
    can still join small partitions.
    """
    needed = math.ceil(rows.count() / rows_per_task)
    return [needed] if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def ordered_history(
    revisions: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, previous: tuple[str, ...] = ("text",)
) -> DataFrame:
    """One row per distinct revision with its page position and predecessor.

    Adds ``seq`` (1-based position in the page by ``(rev_ts, rev_id)``),
    ``prev_rev_id`` and a ``prev_`` column for each of ``previous`` (NULL for
    a page's first revision).  All input columns are kept; ``ingest_ts`` is
    that of one delivery.
    """
    # Both have a few rows for each hot page; stored, they are found only once.
    ensure_checkpoint_dir(revisions.sparkSession)
    bounds = hot_page_bounds(revisions, rows_per_bucket).checkpoint()
    edges = _bucket_edges(revisions, bounds).checkpoint()
    carry = edges.where(F.col("next_bucket").isNotNull()).select(
        F.col("last_rev_id").alias("rev_id"), F.col("next_bucket").alias("carry_bucket")
    )
    offsets = edges.select("page_id", "bucket", "seq_offset")

    rows = _with_bucket(revisions, bounds)
    # carry and offsets hold one row per bucket of a hot page: bounded.
    rows = rows.join(F.broadcast(carry), "rev_id", "left").select(
        *[c for c in rows.columns if c != "bucket"],
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.col("bucket").alias("b"), F.lit(False).alias("carry")),
                    F.struct(F.col("carry_bucket").alias("b"), F.lit(True).alias("carry")),
                ),
                lambda x: x["b"].isNotNull(),
            )
        ).alias("slot"),
    )
    rows = rows.select(
        *[c for c in rows.columns if c != "slot"],
        F.col("slot.b").alias("bucket"),
        F.col("slot.carry").alias("is_carry"),
    )

    # Rows that a join has dealt by page would otherwise stay so, all buckets of a page in one task.
    rows = rows.repartition(*extra_partitions(revisions, rows_per_bucket), "page_id", "bucket")
    w = Window.partitionBy("page_id", "bucket").orderBy(*ORDER_COLS)
    rows = rows.select(
        "*",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("rev_id", *previous)],
    ).where(
        ~F.col("is_carry")
        & (F.col("prev_rev_id").isNull() | (F.col("prev_rev_id") != F.col("rev_id")))
    )
    rows = rows.select("*", F.row_number().over(w).alias("bucket_seq"))
    rows = rows.join(F.broadcast(offsets), ["page_id", "bucket"], "left")
    return rows.select(
        *[c for c in revisions.columns],
        (F.coalesce(F.col("seq_offset"), F.lit(0)) + F.col("bucket_seq")).cast("int").alias("seq"),
        *[f"prev_{c}" for c in ("rev_id", *previous)],
    )


def load_revisions(revisions: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct revisions with their 1-based position ``seq`` in the page."""
    h = ordered_history(revisions, rows_per_bucket)
    return h.select("rev_id", "page_id", "title", "rev_ts", "comment", "text", "seq")


def first_revisions(
    revisions: DataFrame, n: int | None = 1000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each page's oldest ``n`` distinct revisions (all when ``n`` is None)."""
    h = load_revisions(revisions, rows_per_bucket)
    if n is not None:
        h = h.where(F.col("seq") <= n)
    return h.select("rev_id", "page_id", "seq", "rev_ts", "comment", "text")


def pairs_from_history(history: DataFrame) -> DataFrame:
    """Adjacent pairs of an ordered history; comment and title of the newer."""
    return history.where(F.col("prev_rev_id").isNotNull()).select(
        "page_id",
        F.col("prev_rev_id").alias("old_rev_id"),
        F.col("rev_id").alias("new_rev_id"),
        "title",
        F.col("comment").alias("revision_comment"),
        F.col("prev_text").alias("old_text"),
        F.col("text").alias("new_text"),
    )


def pair_revisions(revisions: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """k distinct revisions of a page give k - 1 adjacent pairs."""
    return pairs_from_history(ordered_history(revisions, rows_per_bucket))


def reverted_revisions(revisions: DataFrame, max_undone: int = 15) -> DataFrame:
    """``page_id, rev_id`` of reverts and of the revisions they undo.

    A revert brings back an earlier text of its page, not NULL or empty, over
    1 to ``max_undone`` revisions in between; those are undone.
    """
    digests = revisions.select("page_id", "rev_id", "rev_ts", F.sha2("text", 256).alias("digest"), (F.col("text") == "").alias("blank"))
    history = ordered_history(digests, previous=()).select("page_id", "rev_id", "seq", "digest", "blank")
    # Equal texts are compared within stretches of a page, each with the end of
    # the one before it, so a text that keeps coming back is many small groups.
    reach = max_undone + 1
    stretch = max(10_000, reach)
    blocks = F.array_distinct(F.array(F.floor(F.col("seq") / stretch), F.floor((F.col("seq") + reach) / stretch)))
    same = Window.partitionBy("page_id", "digest", "block").orderBy("seq")
    reverts = (
        history.where(F.col("digest").isNotNull() & ~F.col("blank"))
        .select("page_id", "seq", "digest", F.explode(blocks).alias("block"))
        .select("page_id", "seq", "block", F.lag("seq").over(same).alias("earlier"))
        .where((F.floor(F.col("seq") / stretch) == F.col("block")) & (F.col("seq") - F.col("earlier")).between(2, reach))
    )
    left_out = reverts.select("page_id", F.explode(F.sequence(F.col("earlier") + 1, F.col("seq"))).alias("seq")).distinct()
    return history.join(left_out, ["page_id", "seq"], "left_semi").select("page_id", "rev_id")


def revision_metadata(revisions: DataFrame) -> DataFrame:
    """Each revision once, without its text but with ``text_id``: the smallest ``rev_id`` that has the same text."""
    digests = revisions.groupBy("rev_id").agg(
        *[F.first(c).alias(c) for c in ("page_id", "title", "rev_ts", "comment")], F.first(F.sha2("text", 256)).alias("digest")
    )
    ids = digests.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("rev_id").alias("text_id"))
    return digests.join(ids, "digest", "left").drop("digest")


def distinct_texts(revisions: DataFrame, metadata: DataFrame) -> DataFrame:
    """``text_id, text``: every distinct text once."""
    first = metadata.where(F.col("rev_id") == F.col("text_id")).select("rev_id")
    texts = revisions.select("rev_id", "text").join(first, "rev_id", "left_semi").dropDuplicates(["rev_id"])
    return texts.withColumnRenamed("rev_id", "text_id")


def attach_text(metadata: DataFrame, texts: DataFrame) -> DataFrame:
    """Adjacent revision pairs with both texts; NULL where a revision has none."""
    # Each text goes to its revisions once; the older side of a pair is the page's row before.
    revisions = metadata.join(texts, "text_id", "left")
    history = ordered_history(revisions, previous=("text_id", "text")).where(F.col("prev_rev_id").isNotNull())
    return history.select(
        "page_id",
        F.col("prev_rev_id").alias("old_rev_id"),
        F.col("rev_id").alias("new_rev_id"),
        F.col("prev_text_id").alias("old_text_id"),
        F.col("text_id").alias("new_text_id"),
        F.col("prev_text").alias("old_text"),
        F.col("text").alias("new_text"),
    )


def texts_at(revisions: DataFrame, times: list[datetime]) -> DataFrame:
    """Every page as it stood at each of ``times``: its last revision until then, with its text as it is.

    Each revision counts for the first of the times that it can be seen at;
    where a page has none, its revision of the time before stays.  Texts are
    joined last, so only the chosen revisions carry one.
    """
    times = sorted(set(times))
    at = F.array(*[F.lit(t.isoformat()).cast("timestamp_ntz") for t in times])
    place = count_below(at, F.col("rev_ts")).alias("place")
    newest = revisions.groupBy("page_id", place).agg(F.max(F.struct(*ORDER_COLS)).alias("last")).where(F.col("place") < len(times))
    following = F.lead("place", 1, len(times)).over(Window.partitionBy("page_id").orderBy("place"))  # a row for each time at most
    newest = newest.withColumn("until", following - 1)
    shown = newest.select("page_id", F.col("last.rev_id").alias("rev_id"), F.explode(F.sequence("place", "until")).alias("place"))
    texts = distinct_revisions(revisions.select("rev_id", "title", "rev_ts", "text"))
    return shown.join(texts, "rev_id").select(F.get(at, F.col("place")).alias("as_of"), "page_id", "rev_id", "title", "rev_ts", "text")


def revision_counts(revisions: DataFrame) -> DataFrame:
    """Distinct revisions per page and the title of its latest revision."""
    return revisions.groupBy("page_id").agg(
        F.max_by("title", F.struct(*ORDER_COLS)).alias("title"),
        F.count_distinct("rev_id").alias("n_revisions"),
    )


def top_pages_by_revisions(revisions: DataFrame, k: int = 10) -> DataFrame:
    """The k pages with the most distinct revisions, with their text size."""
    distinct = revisions.groupBy("rev_id").agg(
        F.first("page_id").alias("page_id"),
        F.coalesce(F.first(F.length("text")), F.lit(0)).alias("chars"),
    )
    per_page = distinct.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.sum("chars").alias("text_chars")
    )
    total = distinct.select(F.count(F.lit(1))).scalar()
    top = per_page.orderBy(F.col("n_revisions").desc(), "page_id").limit(k)
    w = Window.orderBy(F.col("n_revisions").desc(), "page_id")
    # The window runs over the k rows of the limit only.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "page_id",
        "n_revisions",
        F.col("text_chars").cast("bigint").alias("text_chars"),
        (F.col("n_revisions") / total).alias("share"),
    )


def select_pages(revisions: DataFrame, titles: DataFrame) -> DataFrame:
    """Full histories of the pages any of whose revisions carries a title.

    ``titles`` has a ``title`` column; matching is exact.  The title
    table is small but not bounded by construction, so the join strategy
    is left to the optimizer's size-checked broadcast.
    """
    wanted = titles.select("title").distinct()
    pages = revisions.select("page_id", "title").join(wanted, "title", "left_semi").select("page_id").distinct()
    return revisions.join(pages, "page_id", "left_semi")


def _smallest_hashes(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The ``n`` keys with the smallest ``stable_hash(seed, key)``.

    The n-th key is found from counts of the hash's leading bits; no more
    than the keys that share them are sorted, whatever ``n`` is.
    """
    hashed = keys.select(key, stable_hash(seed, key).alias("hash"))
    return hashed.where(among_smallest(hashed, "hash", [key], n))


def sample_pages(revisions: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Whole histories of n pages drawn reproducibly from ``seed``."""
    chosen = _smallest_hashes(revisions.select("page_id").distinct(), "page_id", n, seed)
    return revisions.join(chosen.select("page_id"), "page_id", "left_semi")


def sample_articles(
    articles: DataFrame, n: int = 1000, seed: int = 0, namespaces: list[int] | None = None
) -> DataFrame:
    """n random non-redirect pages of the site's page table."""
    cand = articles.where(~F.col("is_redirect"))
    if namespaces is not None:
        cand = cand.where(F.col("namespace").isin(list(namespaces)))
    chosen = _smallest_hashes(cand.select("page_id"), "page_id", n, seed)
    return cand.join(chosen, "page_id").select("page_id", "title", "hash")


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """One row per ``rev_id``; deliveries of a revision carry equal content.

    The shuffle is by ``rev_id``, so a page holding a large share of the
    rows is spread evenly, and copies collapse map-side before it.
    """
    return revisions.dropDuplicates(["rev_id"])


def delivery_audit(revisions: DataFrame) -> DataFrame:
    """Per page: deliveries, distinct revisions, repeats and the longest arrival delay.

    A revision's delay is its first arrival (``ingest_ts``) minus its edit
    time, in seconds.  Deliveries collapse per ``rev_id`` first (map-side
    combined), then per page, so a page holding a large share of the rows
    is two partial aggregations, not one large task.
    """

    def micros(c: str) -> Column:
        # Times have no zone; read as UTC, their difference is the same in every session.
        return F.unix_micros(F.concat(F.col(c).cast("string"), F.lit("Z")).cast("timestamp"))

    per_rev = revisions.groupBy("rev_id").agg(
        F.first("page_id").alias("page_id"),
        F.count(F.lit(1)).alias("n"),
        (F.min(micros("ingest_ts")) - F.min(micros("rev_ts"))).alias("delay_us"),
    )
    return per_rev.groupBy("page_id").agg(
        F.sum("n").cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_revisions"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        (F.max("delay_us") / F.lit(1_000_000.0)).alias("max_delay_s"),
    )
