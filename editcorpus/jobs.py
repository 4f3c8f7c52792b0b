"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder that holds the Parquet
tables (``revisions``, ``articles``, ``page_list``, ``diff_files``,
``token_sequences``, ``generations``) and returns a lazy DataFrame with
flat, named columns.  Jobs that must store their result (corpus builds,
splits, sinks) write below the session's checkpoint folder and return the
stored rows read back.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editcorpus.functions.hashing import stable_hash
from editcorpus.functions.text import code_points
from editcorpus.operators import activity as A
from editcorpus.operators import bigram as BG
from editcorpus.operators import examples as E
from editcorpus.operators import history as H
from editcorpus.operators import ranking as R
from editcorpus.operators import hunks as K
from editcorpus.operators import models as M
from editcorpus.operators import moves as MV
from editcorpus.operators import profile as P
from editcorpus.operators import provenance as LP
from editcorpus.operators import splits as SW
from editcorpus.operators import tokens as T
from editcorpus.plans import corpus as C
from editcorpus.session import bound_python_batches, ensure_checkpoint_dir, ship_package
from editcorpus.sources import corpus as SC
from editcorpus.sources import deltas as SD
from editcorpus.sources import revisions as SR
from editcorpus.sources import tables as ST


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def source(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of table ``name``; also makes this package importable by the workers and bounds their batches."""
    ship_package(spark)
    bound_python_batches(spark)
    return table_path(tables_dir, name)


def revisions_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.scan_revisions(spark, source(spark, tables_dir, "revisions"))


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stored result, under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/editcorpus-out/{name}-{uuid.uuid4().hex}"


# ------------------------------------------------------------------ history


def load_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct revisions with their position in the page's history."""
    return H.load_revisions(revisions_of(spark, tables_dir))


# DuckDB statement of what load_revisions returns with its defaults:
# one row per revision with its 1-based position in the page.
LOAD_REVISIONS_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions)
SELECT rev_id, page_id, title, rev_ts, comment, text,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY rev_ts, rev_id) AS INTEGER) AS seq
FROM r
"""


def revision_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision paired with its page's next revision."""
    return H.pair_revisions(revisions_of(spark, tables_dir))


# DuckDB statement of what revision_pairs returns with its defaults:
# each revision with the next of its page.
REVISION_PAIRS_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions),
n AS (
  SELECT page_id, rev_id, text,
         lead(rev_id) OVER w AS new_rev_id, lead(title) OVER w AS new_title,
         lead(comment) OVER w AS new_comment, lead(text) OVER w AS new_text
  FROM r WINDOW w AS (PARTITION BY page_id ORDER BY rev_ts, rev_id)
)
SELECT page_id, rev_id AS old_rev_id, new_rev_id, new_title AS title,
       new_comment AS revision_comment, text AS old_text, new_text
FROM n WHERE new_rev_id IS NOT NULL
"""


def changed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent pairs that have both texts and differ in their lines."""
    return K.changed_pairs(H.pair_revisions(revisions_of(spark, tables_dir)))


# DuckDB statement of what changed_pairs returns with its defaults:
# pairs with both texts whose line lists differ.
CHANGED_PAIRS_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions),
n AS (
  SELECT page_id, rev_id, text,
         lead(rev_id) OVER w AS new_rev_id, lead(title) OVER w AS new_title,
         lead(comment) OVER w AS new_comment, lead(text) OVER w AS new_text
  FROM r WINDOW w AS (PARTITION BY page_id ORDER BY rev_ts, rev_id)
),
s AS (
  SELECT *, regexp_split_to_array(text, '\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]') AS os,
            regexp_split_to_array(new_text, '\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]') AS ns
  FROM n WHERE new_rev_id IS NOT NULL
),
p AS (
  SELECT *, CASE WHEN os[len(os)] = '' THEN os[1:len(os) - 1] ELSE os END AS old_lines,
            CASE WHEN ns[len(ns)] = '' THEN ns[1:len(ns) - 1] ELSE ns END AS new_lines
  FROM s
)
SELECT page_id, rev_id AS old_rev_id, new_rev_id, new_title AS title,
       new_comment AS revision_comment, text AS old_text, new_text
FROM p
WHERE text IS NOT NULL AND new_text IS NOT NULL AND old_lines <> new_lines
"""


def dropped_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent pairs a corpus build leaves out, with the reason."""
    return K.dropped_pairs(H.pair_revisions(revisions_of(spark, tables_dir)))


# DuckDB statement of what dropped_pairs returns with its defaults:
# pairs a corpus build leaves out and why.
DROPPED_PAIRS_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions),
n AS (
  SELECT page_id, rev_id, text,
         lead(rev_id) OVER w AS new_rev_id, lead(title) OVER w AS new_title,
         lead(comment) OVER w AS new_comment, lead(text) OVER w AS new_text
  FROM r WINDOW w AS (PARTITION BY page_id ORDER BY rev_ts, rev_id)
),
s AS (
  SELECT *, regexp_split_to_array(text, '\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]') AS os,
            regexp_split_to_array(new_text, '\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]') AS ns
  FROM n WHERE new_rev_id IS NOT NULL
),
p AS (
  SELECT *, CASE WHEN os[len(os)] = '' THEN os[1:len(os) - 1] ELSE os END AS old_lines,
            CASE WHEN ns[len(ns)] = '' THEN ns[1:len(ns) - 1] ELSE ns END AS new_lines
  FROM s
)
SELECT page_id, rev_id AS old_rev_id, new_rev_id,
       CASE WHEN text IS NULL AND new_text IS NULL THEN 'missing_both'
            WHEN text IS NULL THEN 'missing_old'
            WHEN new_text IS NULL THEN 'missing_new'
            ELSE 'unchanged' END AS reason
FROM p
WHERE text IS NULL OR new_text IS NULL OR old_lines = new_lines
"""


def first_revisions(spark: SparkSession, tables_dir: str, n: int | None = 1000) -> DataFrame:
    """Each page's oldest ``n`` revisions."""
    return H.first_revisions(revisions_of(spark, tables_dir), n)


# DuckDB statement of what first_revisions returns with its defaults:
# each page's oldest 1,000 revisions (the default cap).
FIRST_REVISIONS_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions),
q AS (SELECT *, CAST(row_number() OVER (PARTITION BY page_id ORDER BY rev_ts, rev_id) AS INTEGER) AS seq FROM r)
SELECT rev_id, page_id, seq, rev_ts, comment, text FROM q WHERE seq <= 1000
"""


def _requests(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    return SR.scan_page_list(spark, source(spark, tables_dir, "page_list")).where(
        F.col("list_name") == list_name
    )


def select_pages(spark: SparkSession, tables_dir: str, list_name: str = "small") -> DataFrame:
    """Whole histories (one row per revision) of the pages a request list names."""
    revs = revisions_of(spark, tables_dir)
    chosen = H.select_pages(revs, _requests(spark, tables_dir, list_name))
    return H.distinct_revisions(chosen).select(
        "rev_id", "page_id", "title", "rev_ts", "comment", "text"
    )


# DuckDB statement of what select_pages returns with its defaults:
# whole histories of the pages the 'small' request list names.
SELECT_PAGES_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions),
chosen AS (
  SELECT DISTINCT page_id FROM revisions
  WHERE title IN (SELECT title FROM page_list WHERE list_name = 'small')
)
SELECT rev_id, page_id, title, rev_ts, comment, text
FROM r WHERE page_id IN (SELECT page_id FROM chosen)
"""


def revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct revisions per page and the page's latest title."""
    return H.revision_counts(revisions_of(spark, tables_dir))


# DuckDB statement of what revision_counts returns with its defaults:
# distinct revisions per page with the latest title.
REVISION_COUNTS_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions),
q AS (
  SELECT page_id, title, count(*) OVER (PARTITION BY page_id) AS n_revisions,
         row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS k
  FROM r
)
SELECT page_id, title, n_revisions FROM q WHERE k = 1
"""


def line_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision that introduced each line of every page's latest text."""
    return LP.line_provenance(revisions_of(spark, tables_dir))


def trace_moved_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added passages of 100 characters or more that an edit on any page had taken out before."""
    return MV.moved_passages(revisions_of(spark, tables_dir))


def store_revision_deltas(spark: SparkSession, tables_dir: str, output_path: str | None = None, max_read: int = 50) -> DataFrame:
    """Store all texts as full texts and changes, then restore them from the store.

    ``output_path`` names the store's folder; by default it gets a new one.
    """
    path = output_path or output_dir(spark, "revision_deltas")
    SD.write_delta_store(revisions_of(spark, tables_dir), path, max_read)
    return SD.restore_texts(spark, path).select("rev_id", "page_id", "text", "stored_bytes", "n_read")


def page_texts_at_dates(spark: SparkSession, tables_dir: str, times: list[datetime] | None = None) -> DataFrame:
    """Every page's text at each of ``times``, by default at the start of each year from 2016 to 2027."""
    return H.texts_at(revisions_of(spark, tables_dir), times or [datetime(year, 1, 1) for year in range(2016, 2028)])


# DuckDB statement of what page_texts_at_dates returns with its defaults:
# each page's last revision at the start of each year.
PAGE_TEXTS_AT_DATES_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, text FROM revisions),
t AS (SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS as_of FROM range(2016, 2028) AS years(y)),
k AS (
  SELECT as_of, r.*, row_number() OVER (PARTITION BY as_of, page_id ORDER BY rev_ts DESC, rev_id DESC) AS k
  FROM t JOIN r ON rev_ts <= as_of
)
SELECT as_of, page_id, rev_id, title, rev_ts, text FROM k WHERE k = 1
"""


def approx_edit_activity(
    spark: SparkSession, tables_dir: str, ranges: list[tuple[date, date]] | None = None, output_path: str | None = None
) -> DataFrame:
    """Estimated distinct pages and revisions edited in ranges of days, from stored daily sketches.

    Merges the revisions into the sketches at ``output_path``, by default a
    new folder; ranges default to each year from 2015 to 2026 and all of them.
    """
    path = output_path or output_dir(spark, "edit_activity")
    A.add_edits(revisions_of(spark, tables_dir), path)
    years = [(date(y, 1, 1), date(y, 12, 31)) for y in range(2015, 2027)]
    return A.edits_between(spark, path, ranges or [*years, (date(2015, 1, 1), date(2026, 12, 31))])


def feed_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: deliveries, distinct revisions, repeated deliveries, longest delay.

    Sizes the feed's deduplication state and how late revisions arrive
    (first arrival minus edit time, in seconds).
    """
    return H.delivery_audit(revisions_of(spark, tables_dir))


# DuckDB statement of what feed_delivery_audit returns:
# per page, deliveries, distinct revisions, repeats and the longest first-arrival delay.
FEED_DELIVERY_AUDIT_SQL = r"""
WITH r AS (
  SELECT rev_id, any_value(page_id) AS page_id, count(*) AS n,
         epoch_us(min(ingest_ts)) - epoch_us(min(rev_ts)) AS delay_us
  FROM revisions GROUP BY rev_id
)
SELECT page_id, CAST(sum(n) AS BIGINT) AS n_deliveries, count(*) AS n_revisions,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeats, max(delay_us) / 1000000.0 AS max_delay_s
FROM r GROUP BY page_id
"""


def sample_pages(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Whole histories of ``n`` reproducibly drawn pages."""
    chosen = H.sample_pages(revisions_of(spark, tables_dir), n, seed)
    return H.distinct_revisions(chosen).select("rev_id", "page_id", "rev_ts", "comment", "text")


# DuckDB statement of what sample_pages returns with its defaults:
# histories of the 1,000 pages with the smallest seed-0 hash.
SAMPLE_PAGES_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions),
h AS (
  SELECT page_id, ('0x' || substr(md5('0:' || CAST(page_id AS VARCHAR)), 1, 15))::BIGINT AS hash
  FROM (SELECT DISTINCT page_id FROM revisions)
),
chosen AS (SELECT page_id FROM h ORDER BY hash, page_id LIMIT 1000)
SELECT rev_id, page_id, rev_ts, comment, text
FROM r WHERE page_id IN (SELECT page_id FROM chosen)
"""


def sample_articles(
    spark: SparkSession,
    tables_dir: str,
    n: int = 1000,
    seed: int = 0,
    namespaces: list[int] | None = None,
) -> DataFrame:
    """``n`` reproducibly drawn non-redirect pages of the page table."""
    articles = SR.scan_articles(spark, source(spark, tables_dir, "articles"))
    return H.sample_articles(articles, n, seed, namespaces)


# DuckDB statement of what sample_articles returns with its defaults:
# the 1,000 non-redirect pages with the smallest seed-0 hash.
SAMPLE_ARTICLES_SQL = r"""
SELECT page_id, title, hash FROM (
  SELECT page_id, title, ('0x' || substr(md5('0:' || CAST(page_id AS VARCHAR)), 1, 15))::BIGINT AS hash
  FROM articles WHERE NOT is_redirect
) ORDER BY hash, page_id LIMIT 1000
"""


def top_pages_by_revisions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pages with the longest histories."""
    return H.top_pages_by_revisions(revisions_of(spark, tables_dir), k)


# DuckDB statement of what top_pages_by_revisions returns with its defaults:
# the 10 pages with the most distinct revisions.
TOP_PAGES_BY_REVISIONS_SQL = r"""
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, comment, text FROM revisions),
p AS (
  SELECT page_id, count(*) AS n_revisions, CAST(sum(coalesce(length(text), 0)) AS BIGINT) AS text_chars
  FROM r GROUP BY page_id
),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY n_revisions DESC, page_id) AS INTEGER) AS rank FROM p)
SELECT rank, page_id, n_revisions, text_chars,
       n_revisions / (SELECT count(*) FROM r) AS share
FROM k WHERE rank <= 10
"""


# -------------------------------------------------------------------- diffs


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.pair_revisions(revisions_of(spark, tables_dir))


def diff_hunks(spark: SparkSession, tables_dir: str, n_context: int = 2) -> DataFrame:
    """Hunks of every changed pair with line ranges and context-format text."""
    return K.diff_hunks(_pairs(spark, tables_dir), n_context)


def hunk_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before and after passages of every hunk, as the stored corpus builds them."""
    return K.hunk_sides(_pairs(spark, tables_dir))


def hunk_sides_verbatim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact old and new lines of every hunk."""
    return K.hunk_sides(_pairs(spark, tables_dir), verbatim=True)


def last_hunk_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each changed pair's last hunk and its hunk count."""
    return K.last_hunk_per_pair(_pairs(spark, tables_dir))


def change_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal run of changed lines with its line ranges."""
    return K.change_blocks(_pairs(spark, tables_dir))


def hunks_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many changed pairs have each number of hunks."""
    return K.hunks_per_pair(_pairs(spark, tables_dir))


def pair_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row account of pages, revisions, pairs, hunks and blocks."""
    revs = revisions_of(spark, tables_dir)
    outcomes = K.pair_outcomes(H.pair_revisions(revs))
    per_pair = outcomes.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("outcome") == "missing").alias("missing"),
        F.count_if(F.col("outcome") == "unchanged").alias("unchanged"),
        F.count_if(F.col("outcome") == "changed").alias("changed"),
        F.coalesce(F.sum("n_hunks"), F.lit(0)).cast("bigint").alias("hunks"),
        F.count_if(F.col("n_hunks") >= 2).alias("multi_hunk_pairs"),
        F.coalesce(F.sum("n_blocks"), F.lit(0)).cast("bigint").alias("blocks"),
    )
    totals = revs.agg(
        F.count_distinct("page_id").alias("pages"), F.count_distinct("rev_id").alias("revisions")
    )
    return totals.crossJoin(per_pair).select(
        "pages", "revisions", "pairs", "missing", "unchanged", "changed", "hunks",
        "multi_hunk_pairs", "blocks",
    )


def corpus_records_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: pairs, corpus records, hunks, lost hunks and record size."""
    revs = revisions_of(spark, tables_dir)
    per_pair = K.corpus_hunks(H.pair_revisions(revs)).select(
        "page_id", "n_hunks", (code_points("before") + code_points("after")).alias("chars")
    )
    records = per_pair.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("n_hunks").cast("bigint").alias("n_hunks"),
        F.sum("chars").cast("bigint").alias("record_chars"),
    )
    # k distinct revisions make k - 1 pairs.
    pages = revs.groupBy("page_id").agg((F.count_distinct("rev_id") - 1).alias("n_pairs"))
    z = F.lit(0).cast("bigint")
    return pages.join(records, "page_id", "left").select(
        "page_id",
        "n_pairs",
        F.coalesce("n_records", z).alias("n_records"),
        F.coalesce("n_hunks", z).alias("n_hunks"),
        (F.coalesce("n_hunks", z) - F.coalesce("n_records", z)).alias("lost_hunks"),
        F.coalesce("record_chars", z).alias("record_chars"),
    )


# ------------------------------------------------------------ corpus builds


def _stored_corpus(spark: SparkSession, corpus: DataFrame, output_path: str, n_context_lines: int) -> DataFrame:
    """Merge a build into the corpus table at ``output_path`` and return the table's records."""
    ST.merge_by_key(corpus.withColumn("n_context_lines", F.lit(n_context_lines)), output_path, "record_id")
    return ST.read_table(spark, output_path, "record_id").select(*corpus.columns)


def build_diff_corpus(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    n_revisions: int | None = None,
    n_context_lines: int = 2,
) -> DataFrame:
    """Diff corpus of every page history, stored as a table keyed by record_id.

    A build into an ``output_path`` that holds a corpus replaces records with
    equal keys and keeps all others; without one it gets a new folder.
    ``n_revisions`` caps the revisions of each page, oldest first.
    """
    corpus = C.build_diff_corpus(revisions_of(spark, tables_dir), n_revisions=n_revisions, n_context=n_context_lines)
    return _stored_corpus(spark, corpus, output_path or output_dir(spark, "build_diff_corpus"), n_context_lines)


def split_corpus_without_overlap(
    spark: SparkSession, tables_dir: str, test_size: float = 0.01, min_len: int = 40, seed: int = 41, output_path: str | None = None
) -> DataFrame:
    """Split the diff corpus so that no page and no longer line of text is on both sides.

    The records are written below ``output_path``, by default a new folder,
    in one folder for each split.
    """
    path = output_path or output_dir(spark, "corpus_splits")
    records = C.build_diff_corpus(revisions_of(spark, tables_dir)).checkpoint()
    split = SW.split_without_overlap(records, test_size, min_len, seed)
    records.join(split.select("record_id", "group_id", "split"), "record_id").write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("record_id", "page_id", "group_id", "split")


def build_diff_corpus_all_hunks(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    n_revisions: int | None = None,
    n_context_lines: int = 2,
) -> DataFrame:
    """Diff corpus with every hunk of every changed pair."""
    corpus = C.build_diff_corpus(
        revisions_of(spark, tables_dir), n_revisions=n_revisions, n_context=n_context_lines, all_hunks=True
    )
    return _stored_corpus(spark, corpus, output_path or output_dir(spark, "build_diff_corpus_all_hunks"), n_context_lines)


def build_corpus_for_titles(
    spark: SparkSession,
    tables_dir: str,
    list_name: str = "small",
    output_path: str | None = None,
    n_context_lines: int = 2,
) -> DataFrame:
    """Diff corpus of the pages a request list names, with per-request caps."""
    corpus = C.build_diff_corpus(
        revisions_of(spark, tables_dir), requests=_requests(spark, tables_dir, list_name), n_context=n_context_lines
    )
    return _stored_corpus(spark, corpus, output_path or output_dir(spark, "build_corpus_for_titles"), n_context_lines)


def build_corpus_random_pages(
    spark: SparkSession,
    tables_dir: str,
    n: int = 1000,
    seed: int = 0,
    output_path: str | None = None,
    n_revisions: int | None = None,
    n_context_lines: int = 2,
) -> DataFrame:
    """Diff corpus of ``n`` reproducibly drawn pages."""
    corpus = C.build_diff_corpus(
        revisions_of(spark, tables_dir), n_random_pages=n, seed=seed, n_revisions=n_revisions, n_context=n_context_lines
    )
    return _stored_corpus(spark, corpus, output_path or output_dir(spark, "build_corpus_random_pages"), n_context_lines)


def refresh_corpus_pages(
    spark: SparkSession, tables_dir: str, list_name: str = "small", output_path: str | None = None, n_context_lines: int = 3
) -> DataFrame:
    """A full corpus in which a request list's pages are rebuilt with more context lines.

    Both builds go into one folder: the second replaces the records it makes
    again and keeps all others, and ``n_context_lines`` tells which build a
    record is from.
    """
    path = output_path or output_dir(spark, "refresh_corpus_pages")
    build_diff_corpus(spark, tables_dir, path)
    build_corpus_for_titles(spark, tables_dir, list_name, path, n_context_lines)
    return ST.read_table(spark, path, "record_id").select(*C.CORPUS_COLUMNS, "n_context_lines")


def build_corpus_without_reverts(
    spark: SparkSession, tables_dir: str, max_undone: int = 15, output_path: str | None = None
) -> DataFrame:
    """Diff corpus without edits that were soon undone and the edits that undid them."""
    revisions = revisions_of(spark, tables_dir)
    undone = H.reverted_revisions(revisions, max_undone).select(F.col("rev_id").alias("new_rev_id"))
    corpus = C.corpus_from_pairs(H.pair_revisions(revisions).join(undone, "new_rev_id", "left_anti"))
    return _stored_corpus(spark, corpus, output_path or output_dir(spark, "build_corpus_without_reverts"), 2)


def attach_revision_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent revision pairs with texts looked up in a store that holds each distinct text once."""
    path = output_dir(spark, "attach_revision_text")
    revisions = revisions_of(spark, tables_dir)
    H.revision_metadata(revisions).write.parquet(f"{path}/revisions")
    metadata = spark.read.parquet(f"{path}/revisions")
    H.distinct_texts(revisions, metadata).write.parquet(f"{path}/texts")
    return H.attach_text(metadata, spark.read.parquet(f"{path}/texts"))


def corpus_title_coverage(spark: SparkSession, tables_dir: str, list_name: str = "small") -> DataFrame:
    """Per requested title: pages it matches and corpus records they yield."""
    revs = revisions_of(spark, tables_dir)
    requests = _requests(spark, tables_dir, list_name)
    corpus = C.build_diff_corpus(revs, requests=requests)
    per_page = corpus.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_records"))
    titles = requests.select("title").distinct()
    hits = revs.select("page_id", "title").distinct().join(titles, "title")
    z = F.lit(0).cast("bigint")
    matched = (
        hits.join(per_page, "page_id", "left")
        .groupBy("title")
        .agg(
            F.count_distinct("page_id").alias("n_pages"),
            F.sum(F.coalesce("n_records", z)).cast("bigint").alias("n_records"),
        )
    )
    return titles.join(matched, "title", "left").select(
        "title",
        F.coalesce("n_pages", z).alias("n_pages"),
        F.coalesce("n_records", z).alias("n_records"),
    )


# ---------------------------------------------------------- corpus records


def corpus_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored corpus records with their keys (``diff_files`` table)."""
    return SC.scan_diff_corpus(spark, source(spark, tables_dir, "diff_files"))


def scan_diff_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus records with the record key and ids parsed from the file name."""
    return corpus_records(spark, tables_dir)


# DuckDB statement of what scan_diff_corpus returns with its defaults:
# records keyed by file name, with ids parsed from canonical names.
SCAN_DIFF_CORPUS_SQL = r"""
WITH c AS (SELECT regexp_replace(file_name, '\.json$', '') AS record_id, * FROM diff_files)
SELECT record_id,
       CASE WHEN regexp_full_match(record_id, 'page[0-9]+_rev[0-9]+_rev[0-9]+')
            THEN TRY_CAST(regexp_extract(record_id, '^page([0-9]+)_', 1) AS BIGINT) END AS page_id,
       CASE WHEN regexp_full_match(record_id, 'page[0-9]+_rev[0-9]+_rev[0-9]+')
            THEN TRY_CAST(regexp_extract(record_id, '_rev([0-9]+)_', 1) AS BIGINT) END AS old_rev_id,
       CASE WHEN regexp_full_match(record_id, 'page[0-9]+_rev[0-9]+_rev[0-9]+')
            THEN TRY_CAST(regexp_extract(record_id, '_rev([0-9]+)$', 1) AS BIGINT) END AS new_rev_id,
       before, after, diff_text, title, revision_comment
FROM c
"""


def unified_diff_lines(spark: SparkSession, tables_dir: str, n_context: int = 3) -> DataFrame:
    """Unified diff lines of every record's before against its after."""
    return E.unified_diff_lines(corpus_records(spark, tables_dir), n_context)


def diff_residue_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted lines that are leftover diff markup."""
    return E.diff_residue_lines(corpus_records(spark, tables_dir))


def edit_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal edits, one per hunk."""
    return E.edit_examples(corpus_records(spark, tables_dir))


def edit_examples_all_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal edits, one per change block."""
    return E.edit_examples(corpus_records(spark, tables_dir), all_blocks=True)


def edits_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of edits per record, zero included."""
    return E.edits_per_record(corpus_records(spark, tables_dir))


def filter_large_diffs(
    spark: SparkSession, tables_dir: str, max_diff_len: int = 5000, absolute: bool = False
) -> DataFrame:
    """Edits that pass the spam-size filter, with their growth."""
    return E.filter_large_diffs(edit_examples(spark, tables_dir), max_diff_len, absolute)


def spam_filter_counts(spark: SparkSession, tables_dir: str, limit: int = 5000) -> DataFrame:
    """Edits kept and dropped by the spam filter, signed and absolute."""
    g = edit_examples(spark, tables_dir).select(E.growth().alias("g"))
    return g.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(F.col("g") <= limit).alias("kept_signed"),
        F.count_if(F.abs("g") <= limit).alias("kept_absolute"),
        F.count_if(F.col("g") > limit).alias("dropped_growth"),
        F.count_if(F.col("g") < -limit).alias("big_deletions"),
    )


def shuffle_examples(spark: SparkSession, tables_dir: str, seed: int = 43) -> DataFrame:
    """Edits with a partition-independent random key and their rank by it."""
    keyed = E.shuffle_examples(edit_examples(spark, tables_dir), seed).select(
        "record_id", "edit_idx", "shuffle_key"
    )
    # The rank counts, samples and numbers its input; storing the three key
    # columns first keeps the diff to one pass.
    ensure_checkpoint_dir(spark)
    return R.with_global_rank(keyed.checkpoint(), ["shuffle_key", "record_id", "edit_idx"], "position")


def format_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged training text of every edit."""
    return E.format_examples(edit_examples(spark, tables_dir))


def format_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation prompts and held-back after texts of every edit."""
    return E.format_prompts(edit_examples(spark, tables_dir))


def training_set(spark: SparkSession, tables_dir: str, seed: int = 43, max_diff_len: int = 5000) -> DataFrame:
    return E.build_training_set(corpus_records(spark, tables_dir), seed, max_diff_len)


def build_training_set(spark: SparkSession, tables_dir: str, seed: int = 43) -> DataFrame:
    """Shuffled, size-filtered training texts, stored and returned in the order of their shuffle key."""
    path = output_dir(spark, "build_training_set")
    # The global sort samples its input before sorting it; checkpointing the
    # texts first means the line diffs run once, not once per pass.
    ensure_checkpoint_dir(spark)
    (
        training_set(spark, tables_dir, seed)
        .checkpoint()
        .orderBy("shuffle_key", "record_id", "edit_idx")
        .write.mode("overwrite")
        .parquet(path)
    )
    # Files are read in an order of Spark's own, so several have to be sorted again.
    return spark.read.parquet(path).orderBy("shuffle_key", "record_id", "edit_idx")


def training_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, edits, residue-only edits, kept edits and text sizes, in one row."""
    records = corpus_records(spark, tables_dir)
    # The diff runs once: a record has edits exactly when it has edit 0.
    n_records = records.agg(F.count(F.lit(1)).alias("records"))
    ex = E.edit_examples(records).select(
        "edit_idx", "before", "after", E.growth().alias("g"), F.length(E.example_text()).alias("n")
    )
    per_edit = ex.agg(
        F.count_if(F.col("edit_idx") == 0).alias("_with_edits"),
        F.count(F.lit(1)).alias("examples"),
        F.count_if((F.col("before") == "") & (F.col("after") == "")).alias("residue_only"),
        F.count_if(F.col("g") <= 5000).alias("kept"),
        F.coalesce(F.sum(F.when(F.col("g") <= 5000, F.col("n"))), F.lit(0)).cast("bigint").alias("example_chars"),
        F.max(F.when(F.col("g") <= 5000, F.col("n"))).cast("int").alias("max_example_len"),
    )
    return n_records.crossJoin(per_edit).select(
        "records",
        (F.col("records") - F.col("_with_edits")).alias("records_no_edit"),
        "examples", "residue_only", "kept", "example_chars", "max_example_len",
    )


# ------------------------------------------------------------------ profile

PROFILE_METRICS = {
    "side_len": ["before_len", "after_len"],
    "total_len": ["total_len"],
    "diff_len": ["diff_len"],
    "diff_len_norm": ["diff_len_norm"],
}


def length_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five length measures of every corpus record."""
    return P.length_features(corpus_records(spark, tables_dir)).select(
        "record_id", "before_len", "after_len", "total_len", "diff_len", "diff_len_norm"
    )


# DuckDB statement of what length_features returns with its defaults:
# the five length measures of every record.
LENGTH_FEATURES_SQL = r"""
WITH c AS (
  SELECT regexp_replace(file_name, '\.json$', '') AS record_id, before, after,
         CAST(length(before) AS INTEGER) AS before_len, CAST(length(after) AS INTEGER) AS after_len
  FROM diff_files
),
f AS (
  SELECT *, before_len + after_len AS total_len, abs(after_len - before_len) AS diff_len,
         CASE WHEN greatest(before_len, after_len) = 0 THEN NULL
              ELSE abs(after_len - before_len) / greatest(before_len, after_len) END AS diff_len_norm
  FROM c
)
SELECT record_id, before_len, after_len, total_len, diff_len, diff_len_norm FROM f
"""


def length_histogram(spark: SparkSession, tables_dir: str, metric: str = "before_len", bins: int = 100) -> DataFrame:
    """Equal-width histogram of one length measure (before_len pools both sides)."""
    cols = ["before_len", "after_len"] if metric == "before_len" else [metric]
    values = P.metric_values(length_features(spark, tables_dir), {metric: cols})
    return P.histogram(values, bins).drop("metric")


# DuckDB statement of what length_histogram returns with its defaults:
# 100 equal-width bins of before and after lengths, pooled.
LENGTH_HISTOGRAM_SQL = r"""
WITH vals AS (
  SELECT CAST(length(before) AS DOUBLE) AS v FROM diff_files
  UNION ALL SELECT CAST(length(after) AS DOUBLE) FROM diff_files
),
b AS (
  SELECT *, CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
            CASE WHEN hi0 = lo0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM (SELECT CAST(min(v) AS DOUBLE) AS lo0, CAST(max(v) AS DOUBLE) AS hi0 FROM vals)
),
e AS (
  SELECT v, lo, (hi - lo) / 100 AS w,
         least(greatest(CAST(floor((v - lo) / ((hi - lo) / 100)) AS INTEGER), 0), 99) AS b0
  FROM vals, b
),
e2 AS (SELECT v, lo, w, CASE WHEN v < lo + b0 * w THEN b0 - 1 ELSE b0 END AS b1 FROM e),
e3 AS (SELECT CASE WHEN b1 < 99 AND v >= lo + (b1 + 1) * w THEN b1 + 1 ELSE b1 END AS bin FROM e2),
counts AS (SELECT bin, count(*) AS n FROM e3 GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * ((b.hi - b.lo) / 100) AS lo,
       b.lo + (g.bin + 1) * ((b.hi - b.lo) / 100) AS hi, coalesce(counts.n, 0) AS count
FROM (SELECT unnest(range(100)) AS bin) g CROSS JOIN b LEFT JOIN counts ON counts.bin = g.bin
WHERE b.lo IS NOT NULL
"""


def profile_corpus(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Stores per-record length features, then histograms every plotted measure."""
    path = output_dir(spark, "length_features")
    length_features(spark, tables_dir).write.mode("overwrite").parquet(path)
    features = spark.read.parquet(path)
    return P.histogram(P.metric_values(features, PROFILE_METRICS), bins)


def example_length_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of training-text lengths."""
    return P.column_histogram(training_set(spark, tables_dir), F.length("example"), bins)


def token_length_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of token sequence lengths."""
    return P.column_histogram(token_sequences(spark, tables_dir), F.size("input_ids"), bins)


# DuckDB statement of what token_length_histogram returns with its defaults:
# 100 equal-width bins of token sequence lengths.
TOKEN_LENGTH_HISTOGRAM_SQL = r"""
WITH vals AS (SELECT CAST(len(input_ids) AS DOUBLE) AS v FROM token_sequences),
b AS (
  SELECT *, CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
            CASE WHEN hi0 = lo0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM (SELECT CAST(min(v) AS DOUBLE) AS lo0, CAST(max(v) AS DOUBLE) AS hi0 FROM vals)
),
e AS (
  SELECT v, lo, (hi - lo) / 100 AS w,
         least(greatest(CAST(floor((v - lo) / ((hi - lo) / 100)) AS INTEGER), 0), 99) AS b0
  FROM vals, b
),
e2 AS (SELECT v, lo, w, CASE WHEN v < lo + b0 * w THEN b0 - 1 ELSE b0 END AS b1 FROM e),
e3 AS (SELECT CASE WHEN b1 < 99 AND v >= lo + (b1 + 1) * w THEN b1 + 1 ELSE b1 END AS bin FROM e2),
counts AS (SELECT bin, count(*) AS n FROM e3 GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * ((b.hi - b.lo) / 100) AS lo,
       b.lo + (g.bin + 1) * ((b.hi - b.lo) / 100) AS hi, coalesce(counts.n, 0) AS count
FROM (SELECT unnest(range(100)) AS bin) g CROSS JOIN b LEFT JOIN counts ON counts.bin = g.bin
WHERE b.lo IS NOT NULL
"""


def diff_len_band(
    spark: SparkSession,
    tables_dir: str,
    column: str = "diff_len",
    lo: float = 30000,
    hi: float = 40000,
    inclusive: bool = True,
) -> DataFrame:
    """Records whose length measure lies in a band."""
    feats = P.length_features(corpus_records(spark, tables_dir))
    return P.band(feats, column, lo, hi, inclusive).select(
        "record_id", "before_len", "after_len", "total_len", "diff_len", "before", "after"
    )


# DuckDB statement of what diff_len_band returns with its defaults:
# records with diff_len from 30,000 to 40,000.
DIFF_LEN_BAND_SQL = r"""
WITH c AS (
  SELECT regexp_replace(file_name, '\.json$', '') AS record_id, before, after,
         CAST(length(before) AS INTEGER) AS before_len, CAST(length(after) AS INTEGER) AS after_len
  FROM diff_files
),
f AS (
  SELECT *, before_len + after_len AS total_len, abs(after_len - before_len) AS diff_len,
         CASE WHEN greatest(before_len, after_len) = 0 THEN NULL
              ELSE abs(after_len - before_len) / greatest(before_len, after_len) END AS diff_len_norm
  FROM c
)
SELECT record_id, before_len, after_len, total_len, diff_len, before, after
FROM f WHERE diff_len BETWEEN 30000 AND 40000
"""


def total_len_outliers(spark: SparkSession, tables_dir: str, min_total: int = 30000) -> DataFrame:
    """Records whose two passages together exceed ``min_total`` code points."""
    feats = P.length_features(corpus_records(spark, tables_dir))
    return feats.where(F.col("total_len") > min_total).select("record_id", "total_len", "diff_len")


# DuckDB statement of what total_len_outliers returns with its defaults:
# records whose sides exceed 30,000 code points together.
TOTAL_LEN_OUTLIERS_SQL = r"""
WITH c AS (
  SELECT regexp_replace(file_name, '\.json$', '') AS record_id, before, after,
         CAST(length(before) AS INTEGER) AS before_len, CAST(length(after) AS INTEGER) AS after_len
  FROM diff_files
),
f AS (
  SELECT *, before_len + after_len AS total_len, abs(after_len - before_len) AS diff_len,
         CASE WHEN greatest(before_len, after_len) = 0 THEN NULL
              ELSE abs(after_len - before_len) / greatest(before_len, after_len) END AS diff_len_norm
  FROM c
)
SELECT record_id, total_len, diff_len FROM f WHERE total_len > 30000
"""


def corpus_length_outliers_by_page(spark: SparkSession, tables_dir: str, min_total: int = 30000) -> DataFrame:
    """Per page: records, records over ``min_total`` code points, longest record and text share.

    Shows which pages produce the longest corpus records, to decide per-page
    caps before a build.  Records whose key names no page are grouped under
    a NULL ``page_id``; ``char_share`` is the page's part of all record text.
    """
    feats = P.length_features(corpus_records(spark, tables_dir))
    # One small row per page, stored so that the corpus-wide total below
    # is summed from it and the record texts are read once.
    ensure_checkpoint_dir(spark)
    per_page = feats.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("total_len") > min_total).alias("n_outliers"),
        F.max("total_len").cast("int").alias("max_total_len"),
        F.sum("total_len").cast("bigint").alias("total_chars"),
    ).checkpoint()
    total = per_page.agg(F.sum("total_chars").cast("double").alias("_all"))
    return per_page.crossJoin(F.broadcast(total)).select(
        "page_id", "n_records", "n_outliers", "max_total_len", "total_chars",
        F.try_divide(F.col("total_chars").cast("double"), F.col("_all")).alias("char_share"),
    )


# DuckDB statement of what corpus_length_outliers_by_page returns with its defaults:
# per page, records, records over 30,000 code points, longest record and text share.
CORPUS_LENGTH_OUTLIERS_BY_PAGE_SQL = r"""
WITH c AS (
  SELECT CASE WHEN regexp_full_match(rid, 'page[0-9]+_rev[0-9]+_rev[0-9]+')
              THEN TRY_CAST(regexp_extract(rid, '^page([0-9]+)_', 1) AS BIGINT) END AS page_id,
         length(before) + length(after) AS total_len
  FROM (SELECT regexp_replace(file_name, '\.json$', '') AS rid, before, after FROM diff_files)
)
SELECT page_id, count(*) AS n_records, count(*) FILTER (WHERE total_len > 30000) AS n_outliers,
       CAST(max(total_len) AS INTEGER) AS max_total_len, CAST(sum(total_len) AS BIGINT) AS total_chars,
       CASE WHEN (SELECT sum(total_len) FROM c) > 0
            THEN sum(total_len) / (SELECT sum(total_len) FROM c) END AS char_share
FROM c GROUP BY page_id
"""


def band_row_at(
    spark: SparkSession,
    tables_dir: str,
    column: str = "diff_len",
    lo: float = 0,
    hi: float = 5000,
    inclusive: bool = True,
    offset: int = 200,
    n: int = 1,
) -> DataFrame:
    """The ``offset``-th record(s) of a band ordered by record_id."""
    feats = P.length_features(corpus_records(spark, tables_dir))
    rows = P.rows_at(P.band(feats, column, lo, hi, inclusive), "record_id", offset, n)
    return rows.select("rank", "record_id", "diff_len", "before", "after")


# DuckDB statement of what band_row_at returns with its defaults:
# record 200 (0-based, by record_id) of the diff_len 0 to 5,000 band.
BAND_ROW_AT_SQL = r"""
WITH c AS (
  SELECT regexp_replace(file_name, '\.json$', '') AS record_id, before, after,
         CAST(length(before) AS INTEGER) AS before_len, CAST(length(after) AS INTEGER) AS after_len
  FROM diff_files
),
f AS (
  SELECT *, before_len + after_len AS total_len, abs(after_len - before_len) AS diff_len,
         CASE WHEN greatest(before_len, after_len) = 0 THEN NULL
              ELSE abs(after_len - before_len) / greatest(before_len, after_len) END AS diff_len_norm
  FROM c
),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY record_id) - 1 AS INTEGER) AS rank
      FROM f WHERE diff_len BETWEEN 0 AND 5000)
SELECT rank, record_id, diff_len, before, after FROM k WHERE rank = 200
"""


def band_row_diff(
    spark: SparkSession,
    tables_dir: str,
    column: str = "diff_len",
    lo: float = 30000,
    hi: float = 40000,
    inclusive: bool = True,
    offset: int = 13,
    n_context: int = 3,
) -> DataFrame:
    """Unified diff lines of the ``offset``-th record of a band."""
    picked = band_row_at(spark, tables_dir, column, lo, hi, inclusive, offset, 1)
    return E.unified_diff_lines(picked.select("record_id", "before", "after"), n_context)


def sample_band_examples(
    spark: SparkSession, tables_dir: str, lo: int = 5000, hi: int = 10000, n: int = 1, seed: int = 0
) -> DataFrame:
    """``n`` reproducibly drawn training texts whose length lies in a band."""
    ts = training_set(spark, tables_dir).withColumn("example_len", F.length("example"))
    inband = ts.where(P.in_band(F.col("example_len"), lo, hi))
    return (
        inband.withColumn("h", stable_hash(seed, "record_id", "edit_idx"))
        .orderBy("h", "record_id", "edit_idx")
        .limit(n)
        .select("record_id", "edit_idx", "example_len", "example")
    )


def approx_length_quantiles(
    spark: SparkSession, tables_dir: str, probs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate quantiles (rank error at most 0.01 %) of each length measure."""
    metrics = {m: [m] for m in ("before_len", "after_len", "total_len", "diff_len", "diff_len_norm")}
    values = P.metric_values(length_features(spark, tables_dir), metrics)
    return P.quantiles(values, list(probs))


# ------------------------------------------------------------------- tokens


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(source(spark, tables_dir, "token_sequences")).select("seq_id", "input_ids")


def generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(source(spark, tables_dir, "generations")).select(
        "gen_id", "seq_id", "prompt_tokens", "output_ids", "model"
    )


def filter_token_length(spark: SparkSession, tables_dir: str, max_length: int = 1024) -> DataFrame:
    """Sequences within the token limit, never truncated."""
    kept = T.filter_token_length(token_sequences(spark, tables_dir), max_length)
    return kept.select("seq_id", F.size("input_ids").cast("int").alias("n_tokens"), "input_ids")


# DuckDB statement of what filter_token_length returns with its defaults:
# sequences of at most 1,025 ids.
FILTER_TOKEN_LENGTH_SQL = r"""
SELECT seq_id, CAST(len(input_ids) AS INTEGER) AS n_tokens, input_ids
FROM token_sequences WHERE len(input_ids) <= 1025
"""


def token_filter_counts(spark: SparkSession, tables_dir: str, max_length: int = 1024) -> DataFrame:
    """Rows and tokens before and after the token-length filter."""
    n = token_sequences(spark, tables_dir).select(F.size("input_ids").alias("n"))
    ok = F.col("n") <= max_length + 1
    return n.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(ok).alias("rows_after"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens_before"),
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).cast("bigint").alias("tokens_after"),
    )


# DuckDB statement of what token_filter_counts returns with its defaults:
# rows and tokens before and after the 1,025-id limit.
TOKEN_FILTER_COUNTS_SQL = r"""
SELECT count(*) AS rows_before, count(*) FILTER (WHERE len(input_ids) <= 1025) AS rows_after,
       CAST(coalesce(sum(len(input_ids)), 0) AS BIGINT) AS tokens_before,
       CAST(coalesce(sum(len(input_ids)) FILTER (WHERE len(input_ids) <= 1025), 0) AS BIGINT) AS tokens_after
FROM token_sequences
"""


def train_test_split(spark: SparkSession, tables_dir: str, test_size: float = 0.01, seed: int = 41) -> DataFrame:
    """Exact-size reproducible split, stored partitioned by split."""
    split = T.exact_split(token_sequences(spark, tables_dir), ["seq_id"], test_size, seed)
    path = output_dir(spark, "train_test_split")
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("seq_id", "split")


# DuckDB statement of what train_test_split returns with its defaults:
# ceil(1 % of rows) with the smallest seed-41 hash are test.
TRAIN_TEST_SPLIT_SQL = r"""
WITH h AS (
  SELECT seq_id, ('0x' || substr(md5('41:' || CAST(seq_id AS VARCHAR)), 1, 15))::BIGINT AS hash
  FROM token_sequences
),
k AS (SELECT seq_id, row_number() OVER (ORDER BY hash, seq_id) AS rk FROM h)
SELECT seq_id,
       CASE WHEN rk <= ceil(0.01 * (SELECT count(*) FROM token_sequences)) THEN 'test' ELSE 'train' END AS split
FROM k
"""


def hash_threshold_split(spark: SparkSession, tables_dir: str, test_size: float = 0.01, seed: int = 41) -> DataFrame:
    """Split by a hash threshold, without ordering."""
    return T.threshold_split(token_sequences(spark, tables_dir), ["seq_id"], test_size, seed).select(
        "seq_id", "split"
    )


# DuckDB statement of what hash_threshold_split returns with its defaults:
# test when the seed-41 hash lies below 1 % of the 60-bit range.
HASH_THRESHOLD_SPLIT_SQL = r"""
SELECT seq_id,
       CASE WHEN ('0x' || substr(md5('41:' || CAST(seq_id AS VARCHAR)), 1, 15))::BIGINT
                 < CAST(floor(0.01 * pow(2, 60)) AS BIGINT)
            THEN 'test' ELSE 'train' END AS split
FROM token_sequences
"""


def collate_batches(
    spark: SparkSession, tables_dir: str, batch_size: int = 8, pad_id: int = T.EOS_ID, side: str = "right"
) -> DataFrame:
    """Fixed-size batches padded to their longest row, with masks and labels."""
    batched = T.assign_batches(token_sequences(spark, tables_dir), ["seq_id"], batch_size)
    return T.collate(batched, pad_id, side).select(
        "batch_id", "pos", "seq_id", "input_ids", "attention_mask", "labels"
    )


# DuckDB statement of what collate_batches returns with its defaults:
# batches of 8 by seq_id, right-padded with id 50256.
COLLATE_BATCHES_SQL = r"""
WITH k AS (
  SELECT seq_id, input_ids, row_number() OVER (ORDER BY seq_id) - 1 AS rk FROM token_sequences
),
b AS (
  SELECT seq_id, input_ids, CAST(rk // 8 AS BIGINT) AS batch_id, CAST(rk % 8 AS INTEGER) AS pos,
         max(len(input_ids)) OVER (PARTITION BY rk // 8) AS l
  FROM k
),
p AS (
  SELECT batch_id, pos, seq_id, list_resize(input_ids, l, 50256) AS padded,
         list_resize([1 for x in input_ids], l, 0) AS attention_mask
  FROM b
)
SELECT batch_id, pos, seq_id, padded AS input_ids, attention_mask,
       [CASE WHEN x = 50256 THEN -100 ELSE x END for x in padded] AS labels
FROM p
"""


def batch_padding_stats(spark: SparkSession, tables_dir: str, batch_size: int = 8) -> DataFrame:
    """Padding waste per batch."""
    lens = token_sequences(spark, tables_dir).select("seq_id", F.size("input_ids").alias("n"))
    batched = T.number_batches(lens, ["seq_id"], batch_size)
    per = batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.max("n").cast("int").alias("max_len"),
        F.sum("n").cast("bigint").alias("real_tokens"),
    )
    padded = F.col("n_rows").cast("bigint") * F.col("max_len")
    return per.select(
        "batch_id", "n_rows", "max_len", "real_tokens",
        (padded - F.col("real_tokens")).alias("pad_tokens"),
        ((padded - F.col("real_tokens")) / padded).alias("pad_share"),
    )


# DuckDB statement of what batch_padding_stats returns with its defaults:
# padding waste of each batch of 8.
BATCH_PADDING_STATS_SQL = r"""
WITH k AS (
  SELECT seq_id, input_ids, row_number() OVER (ORDER BY seq_id) - 1 AS rk FROM token_sequences
),
b AS (
  SELECT seq_id, input_ids, CAST(rk // 8 AS BIGINT) AS batch_id, CAST(rk % 8 AS INTEGER) AS pos,
         max(len(input_ids)) OVER (PARTITION BY rk // 8) AS l
  FROM k
),
s AS (
  SELECT batch_id, CAST(count(*) AS INTEGER) AS n_rows, CAST(max(len(input_ids)) AS INTEGER) AS max_len,
         CAST(sum(len(input_ids)) AS BIGINT) AS real_tokens
  FROM b GROUP BY batch_id
)
SELECT batch_id, n_rows, max_len, real_tokens,
       CAST(n_rows * max_len - real_tokens AS BIGINT) AS pad_tokens,
       (n_rows * max_len - real_tokens) / (n_rows * max_len) AS pad_share
FROM s
"""


def truncate_at_stop(spark: SparkSession, tables_dir: str, stops: list[tuple[int, ...]] | None = None) -> DataFrame:
    """Generated ids cut after the first completed stop sequence."""
    return T.truncate_at_stop(generations(spark, tables_dir), stops).select(
        "gen_id", "output_ids", "stopped", "n_kept"
    )


# DuckDB statement of what truncate_at_stop returns with its defaults:
# outputs cut after the first '</AFTER>' id sequence.
TRUNCATE_AT_STOP_SQL = r"""
WITH e AS (
  SELECT gen_id, min(e) AS cut FROM (
    SELECT gen_id, output_ids, unnest(range(4, len(output_ids) + 1)) AS e
    FROM generations WHERE output_ids IS NOT NULL
  ) WHERE output_ids[e - 3:e] = [3556, 8579, 5781, 29]
  GROUP BY gen_id
),
c AS (
  SELECT g.gen_id, g.model, len(g.output_ids) AS orig_len,
         CASE WHEN e.cut IS NULL THEN g.output_ids ELSE g.output_ids[1:e.cut] END AS output_ids,
         e.cut IS NOT NULL AS stopped
  FROM generations g LEFT JOIN e ON e.gen_id = g.gen_id
)
SELECT gen_id, output_ids, stopped, CAST(len(output_ids) AS INTEGER) AS n_kept FROM c
"""


def stop_rate_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: runs, failures, stops, stop rate and tokens removed by truncation."""
    cut = T.truncate_at_stop(generations(spark, tables_dir))
    per = cut.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("output_ids").isNull()).alias("n_failed"),
        F.count_if(F.col("stopped")).alias("n_stopped"),
        F.coalesce(F.sum(F.col("_orig_len") - F.col("n_kept")), F.lit(0)).cast("bigint").alias("tokens_removed"),
    )
    return per.select(
        "model", "n_runs", "n_failed", "n_stopped",
        F.try_divide(F.col("n_stopped").cast("double"), (F.col("n_runs") - F.col("n_failed")).cast("double")).alias("stop_rate"),
        "tokens_removed",
    )


# DuckDB statement of what stop_rate_by_model returns with its defaults:
# per model: runs, failures, stops and tokens cut.
STOP_RATE_BY_MODEL_SQL = r"""
WITH e AS (
  SELECT gen_id, min(e) AS cut FROM (
    SELECT gen_id, output_ids, unnest(range(4, len(output_ids) + 1)) AS e
    FROM generations WHERE output_ids IS NOT NULL
  ) WHERE output_ids[e - 3:e] = [3556, 8579, 5781, 29]
  GROUP BY gen_id
),
c AS (
  SELECT g.gen_id, g.model, len(g.output_ids) AS orig_len,
         CASE WHEN e.cut IS NULL THEN g.output_ids ELSE g.output_ids[1:e.cut] END AS output_ids,
         e.cut IS NOT NULL AS stopped
  FROM generations g LEFT JOIN e ON e.gen_id = g.gen_id
)
SELECT model, count(*) AS n_runs, count(*) FILTER (WHERE output_ids IS NULL) AS n_failed,
       count(*) FILTER (WHERE stopped) AS n_stopped,
       CASE WHEN count(output_ids) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE stopped) / count(output_ids) END AS stop_rate,
       CAST(coalesce(sum(orig_len - len(output_ids)), 0) AS BIGINT) AS tokens_removed
FROM c GROUP BY model
"""


def generation_limit_check(spark: SparkSession, tables_dir: str, max_length: int = 1024) -> DataFrame:
    """Runs whose prompt plus output exceed the total token limit."""
    g = generations(spark, tables_dir).where(F.col("output_ids").isNotNull())
    total = (F.col("prompt_tokens") + F.size("output_ids")).cast("int")
    return g.select("gen_id", "model", total.alias("total")).where(F.col("total") > max_length).select(
        "gen_id", "model", "total", (F.col("total") - max_length).cast("int").alias("excess")
    )


# DuckDB statement of what generation_limit_check returns with its defaults:
# runs whose prompt and output exceed 1,024 tokens.
GENERATION_LIMIT_CHECK_SQL = r"""
SELECT gen_id, model, CAST(prompt_tokens + len(output_ids) AS INTEGER) AS total,
       CAST(prompt_tokens + len(output_ids) - 1024 AS INTEGER) AS excess
FROM generations
WHERE output_ids IS NOT NULL AND prompt_tokens + len(output_ids) > 1024
"""


def generation_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run with its prompt sequence's length and a status flag."""
    lens = token_sequences(spark, tables_dir).select("seq_id", F.size("input_ids").cast("int").alias("prompt_len"))
    g = generations(spark, tables_dir).select("gen_id", "seq_id", "prompt_tokens")
    j = g.join(lens, "seq_id", "left")
    status = (
        F.when(F.col("prompt_len").isNull(), F.lit("no_prompt"))
        .when(F.col("prompt_len") != F.col("prompt_tokens"), F.lit("length_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("gen_id", "seq_id", "prompt_tokens", "prompt_len", status.alias("status"))


# DuckDB statement of what generation_prompts returns with its defaults:
# each run with its prompt length and status.
GENERATION_PROMPTS_SQL = r"""
SELECT g.gen_id, g.seq_id, g.prompt_tokens, CAST(len(t.input_ids) AS INTEGER) AS prompt_len,
       CASE WHEN t.input_ids IS NULL THEN 'no_prompt'
            WHEN len(t.input_ids) <> g.prompt_tokens THEN 'length_mismatch'
            ELSE 'ok' END AS status
FROM generations g LEFT JOIN token_sequences t ON t.seq_id = g.seq_id
"""


# ------------------------------------------------------------------- models


def _scores(
    spark: SparkSession, seqs: DataFrame, model: DataFrame | None, model_path: str | None, factory: Callable | None = None
) -> DataFrame:
    if factory is not None:
        return M.score_with_model(seqs, factory)
    if model_path is not None:
        tables, weights, n_uni = BG.load_model(spark, model_path)
        return BG.score_rows(seqs, tables, weights, n_uni)
    m = model if model is not None else M.uniform_token_model(spark)
    return M.score_with_token_model(seqs, m)


def sequence_perplexity(
    spark: SparkSession,
    tables_dir: str,
    model: DataFrame | None = None,
    model_path: str | None = None,
    factory: Callable | None = None,
) -> DataFrame:
    """Per-sequence loss and perplexity under a language model.

    ``factory`` makes any model whose ``log_probs(ids)`` sees the whole prefix;
    ``model`` is a context-free token model (``token_id, log_prob``);
    ``model_path`` a model saved by ``fine_tune_model``.  The default is
    uniform over the 50,257-id vocabulary.
    """
    seqs = token_sequences(spark, tables_dir)
    return M.with_perplexity(_scores(spark, seqs, model, model_path, factory))


# DuckDB statement of what sequence_perplexity returns with its defaults:
# per-sequence loss under the default uniform model over 50,257 ids.
SEQUENCE_PERPLEXITY_SQL = r"""
SELECT seq_id, CAST(len(input_ids) - 1 AS INTEGER) AS n_scored,
       (len(input_ids) - 1) * ln(50257) AS nll,
       CASE WHEN len(input_ids) > 1 THEN exp(ln(50257)) END AS perplexity
FROM token_sequences
"""


def evaluate_perplexity(
    spark: SparkSession,
    tables_dir: str,
    model: DataFrame | None = None,
    model_path: str | None = None,
    held_out: DataFrame | None = None,
    factory: Callable | None = None,
) -> DataFrame:
    """Token-weighted perplexity of the held-out rows (default: all rows) under any of the models above.

    ``held_out`` is any DataFrame with ``seq_id`` and ``input_ids``, such
    as the test split ``fine_tune_model`` stores beside its model.
    """
    seqs = held_out.select("seq_id", "input_ids") if held_out is not None else token_sequences(spark, tables_dir)
    if model_path is not None and factory is None:
        return M.perplexity_of(BG.score_corpus(seqs, *BG.load_model(spark, model_path)))
    return M.corpus_perplexity(_scores(spark, seqs, model, model_path, factory))


# DuckDB statement of what evaluate_perplexity returns with its defaults:
# token-weighted perplexity of all rows under the default uniform model.
EVALUATE_PERPLEXITY_SQL = r"""
SELECT count(*) AS n_sequences, CAST(sum(len(input_ids) - 1) AS BIGINT) AS n_tokens,
       CASE WHEN sum(len(input_ids) - 1) > 0 THEN ln(50257) END AS mean_nll,
       CASE WHEN sum(len(input_ids) - 1) > 0 THEN exp(ln(50257)) END AS perplexity
FROM token_sequences
"""


def tokenize_examples(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of every training text."""
    return M.tokenize_examples(training_set(spark, tables_dir), tokenizer_path).select(
        "record_id", "edit_idx", "input_ids", "attention_mask", "n_tokens"
    )


def prepare_token_splits(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_path: str | None = None,
    max_length: int = 1024,
    test_size: float = 0.01,
    seed: int = 41,
) -> DataFrame:
    """Tokenize, drop over-long rows, split exactly and store by split.

    The token ids are stored once (before the count the split needs), the
    filter counts are written beside the splits as ``_filter_counts``.
    """
    path = output_dir(spark, "prepare_token_splits")
    toks = M.tokenize_examples(training_set(spark, tables_dir), tokenizer_path).select(
        "record_id", "edit_idx", "n_tokens", "input_ids"
    )
    toks.write.mode("overwrite").parquet(f"{path}/_tokens")
    stored = spark.read.parquet(f"{path}/_tokens")
    ok = F.col("n_tokens") <= max_length + 1
    stored.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(ok).alias("rows_after"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("tokens_before"),
        F.coalesce(F.sum(F.when(ok, F.col("n_tokens"))), F.lit(0)).cast("bigint").alias("tokens_after"),
    ).write.mode("overwrite").parquet(f"{path}/_filter_counts")
    kept = stored.where(ok)
    split = T.exact_split(kept, ["record_id", "edit_idx"], test_size, seed)
    split.write.mode("overwrite").partitionBy("split").parquet(f"{path}/splits")
    return spark.read.parquet(f"{path}/splits").select("record_id", "edit_idx", "split", "n_tokens", "input_ids")


def fine_tune_model(
    spark: SparkSession,
    tables_dir: str,
    epochs: int = 3,
    max_length: int = 1024,
    test_size: float = 0.01,
    seed: int = 41,
    heldout_share: float = 0.1,
    base: DataFrame | None = None,
) -> DataFrame:
    """Fine-tunes an interpolated bigram model on the training split and saves it.

    Rows over the token limit are dropped and the rest split exactly as
    ``train_test_split`` does.  Counts come from the training rows outside
    a hash-chosen ``heldout_share``; the three mixing weights (bigram,
    unigram, ``base`` model, uniform by default) start equal and each
    epoch takes one EM step on the held-out rows.  Returns one row per
    epoch (0 = starting weights) with the weights, the held-out and test
    loss and perplexity, and the folder the model was saved in; the final
    weights are the last row's.
    """
    path = output_dir(spark, "fine_tune_model")
    seqs = T.filter_token_length(token_sequences(spark, tables_dir), max_length)
    T.exact_split(seqs, ["seq_id"], test_size, seed).write.mode("overwrite").partitionBy("split").parquet(
        f"{path}/splits"
    )
    splits = spark.read.parquet(f"{path}/splits")
    train = T.threshold_split(
        splits.where(F.col("split") == "train").drop("split"), ["seq_id"], heldout_share, seed + 1
    )
    fit_rows = train.where(F.col("split") == "train").drop("split")
    heldout = train.where(F.col("split") == "test").drop("split")
    test = splits.where(F.col("split") == "test").drop("split")

    model_path = f"{path}/model"

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{model_path}/{name}")
        return spark.read.parquet(f"{model_path}/{name}")

    # The bigram aggregation (the one shuffle of every training token) runs
    # once; the context counts are summed from its stored result.
    model = {"bigrams": store("bigrams", BG.bigram_counts(fit_rows))}
    model["contexts"] = store("contexts", BG.context_counts(model["bigrams"]))
    model["unigrams"] = store("unigrams", BG.unigram_counts(fit_rows))
    model["base"] = store("base", base if base is not None else BG.uniform_base(spark))
    n_uni = int(model["unigrams"].agg(F.sum("count")).first()[0] or 0)

    parts = BG.pair_counts(heldout).withColumn("part", F.lit("heldout")).unionByName(
        BG.pair_counts(test).withColumn("part", F.lit("test"))
    )
    probs = BG.component_probs(
        parts, model["bigrams"], model["contexts"], model["unigrams"], model["base"], n_uni
    )
    probs.write.mode("overwrite").parquet(f"{path}/_em_pairs")
    probs = spark.read.parquet(f"{path}/_em_pairs")

    weights = {c: 1.0 / len(BG.COMPONENTS) for c in BG.COMPONENTS}
    history = []
    for epoch in range(epochs + 1):
        stats = {r["part"]: r for r in BG.em_statistics(probs, weights, "part").collect()}
        row = [epoch, weights["bigram"], weights["unigram"], weights["base"]]
        for part in ("heldout", "test"):
            st = stats.get(part)
            n_tok = int(st["n_tokens"]) if st else 0
            mean = float(st["nll"]) / n_tok if n_tok else None
            row += [n_tok, mean, math.exp(mean) if mean is not None else None]
        history.append(tuple(row) + (model_path,))
        if epoch < epochs and "heldout" in stats:
            weights = BG.next_weights(stats["heldout"])
    BG.save_weights(spark, model_path, weights, n_uni)

    schema = (
        "epoch int, w_bigram double, w_unigram double, w_base double, "
        "heldout_tokens bigint, heldout_nll double, heldout_perplexity double, "
        "test_tokens bigint, test_nll double, test_perplexity double, model_path string"
    )
    spark.createDataFrame(history, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/history")
    return spark.read.parquet(f"{path}/history").orderBy("epoch")


def generate_edits(
    spark: SparkSession,
    tables_dir: str,
    factory: Callable | None = None,
    batch_size: int = 8,
    max_length: int | None = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Prompt, generated text and actual text for every edit of the corpus.

    ``factory`` builds the generation model once per worker; the default
    is the copy-edit baseline.  Generations end at the AFTER end tag and where
    prompt and output reach ``max_length`` tokens, unless that is None; an end
    tag cut there stays in the text.
    """
    prompts = E.format_prompts(edit_examples(spark, tables_dir))
    gen = M.generate_texts(
        prompts.select("record_id", "edit_idx", "prompt", "actual"),
        factory or M.CopyEditModel,
        ["record_id", "edit_idx"],
        batch_size,
        carry=("actual",),
        max_length=max_length,
        tokenizer_path=tokenizer_path,
    )
    return gen.select(
        "record_id", "edit_idx", "prompt", M.cut_at_stop_text(F.col("generated")).alias("generated"), "actual"
    )


def predict_edits(spark: SparkSession, tables_dir: str, factory=None) -> DataFrame:
    """Predicted after text beside the actual one, with an exact-match flag."""
    g = generate_edits(spark, tables_dir, factory)
    return g.select(
        "record_id", "edit_idx",
        F.col("generated").alias("predicted"), "actual",
        (F.col("generated") == F.col("actual")).alias("exact_match"),
    )


# -------------------------------------------------------------------- sinks


def export_corpus(spark: SparkSession, tables_dir: str, n_shards: int = 16) -> DataFrame:
    """Packs the corpus table into gzip JSON-lines shards and reads them back."""
    path = output_dir(spark, "export_corpus")
    SC.export_corpus(SC.scan_diff_files(spark, source(spark, tables_dir, "diff_files")), path, n_shards)
    return SC.read_export(spark, path)


# DuckDB statement of what export_corpus returns with its defaults:
# every stored record, unchanged.
EXPORT_CORPUS_SQL = r"""
SELECT file_name, before, after, diff_text, title, revision_comment FROM diff_files
"""


def write_diff_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one JSON file per corpus record and reads the folder back."""
    path = output_dir(spark, "write_diff_corpus_files")
    SC.write_diff_corpus_files(corpus_records(spark, tables_dir), path)
    return SC.scan_diff_corpus(spark, path, layout="files").select(
        "record_id", "before", "after", "diff_text", "title", "revision_comment"
    )


# DuckDB statement of what write_diff_corpus_files returns with its defaults:
# every record under its key, unchanged.
WRITE_DIFF_CORPUS_FILES_SQL = r"""
SELECT regexp_replace(file_name, '\.json$', '') AS record_id, before, after, diff_text, title, revision_comment FROM diff_files
"""
