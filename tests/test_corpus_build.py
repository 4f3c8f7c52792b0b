"""The history, pairing and diff jobs against the plain-Python model."""

from __future__ import annotations

import datetime as dt

import brute as B
import pandas as pd
import pytest
from pyspark.sql import functions as F

from editcorpus import jobs
from editcorpus.operators import history as H
from editcorpus.operators import hunks as K
from editcorpus.sources.revisions import REVISION_SCHEMA

PAIR_COLS = ["page_id", "old_rev_id", "new_rev_id", "title", "revision_comment", "old_text", "new_text"]
HUNK_COLS = ["page_id", "old_rev_id", "new_rev_id", "hunk_idx", "old_start", "old_end", "new_start", "new_end", "diff_text"]
SIDE_COLS = ["page_id", "old_rev_id", "new_rev_id", "hunk_idx", "before", "after"]
CORPUS_COLS = ["record_id", "page_id", "old_rev_id", "new_rev_id", "title", "revision_comment", "before", "after", "diff_text"]


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def model_rows(dicts, cols):
    return sorted(tuple(B.nz(d[c]) for c in cols) for d in dicts)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, pd.read_parquet(f"{folder}/revisions.parquet")


def test_revision_pairs(spark, tables):
    folder, revs = tables
    assert rows(jobs.revision_pairs(spark, folder), PAIR_COLS) == model_rows(B.revision_pairs(revs), PAIR_COLS)


def test_changed_and_dropped_pairs_partition_all_pairs(spark, tables):
    folder, revs = tables
    pairs = B.revision_pairs(revs)
    assert rows(jobs.changed_pairs(spark, folder), PAIR_COLS) == model_rows(
        [p for p in pairs if B.is_changed(p)], PAIR_COLS
    )
    dropped = jobs.dropped_pairs(spark, folder).collect()
    assert len(dropped) + sum(B.is_changed(p) for p in pairs) == len(pairs)


def test_hunks_and_sides(spark, tables):
    folder, revs = tables
    model = B.hunk_rows(revs)
    assert rows(jobs.diff_hunks(spark, folder), HUNK_COLS) == model_rows(model, HUNK_COLS)
    assert rows(jobs.hunk_sides(spark, folder), SIDE_COLS) == model_rows(model, SIDE_COLS)
    verbatim = [dict(h, before=h["verbatim_before"], after=h["verbatim_after"]) for h in model]
    assert rows(jobs.hunk_sides_verbatim(spark, folder), SIDE_COLS) == model_rows(verbatim, SIDE_COLS)


def test_build_diff_corpus(spark, tables):
    folder, revs = tables
    assert rows(jobs.build_diff_corpus(spark, folder), CORPUS_COLS) == model_rows(B.corpus(revs), CORPUS_COLS)


def test_counts_agree(spark, tables):
    folder, revs = tables
    model = B.hunk_rows(revs)
    pairs = B.revision_pairs(revs)
    row = jobs.pair_outcome_counts(spark, folder).first()
    assert row["pairs"] == len(pairs)
    assert row["changed"] == sum(B.is_changed(p) for p in pairs)
    assert row["missing"] == sum(p["old_text"] is None or p["new_text"] is None for p in pairs)
    assert row["hunks"] == len(model)
    assert row["blocks"] == sum(h["n_blocks"] for h in model)
    per_page = {r["page_id"]: r for r in jobs.corpus_records_per_page(spark, folder).collect()}
    assert set(per_page) == set(revs["page_id"])
    assert sum(r["n_records"] for r in per_page.values()) == row["changed"]
    assert sum(r["lost_hunks"] for r in per_page.values()) == row["hunks"] - row["changed"]


def test_all_hunks_last_equals_corpus(spark, sf001):
    allh = jobs.build_diff_corpus_all_hunks(spark, sf001)
    best = {}
    for r in allh.collect():
        k = (r["page_id"], r["old_rev_id"], r["new_rev_id"])
        if k not in best or r["hunk_idx"] > best[k]["hunk_idx"]:
            best[k] = r
    corpus = {(r["page_id"], r["old_rev_id"], r["new_rev_id"]): r for r in jobs.build_diff_corpus(spark, sf001).collect()}
    assert set(best) == set(corpus)
    for k, r in corpus.items():
        assert (best[k]["before"], best[k]["after"], best[k]["diff_text"]) == (r["before"], r["after"], r["diff_text"])
        assert best[k]["record_id"] == f"{r['record_id']}_h{best[k]['hunk_idx']}"


def _revs(spark, rows_):
    return spark.createDataFrame(rows_, REVISION_SCHEMA)


def _rev(rev_id, page, ts, text, comment="c", title="T"):
    t = dt.datetime(2020, 1, 1) + dt.timedelta(seconds=ts)
    return (rev_id, page, title, t, comment, text, t)


def test_missing_text_is_not_bridged(spark):
    revs = _revs(spark, [_rev(1, 1, 1, "a"), _rev(2, 1, 2, None), _rev(3, 1, 3, "b"), _rev(4, 1, 4, "c")])
    kept = K.changed_pairs(H.pair_revisions(revs)).select("old_rev_id", "new_rev_id").collect()
    assert [tuple(r) for r in kept] == [(3, 4)]


def test_single_revision_gives_no_pair_and_copies_count_once(spark):
    revs = _revs(spark, [_rev(1, 1, 1, "a"), _rev(1, 1, 1, "a"), _rev(5, 2, 1, "x"), _rev(6, 2, 2, "y"), _rev(6, 2, 2, "y")])
    pairs = H.pair_revisions(revs).select("page_id", "old_rev_id", "new_rev_id").collect()
    assert [tuple(r) for r in pairs] == [(2, 5, 6)]


def test_line_ending_change_alone_is_no_change(spark):
    revs = _revs(spark, [_rev(1, 1, 1, "a\nb\n"), _rev(2, 1, 2, "a\r\nb\r\n"), _rev(3, 1, 3, "a\r\nb \r\n")])
    changed = K.changed_pairs(H.pair_revisions(revs)).select("old_rev_id").collect()
    assert [r[0] for r in changed] == [2]


def test_hot_page_buckets_give_the_same_history(spark, odd):
    revs = jobs.revisions_of(spark, odd)
    plain = H.ordered_history(revs)
    split = H.ordered_history(revs, rows_per_bucket=7)
    cols = ["rev_id", "page_id", "seq", "prev_rev_id", "prev_text"]
    assert rows(plain, cols) == rows(split, cols)


def test_larger_histories_are_spread_over_more_tasks(spark):
    revs = _revs(spark, [_rev(i, i // 4, i, f"l{i}\n") for i in range(400)])
    tasks = H.ordered_history(revs, rows_per_bucket=10).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in tasks) == 400


def test_random_pages_depend_only_on_seed(spark, sf001):
    revs = jobs.revisions_of(spark, sf001)
    pages = sorted({r[0] for r in revs.select("page_id").collect()})
    expected = sorted(sorted(pages, key=lambda p: (B.stable_hash(0, p), p))[:5])
    got = sorted({r[0] for r in H.sample_pages(revs.repartition(3), 5, 0).select("page_id").collect()})
    assert got == expected
