"""Corpora without reverts, refreshed corpora and the shared text store."""

from __future__ import annotations

import datetime as dt
import tempfile

import brute as B
import pandas as pd
import pytest

from editcorpus import jobs
from editcorpus.operators import history as H
from editcorpus.sources.revisions import REVISION_SCHEMA

CORPUS_COLS = ["record_id", "page_id", "old_rev_id", "new_rev_id", "title", "revision_comment", "before", "after", "diff_text"]


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, pd.read_parquet(f"{folder}/revisions.parquet")


def left_out(texts: list, max_undone: int) -> set[int]:
    """Places of reverts and undone revisions in one page's texts."""
    found = set()
    for i, text in enumerate(texts):
        earlier = [j for j in range(i) if texts[j] == text]
        if text and earlier and 1 <= i - earlier[-1] - 1 <= max_undone:
            found |= set(range(earlier[-1] + 1, i + 1))
    return found


def page_texts(revs: pd.DataFrame) -> dict:
    once = revs.drop_duplicates("rev_id").sort_values(["page_id", "rev_ts", "rev_id"])
    return {p: ([int(i) for i in g["rev_id"]], [B.nz(t) for t in g["text"]]) for p, g in once.groupby("page_id")}


def test_corpus_without_reverts(spark, tables):
    folder, revs = tables
    skipped = {ids[i] for ids, texts in page_texts(revs).values() for i in left_out(texts, 15)}
    expected = [tuple(B.nz(d[c]) for c in CORPUS_COLS) for d in B.corpus(revs) if d["new_rev_id"] not in skipped]
    assert skipped
    assert rows(jobs.build_corpus_without_reverts(spark, folder), CORPUS_COLS) == sorted(expected, key=str)


def test_reverts_reach_only_so_far(spark):
    # Made-up histories of one-letter texts; "-" stands for a hidden and "0" for a blank text.
    histories = ["ABAC", "AAB", "ABCDA", "A-A", "0A0", "ABABA", "ABCA"]
    made = [
        (100 * p + i, p, "T", dt.datetime(2020, 1, 1 + i), None, {"-": None, "0": ""}.get(t, t), dt.datetime(2021, 1, 1))
        for p, texts in enumerate(histories)
        for i, t in enumerate(texts)
    ]
    got = {r["rev_id"] for r in H.reverted_revisions(spark.createDataFrame(made, REVISION_SCHEMA), max_undone=2).collect()}
    assert got == {1, 2, 301, 302, 501, 502, 503, 504, 601, 602, 603}


def test_refresh_replaces_equal_records_and_keeps_others(spark, tables):
    folder, revs = tables
    path = tempfile.mkdtemp(prefix="refresh-") + "/corpus"
    got = {r["record_id"]: r for r in jobs.refresh_corpus_pages(spark, folder, output_path=path).collect()}
    rebuilt = {r["record_id"]: r for r in jobs.build_corpus_for_titles(spark, folder, n_context_lines=3).collect()}
    full = {d["record_id"]: d for d in B.corpus(revs)}
    assert set(got) == set(full)
    for key, r in got.items():
        assert r["n_context_lines"] == (3 if key in rebuilt else 2)
        source = rebuilt[key] if key in rebuilt else full[key]
        assert (r["before"], r["after"], r["diff_text"]) == (source["before"], source["after"], source["diff_text"])
    again = jobs.build_corpus_for_titles(spark, folder, output_path=path, n_context_lines=3)
    assert rows(again, CORPUS_COLS) == sorted((tuple(r[c] for c in CORPUS_COLS) for r in got.values()), key=str)


def test_texts_are_stored_once_and_attached_by_id(spark, tables):
    folder, revs = tables
    ids: dict = {}
    for rev_id, text in sorted((int(i), t) for p in page_texts(revs).values() for i, t in zip(*p) if t is not None):
        ids.setdefault(text, rev_id)
    expected = [
        (p, r[i - 1], r[i], ids.get(t[i - 1]), ids.get(t[i]), t[i - 1], t[i])
        for p, (r, t) in page_texts(revs).items()
        for i in range(1, len(r))
    ]
    cols = ["page_id", "old_rev_id", "new_rev_id", "old_text_id", "new_text_id", "old_text", "new_text"]
    assert rows(jobs.attach_revision_text(spark, folder), cols) == sorted(expected, key=str)
