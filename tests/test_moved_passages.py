"""Moved passages equal those of a search through every earlier removal."""

from __future__ import annotations

import difflib
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from editcorpus import jobs
from editcorpus.operators import moves


def searched(revisions: pd.DataFrame, min_len: int) -> list[tuple]:
    blocks = []
    revisions = revisions.drop_duplicates("rev_id").sort_values(["page_id", "rev_ts", "rev_id"])
    for page_id, own in revisions.groupby("page_id"):
        texts = [t if isinstance(t, str) else None for t in own["text"]]
        for old, new, rev_id, ts in zip(texts, texts[1:], own["rev_id"][1:], own["rev_ts"][1:]):
            if old is None or new is None:
                continue
            a, b = old.splitlines(), new.splitlines()
            for tag, i1, i2, j1, j2 in difflib.SequenceMatcher(None, a, b).get_opcodes():
                if tag != "equal":
                    blocks.append(((ts, rev_id), page_id, i1, a[i1:i2], j1, b[j1:j2]))
    out = []
    for time, page_id, _, _, new_start, added in blocks:
        at = 0
        while at < len(added):
            best = None
            for removed_at, from_page, old_start, removed, _, _ in blocks:
                for start in range(len(removed)) if removed_at <= time else ():
                    n = 0
                    while at + n < len(added) and start + n < len(removed) and added[at + n] == removed[start + n]:
                        n += 1
                    if n:
                        best = max(best or (0,), (n, removed_at, -(old_start + start), from_page))
            if best and sum(map(len, added[at : at + best[0]])) >= min_len:
                n, removed_at, above, from_page = best
                out.append((page_id, time[1], new_start + at, n, from_page, removed_at[1], -above))
                at += n
            else:
                at += 1
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    revisions = pd.read_parquet(f"{data_root}/{folder}/revisions.parquet")
    got = jobs.trace_moved_passages(spark, f"{data_root}/{folder}")
    assert sorted(map(tuple, got.collect())) == searched(revisions, 100)


def test_many_short_moves_and_ties(spark, monkeypatch):
    """Made-up pages that lose, restore and exchange lines, some of them blank."""
    r = random.Random(8)
    start, made = datetime(2020, 1, 1), []
    pages = {page: r.choices(["aa", "b", "", "cc", "d", "éé"], k=12) for page in range(3)}
    for i in range(120):
        page = r.randrange(3)
        text, at = pages[page], r.randrange(12)
        other = pages[r.randrange(3)]
        pages[page] = text[:at] + r.choice([[], other[at : at + 6], ["x"], other]) + text[at + r.randrange(8) :]
        pages[page] = pages[page][:30]
        made.append((i, page, "t", start + timedelta(seconds=i // 3), "", "\n".join(pages[page]) if i % 19 else None, start))
    schema = "rev_id long, page_id long, title string, rev_ts timestamp_ntz, comment string, text string, ingest_ts timestamp_ntz"
    revisions = spark.createDataFrame(made, schema)
    monkeypatch.setattr(moves, "MORE_STARTS", 2)
    expected = searched(pd.DataFrame(made, columns=revisions.columns), 3)
    assert len(expected) > 30
    assert sorted(map(tuple, moves.moved_passages(revisions, 3).collect())) == expected
    assert moves.moved_passages(revisions.limit(0)).count() == 0
