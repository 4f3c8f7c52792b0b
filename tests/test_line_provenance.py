"""Line origins equal those of a replay of every page, one revision after another."""

from __future__ import annotations

import difflib
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from editcorpus import jobs


def replayed(revisions: pd.DataFrame) -> list[tuple]:
    out = []
    revisions = revisions.drop_duplicates("rev_id").dropna(subset=["text"]).sort_values(["page_id", "rev_ts", "rev_id"])
    for page_id, own in revisions.groupby("page_id"):
        seen: dict[str, list[int]] = {}
        before, origins = "", []
        for rev_id, text in zip(own["rev_id"], own["text"]):
            old, new = before.splitlines(), text.splitlines()
            found = [rev_id] * len(new)
            for tag, i1, i2, j1, _ in difflib.SequenceMatcher(None, old, new).get_opcodes():
                if tag == "equal":
                    found[j1 : j1 + i2 - i1] = origins[i1:i2]
            before, origins = text, seen.setdefault(text, found)
        out += [(page_id, rev_id, n, line, origin) for n, (line, origin) in enumerate(zip(before.splitlines(), origins), 1)]
    return sorted(out)


def rows(df) -> list[tuple]:
    return sorted((r.page_id, r.rev_id, r.line_no, r.line, r.origin_rev_id) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    revisions = pd.read_parquet(f"{data_root}/{folder}/revisions.parquet")
    got = jobs.line_provenance(spark, f"{data_root}/{folder}")
    assert rows(got) == replayed(revisions)
    told = revisions.drop_duplicates("rev_id").set_index("rev_id")
    for r in got.collect():
        assert r.line in told.loc[r.origin_rev_id, "text"].splitlines() and r.origin_ts == told.loc[r.origin_rev_id, "rev_ts"]
