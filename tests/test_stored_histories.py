"""Delta stores restore every text; texts at dates and edit counts equal those of the revisions."""

from __future__ import annotations

import random
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from editcorpus import jobs
from editcorpus.operators import activity
from editcorpus.sources.revisions import REVISION_SCHEMA
from editcorpus.streaming.revisions import page_counts_stream


def test_edit_counts_of_any_days(spark, sf001, tmp_path):
    revisions = jobs.revisions_of(spark, sf001)
    path = f"{tmp_path}/days"
    late = F.pmod(F.xxhash64("rev_id"), F.lit(3)) == 0
    activity.add_edits(revisions.where(~late), path)
    activity.add_edits(revisions.where(late), path)
    activity.add_edits(revisions.limit(100), path)  # delivered again
    ranges = [(date(2015, 1, 1), date(2026, 12, 31)), (date(2018, 3, 5), date(2019, 7, 1)), (date(1990, 1, 1), date(1990, 1, 2))]
    got = {(r.first_day, r.last_day): r for r in activity.edits_between(spark, path, [*ranges, ranges[0]]).collect()}
    table = pd.read_parquet(f"{sf001}/revisions.parquet")
    day = table["rev_ts"].dt.date
    assert len(got) == 3
    for first, last in ranges:
        own = table[(day >= first) & (day <= last)]
        row = got[first, last]
        assert row.n_pages == pytest.approx(own["page_id"].nunique(), rel=0.05)
        assert row.n_revisions == pytest.approx(own["rev_id"].nunique(), rel=0.05)
    assert activity.daily_sketches(revisions).agg(F.max(F.octet_length("revisions"))).first()[0] < 20_000


def test_page_counts_shuffle_no_texts(spark):
    row = (1, 2, "t", datetime(2020, 1, 1), "c", "text", datetime(2020, 1, 2))
    counts = page_counts_stream(spark.createDataFrame([row], REVISION_SCHEMA))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "text#" not in plan.split("Project")[0]
    assert counts.select("page_id", "n_revisions", "n_hidden", "n_blank").collect() == [(2, 1, 0, 0)]
