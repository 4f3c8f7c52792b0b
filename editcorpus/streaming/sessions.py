"""Editing sessions of a revision feed: bursts of revisions of one page.

Repeated deliveries are dropped by key before sessions are built, so the state
of a page is its list of sessions alone: at most one for every ``gap`` of the
time in which late revisions still count, however busy the page is.  Results
go to a keyed table, where a revision that joins two sessions removes one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from editcorpus.sources import tables as ST

#: Start and end in microseconds since 1970, first and last revision, and number of revisions.
SESSION = ("start", "end", "first_rev_id", "last_rev_id", "n_revisions")
Session = tuple[int, int, int, int, int]


def joined(sessions: list[Session], gap: int) -> list[Session]:
    """Sessions in order of time, those less than ``gap`` apart as one."""
    out: list[Session] = []
    for new in sorted(sessions):
        if out and new[0] - out[-1][1] < gap:
            start, end, first, last, n = out[-1]
            (start, first), (end, last) = min((start, first), (new[0], new[2])), max((end, last), (new[1], new[3]))
            out[-1] = (start, end, first, last, n + new[4])
        else:
            out.append(new)
    return out


def edit_sessions_stream(feed: DataFrame, gap_minutes: int = 60, max_delay_days: int = 200) -> DataFrame:
    """Changes of sessions as a stream: new values by ``first_rev_id``, and ``gone`` for sessions that are no more.

    Revisions that arrive within ``max_delay_days`` of their edit count.  A
    session that none of those can change any more leaves the state.
    """
    gap = gap_minutes * 60_000_000
    # Times have no zone; read as UTC they are the same in every session.
    when = F.concat(F.col("rev_ts").cast("string"), F.lit("Z")).cast("timestamp")
    revisions = feed.select("page_id", "rev_id", when.alias("at")).withWatermark("at", f"{max_delay_days} days")
    revisions = revisions.dropDuplicates(["rev_id", "at"]).withColumn("micros", F.unix_micros("at"))

    def update(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = list(zip(*state.get)) if state.exists else []
        now = before
        for batch in batches:
            points = zip(batch["micros"].tolist(), batch["rev_id"].tolist())
            now = joined([*now, *((at, at, rev_id, rev_id, 1) for at, rev_id in points)], gap)
        kept = [s for s in now if s[1] + gap > 1000 * state.getCurrentWatermarkMs()]
        if kept:
            state.update(tuple(map(list, zip(*kept))))
            state.setTimeoutTimestamp(max((kept[0][1] + gap) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        changed = sorted(set(now).difference(before))
        gone = sorted({s[2] for s in before}.difference(s[2] for s in now))
        rows = [(key[0], *s, False) for s in changed] + [(key[0], 0, 0, first, 0, 0, True) for first in gone]
        yield pd.DataFrame(rows, columns=["page_id", *SESSION, "gone"]).astype({"gone": bool})

    fields = ", ".join(f"{c} long" for c in SESSION)
    lists = ", ".join(f"{c} array<long>" for c in SESSION)
    return revisions.groupBy("page_id").applyInPandasWithState(
        update, f"page_id long, {fields}, gone boolean", lists, "append", GroupStateTimeout.EventTimeTimeout
    )


def maintain_edit_sessions(feed: DataFrame, table: str, checkpoint: str, gap_minutes: int = 60, max_delay_days: int = 200) -> None:
    """Keep the table of sessions current; a stopped run goes on from its checkpoint."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ST.merge_by_key(batch.where("NOT gone").drop("gone"), table, "first_rev_id", batch.where("gone"), batch_id)
        batch.unpersist()

    query = (
        edit_sessions_stream(feed, gap_minutes, max_delay_days)
        .writeStream.outputMode("append")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_edit_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All sessions so far, those still open included."""

    def time(c: str):
        seconds = (F.col(c) / 1_000_000).cast("decimal(18,6)")
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)

    return ST.read_table(spark, table, "first_rev_id").select(
        "page_id", "first_rev_id", "last_rev_id", time("start").alias("session_start"), time("end").alias("session_end"), "n_revisions"
    )
