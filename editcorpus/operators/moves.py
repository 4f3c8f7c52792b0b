"""Passages that an edit adds after the same or an earlier edit, on any page, took them out.

Removed and added passages never meet as pairs.  Both sides describe their
passages by hashes, and each added one takes the latest removal with its hash
up to its own time, so a passage that is common on many pages costs as many
rows as it has occurrences.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editcorpus.functions.diff import change_blocks_of
from editcorpus.operators.history import ordered_history
from editcorpus.operators.hunks import diff_pairs
from editcorpus.session import ensure_checkpoint_dir

#: Starts tried in each block in the first pass, and how many times more in each pass after it.
FIRST_STARTS, MORE_STARTS = 1, 8
#: Rows a task hands back to Spark at once.
ROWS_AT_ONCE = 50_000

_PRIME = (1 << 127) - 1
_BASE = 0x5DEECE66D1F3A9B7C4E8D2A6B90F1357
_BLOCK = ["rev_id", "block"]


class Passages:
    """The hash of any run of consecutive lines, in constant time."""

    def __init__(self, lines: Iterable[str]) -> None:
        self.sums, self.powers, self.chars = [0], [1], [0]
        for line in lines:
            value = int.from_bytes(blake2b(line.encode(), digest_size=15).digest(), "big") + 1
            self.sums.append((self.sums[-1] * _BASE + value) % _PRIME)
            self.powers.append(self.powers[-1] * _BASE % _PRIME)
            self.chars.append(self.chars[-1] + len(line))

    def __len__(self) -> int:
        return len(self.sums) - 1

    def hash(self, start: int, end: int) -> bytes:
        return ((self.sums[end] - self.sums[start] * self.powers[end - start]) % _PRIME).to_bytes(16, "big")

    def shortest(self, start: int, min_len: int) -> int:
        """Where the shortest passage of ``min_len`` characters ends; past the last line if there is none."""
        return bisect_left(self.chars, self.chars[start] + min_len)


def changed_blocks(revisions: DataFrame) -> DataFrame:
    """``page_id, rev_id, rev_ts, block`` and the removed and added lines of every change block.

    ``rev_id`` and ``rev_ts`` are those of the pair's newer revision; ``old_start``
    and ``new_start`` are the 0-based places of the block in the two texts.
    """
    pairs = ordered_history(revisions).where(F.col("prev_rev_id").isNotNull())
    diffed = diff_pairs(pairs.select("page_id", "rev_id", "rev_ts", F.col("prev_text").alias("old_text"), F.col("text").alias("new_text")))
    blocks = diffed.select("*", F.posexplode(F.flatten(F.transform("hunks", change_blocks_of))).alias("block", "op"))
    return blocks.select(
        "page_id", *_BLOCK, "rev_ts", F.col("op.i1").alias("old_start"), F.col("op.j1").alias("new_start"),
        F.slice("old_lines", F.col("op.i1") + 1, F.col("op.i2") - F.col("op.i1")).alias("removed"),
        F.slice("new_lines", F.col("op.j1") + 1, F.col("op.j2") - F.col("op.j1")).alias("added"),
    )


def _rows_of(rows: Callable[..., Iterator[tuple]], names: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function that joins what ``rows`` yields for each input row into bounded frames."""

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for frame in frames:
            for row in frame.itertuples(index=False):
                for found in rows(*row):
                    out.append(found)
                    if len(out) == ROWS_AT_ONCE:
                        yield pd.DataFrame(out, columns=names)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    return apply


def _shortest_passages(blocks: DataFrame, side: str, min_len: int) -> DataFrame:
    """``rev_id, block, line, shortest``: the hash of the shortest long enough passage from each line of a side."""

    def rows(rev_id, block, lines):
        passages = Passages(lines)
        for line in range(len(passages)):
            end = passages.shortest(line, min_len)
            if end > len(passages):
                return
            yield rev_id, block, line, passages.hash(line, end)

    long_enough = F.aggregate(side, F.lit(0), lambda n, line: n + F.length(line)) >= min_len
    schema = "rev_id long, block int, line int, shortest binary"
    return blocks.where(long_enough).select(*_BLOCK, side).mapInPandas(_rows_of(rows, [*_BLOCK, "line", "shortest"]), schema)


def _wanted(open_blocks: DataFrame, starts: int, min_len: int) -> DataFrame:
    """Every passage that may have a source, from the next ``starts`` lines of each block that begin one.

    A passage can't have a source if a shorter one inside it has none, so it
    ends before the first such passage does.
    """

    def rows(rev_id, block, lines, known, at):
        passages, known = Passages(lines), sorted(known)
        begins, limit, ends = set(known), len(passages), {}
        for line in range(len(passages) - 1, at - 1, -1):
            end = passages.shortest(line, min_len)
            if end <= len(passages) and line not in begins:
                limit = end - 1
            ends[line] = limit
        first = bisect_left(known, at)
        for line in known[first : first + starts]:
            shortest = passages.shortest(line, min_len)
            for end in range(shortest, ends[line] + 1):
                yield rev_id, block, line, end - line, passages.hash(line, shortest), passages.hash(line, end)

    schema = "rev_id long, block int, line int, n_lines int, shortest binary, passage binary"
    names = [*_BLOCK, "line", "n_lines", "shortest", "passage"]
    return open_blocks.select(*_BLOCK, "added", "begins", "at").mapInPandas(_rows_of(rows, names), schema)


def _removed(blocks: DataFrame, starts: DataFrame, wanted: DataFrame, min_len: int) -> DataFrame:
    """The removed passages that begin like a wanted one, up to the longest wanted."""

    def rows(rev_id, block, lines, starts):
        passages = Passages(lines)
        for start in starts:
            line, longest = start["line"], start["longest"]
            for end in range(passages.shortest(line, min_len), min(len(passages), line + longest) + 1):
                yield rev_id, block, line, passages.hash(line, end)

    longest = wanted.groupBy("shortest").agg(F.max("n_lines").alias("longest"))
    asked = starts.join(longest, "shortest").groupBy(*_BLOCK).agg(F.collect_list(F.struct("line", "longest")).alias("starts"))
    found = blocks.select(*_BLOCK, "removed").join(asked, _BLOCK)
    return found.mapInPandas(_rows_of(rows, [*_BLOCK, "line", "passage"]), "rev_id long, block int, line int, passage binary")


def latest_until(events: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """Replaces ``value`` by its largest among the rows of the same ``key`` up to each row by ``order``.

    Rows are cut into ranges of key and order, so a frequent key is spread over
    many tasks; each range takes over the largest value of the ranges before it.
    """
    ranged = events.repartitionByRange(key, *order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(key, "range").agg(F.max(value).alias("carried")).withColumn("carried", F.max("carried").over(before))
    within = ranged.withColumn(value, F.max(value).over(Window.partitionBy(key, "range").orderBy(*order)))
    joined = within.join(carried.where("carried IS NOT NULL"), [key, "range"], "left")
    return joined.withColumn(value, F.greatest(value, "carried")).drop("range", "carried")


def moved_passages(revisions: DataFrame, min_len: int = 100) -> DataFrame:
    """One row for each added passage that the same or an earlier edit removed, on any page.

    Added lines of a change block are read from the top: the longest run of them
    that one block removed in the same order is taken if it has ``min_len``
    characters or more, and reading goes on after it.  Its source is the latest
    removal, then the topmost.  Edits are ordered by ``(rev_ts, rev_id)``.

    ``to_line`` is 0-based in the adding edit's new text, ``from_line`` in the
    removing edit's old text.  Hidden texts (NULL) have no edits; an empty table
    gives no rows.
    """
    if min_len < 1:
        raise ValueError("min_len must be at least 1")
    ensure_checkpoint_dir(revisions.sparkSession)
    blocks = changed_blocks(revisions).checkpoint()
    times = blocks.select("page_id", *_BLOCK, "rev_ts", "old_start", "new_start")
    starts = _shortest_passages(blocks, "removed", min_len).checkpoint()

    # Lines of added text whose shortest long enough passage had been removed by then.
    edit = F.struct("rev_ts", "rev_id")
    first = starts.join(times, _BLOCK).groupBy("shortest").agg(F.min(edit).alias("first"))
    begins = _shortest_passages(blocks, "added", min_len).join(times, _BLOCK).join(first, "shortest").where(F.col("first") <= edit)
    begins = begins.groupBy(*_BLOCK).agg(F.collect_list("line").alias("begins"))
    open_blocks = blocks.select(*_BLOCK, "added").join(begins, _BLOCK).withColumn("at", F.lit(0)).checkpoint()

    source = F.struct("rev_ts", "rev_id", (-(F.col("old_start") + F.col("line"))).alias("above"), "page_id")
    nothing = F.lit(None)
    found, n_starts = [], FIRST_STARTS
    while not open_blocks.isEmpty():
        wanted = _wanted(open_blocks, n_starts, min_len).checkpoint()
        removed = _removed(blocks, starts, wanted, min_len).join(times, _BLOCK)
        removed = removed.select("passage", "rev_ts", "rev_id", source.alias("source"), *[nothing.cast("int").alias(c) for c in ("block", "line", "n_lines")])
        asking = wanted.join(times.select(*_BLOCK, "rev_ts"), _BLOCK)
        asking = asking.select("passage", "rev_ts", "rev_id", nothing.cast(removed.schema["source"].dataType).alias("source"), "block", "line", "n_lines")
        answers = latest_until(removed.unionByName(asking), "passage", ["rev_ts", "rev_id"], "source")
        runs = answers.where("block IS NOT NULL AND source IS NOT NULL").groupBy(*_BLOCK, "line").agg(F.max(F.struct("n_lines", "source")).alias("run"))
        taken = F.aggregate(
            F.array_sort(F.collect_list(F.struct("line", "run.n_lines", "run.source"))),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<line:int,n_lines:int,source:{removed.schema['source'].dataType.simpleString()}>>").alias("runs")),
            lambda done, run: F.when(run["line"] < done["at"], done).otherwise(
                F.struct((run["line"] + run["n_lines"]).alias("at"), F.concat(done["runs"], F.array(run)).alias("runs"))
            ),
        )
        # Runs from lines before the block's place were not asked for, so each pass starts afresh there.
        passed = runs.groupBy(*_BLOCK).agg(taken.alias("taken")).select(*_BLOCK, "taken.*").checkpoint()
        found.append(passed.select(*_BLOCK, F.explode("runs").alias("run")))
        open_blocks = open_blocks.drop("at").join(passed.select(*_BLOCK, "at"), _BLOCK).where(F.array_max("begins") >= F.col("at")).checkpoint()
        n_starts *= MORE_STARTS

    if not found:
        schema = "to_page_id long, to_rev_id long, to_line int, n_lines int, from_page_id long, from_rev_id long, from_line int"
        return revisions.sparkSession.createDataFrame([], schema)
    moved = found[0]
    for more in found[1:]:
        moved = moved.unionByName(more)
    return moved.join(times, _BLOCK).select(
        F.col("page_id").alias("to_page_id"),
        F.col("rev_id").alias("to_rev_id"),
        (F.col("new_start") + F.col("run.line")).alias("to_line"),
        "run.n_lines",
        F.col("run.source.page_id").alias("from_page_id"),
        F.col("run.source.rev_id").alias("from_rev_id"),
        (-F.col("run.source.above")).alias("from_line"),
    )
