"""Line diffs of adjacent revision pairs: hunks, sides and change blocks.

Every operator here starts from a pairs table (``revision_pairs``
columns).  ``diff_pairs`` runs the single Python step -- line matching --
once per changed pair; all rendering and counting afterwards is Spark
array expressions, so it stays in the JVM and runs in the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editcorpus.functions.diff import (
    change_blocks_of,
    context_diff_text,
    grouped_opcodes,
    hunk_bounds,
    stored_sides,
    verbatim_sides,
)
from editcorpus.functions.text import code_points, lines

PAIR_KEY = ("page_id", "old_rev_id", "new_rev_id")


def _lines_differ() -> F.Column:
    # Equal texts are the cheap common case; only differing texts are split.
    return (F.col("old_text") != F.col("new_text")) & (
        lines("old_text") != lines("new_text")
    )


def changed_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose texts are both present and differ in their line lists."""
    return pairs.where(
        F.col("old_text").isNotNull() & F.col("new_text").isNotNull() & _lines_differ()
    )


def dropped_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs a corpus build leaves out, with the reason."""
    old_null = F.col("old_text").isNull()
    new_null = F.col("new_text").isNull()
    reason = (
        F.when(old_null & new_null, F.lit("missing_both"))
        .when(old_null, F.lit("missing_old"))
        .when(new_null, F.lit("missing_new"))
        .when(~_lines_differ(), F.lit("unchanged"))
    )
    return pairs.select(*PAIR_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def diff_pairs(pairs: DataFrame, n_context: int = 2) -> DataFrame:
    """Changed pairs with their line arrays and grouped opcodes (``hunks``).

    The diff runs once per pair that has both texts; pairs whose line
    lists are equal come back with no hunks and are dropped, so no
    separate line comparison is needed.
    """
    present = pairs.where(F.col("old_text").isNotNull() & F.col("new_text").isNotNull())
    diffed = present.select(
        *pairs.columns,
        grouped_opcodes(F.col("old_text"), F.col("new_text"), n_context).alias("hunks"),
    )
    return diffed.where(F.size("hunks") > 0).select(
        "*",
        lines("old_text").alias("old_lines"),
        lines("new_text").alias("new_lines"),
        F.size("hunks").alias("n_hunks"),
    )


def _explode_hunks(diffed: DataFrame, keep: list[str]) -> DataFrame:
    return diffed.select(
        *keep,
        "old_lines",
        "new_lines",
        "n_hunks",
        F.posexplode("hunks").alias("hunk_idx", "hunk"),
    )


def diff_hunks(pairs: DataFrame, n_context: int = 2) -> DataFrame:
    """One row per hunk with its line ranges and context-format text."""
    h = _explode_hunks(diff_pairs(pairs, n_context), list(PAIR_KEY))
    b = hunk_bounds(F.col("hunk"))
    return h.select(
        *PAIR_KEY,
        F.col("hunk_idx").cast("int").alias("hunk_idx"),
        b["old_start"].alias("old_start"),
        b["old_end"].alias("old_end"),
        b["new_start"].alias("new_start"),
        b["new_end"].alias("new_end"),
        context_diff_text(
            F.col("hunk"), F.col("old_lines"), F.col("new_lines"),
            F.col("hunk_idx") == F.col("n_hunks") - 1,
        ).alias("diff_text"),
    )


def hunk_sides(pairs: DataFrame, n_context: int = 2, verbatim: bool = False) -> DataFrame:
    """Each hunk's before and after passages.

    By default they are built as the stored corpus builds them (prefixes
    on context lines but the first, blank context dropped); with
    ``verbatim=True`` they are the exact old and new lines of the hunk.
    """
    h = _explode_hunks(diff_pairs(pairs, n_context), list(PAIR_KEY))
    sides = verbatim_sides if verbatim else stored_sides
    before, after = sides(F.col("hunk"), F.col("old_lines"), F.col("new_lines"))
    return h.select(
        *PAIR_KEY,
        F.col("hunk_idx").cast("int").alias("hunk_idx"),
        before.alias("before"),
        after.alias("after"),
    )


def corpus_hunks(pairs: DataFrame, n_context: int = 2, all_hunks: bool = False) -> DataFrame:
    """Hunks as corpus rows: sides, diff text, title and comment.

    Without ``all_hunks`` only each pair's last hunk is kept, as a
    per-pair file name keeps only the last write.  That hunk is the last
    element of the pair's hunk array, so no aggregation or shuffle is
    needed to pick it.
    """
    diffed = diff_pairs(pairs, n_context)
    keep = [*PAIR_KEY, "title", "revision_comment"]
    if all_hunks:
        h = _explode_hunks(diffed, keep)
    else:
        h = diffed.select(
            *keep, "old_lines", "new_lines", "n_hunks",
            (F.col("n_hunks") - 1).alias("hunk_idx"),
            F.element_at("hunks", -1).alias("hunk"),
        )
    before, after = stored_sides(F.col("hunk"), F.col("old_lines"), F.col("new_lines"))
    return h.select(
        *keep,
        F.col("hunk_idx").cast("int").alias("hunk_idx"),
        F.col("n_hunks").cast("int").alias("n_hunks"),
        before.alias("before"),
        after.alias("after"),
        context_diff_text(
            F.col("hunk"), F.col("old_lines"), F.col("new_lines"),
            F.col("hunk_idx") == F.col("n_hunks") - 1,
        ).alias("diff_text"),
    )


def last_hunk_per_pair(pairs: DataFrame, n_context: int = 2) -> DataFrame:
    """One row per changed pair: its last hunk and the pair's hunk count."""
    return corpus_hunks(pairs, n_context).select(
        *PAIR_KEY, "hunk_idx", "n_hunks", "before", "after", "diff_text"
    )


def change_blocks(pairs: DataFrame, n_context: int = 2) -> DataFrame:
    """Every maximal run of changed lines with its hunk and line ranges."""
    diffed = diff_pairs(pairs, n_context)
    blocks = F.flatten(
        F.transform(
            F.col("hunks"),
            lambda h, i: F.transform(
                change_blocks_of(h), lambda o: F.struct(i.alias("hunk_idx"), o.alias("op"))
            ),
        )
    )
    x = diffed.select(*PAIR_KEY, F.posexplode(blocks).alias("block_idx", "b"))
    return x.select(
        *PAIR_KEY,
        F.col("block_idx").cast("int").alias("block_idx"),
        F.col("b.hunk_idx").cast("int").alias("hunk_idx"),
        F.col("b.op.tag").alias("kind"),
        F.col("b.op.i1").alias("old_start"),
        F.col("b.op.i2").alias("old_end"),
        F.col("b.op.j1").alias("new_start"),
        F.col("b.op.j2").alias("new_end"),
    )


def _block_count() -> F.Column:
    return F.aggregate(
        F.col("hunks"), F.lit(0), lambda acc, h: acc + F.size(change_blocks_of(h))
    )


def hunks_per_pair(pairs: DataFrame, n_context: int = 2) -> DataFrame:
    """How many changed pairs have 1, 2, ... hunks."""
    return (
        diff_pairs(pairs, n_context)
        .groupBy(F.col("n_hunks").cast("int").alias("n_hunks"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def pair_outcomes(pairs: DataFrame, n_context: int = 2) -> DataFrame:
    """Per pair: missing, unchanged or changed, with hunk and block counts.

    Pairs with a missing text skip the Python step; the diff of the others
    decides between changed (some hunk) and unchanged (none).
    """
    present = F.col("old_text").isNotNull() & F.col("new_text").isNotNull()
    diffed = pairs.where(present).select(
        *PAIR_KEY, grouped_opcodes(F.col("old_text"), F.col("new_text"), n_context).alias("hunks")
    )
    counted = diffed.select(
        *PAIR_KEY,
        F.when(F.size("hunks") > 0, F.lit("changed")).otherwise(F.lit("unchanged")).alias("outcome"),
        F.size("hunks").alias("n_hunks"),
        _block_count().alias("n_blocks"),
    )
    missing = pairs.where(~present).select(
        *PAIR_KEY, F.lit("missing").alias("outcome"), F.lit(0).alias("n_hunks"), F.lit(0).alias("n_blocks")
    )
    return counted.unionByName(missing)
