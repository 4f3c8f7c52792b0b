"""Minimal edits from stored corpus records, and their training texts.

A corpus record's ``before`` is re-diffed against its ``after`` (unified
form, one context line by default).  Each hunk gives one example: the
equal lines ahead of its first change as context, then the deleted and
added lines up to the next equal line.  Deleted lines that are leftovers
of context-diff markup are dropped first.  ``all_blocks=True`` keeps
every change block of a hunk instead of only the first.

The diff runs once per record in an Arrow UDF; cutting, joining and
rendering are Spark expressions.  No step shuffles: every record is
handled where it is read, and order (``shuffle_examples``) is a key,
applied only at the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editcorpus.functions.diff import edit_blocks, grouped_opcodes, is_residue, unified_lines
from editcorpus.functions.hashing import stable_hash
from editcorpus.functions.text import code_points, lines

RECORD_KEY = "record_id"
EXAMPLE_KEY = ("record_id", "edit_idx")

# The five tagged sections of a training text, in order: tag and column.
SECTIONS = (
    ("TITLE", "title"),
    ("CONTEXT", "context"),
    ("BEFORE", "before"),
    ("REVISION_PROMPT", "revision_comment"),
    ("AFTER", "after"),
)


def _record_hunks(records: DataFrame, n_context: int, keep: list[str]) -> DataFrame:
    """One row per hunk of ``before`` vs ``after``, with both line arrays."""
    return records.select(
        *keep,
        lines("before").alias("old_lines"),
        lines("after").alias("new_lines"),
        F.posexplode(grouped_opcodes(F.col("before"), F.col("after"), n_context)).alias(
            "hunk_idx", "hunk"
        ),
    )


def unified_diff_lines(records: DataFrame, n_context: int = 3) -> DataFrame:
    """The unified diff of each record as rows ``(hunk_idx, line_idx, op, line)``."""
    h = _record_hunks(records, n_context, [RECORD_KEY])
    x = h.select(
        RECORD_KEY,
        "hunk_idx",
        F.posexplode(unified_lines(F.col("hunk"), F.col("old_lines"), F.col("new_lines"))).alias(
            "line_idx", "l"
        ),
    )
    return x.select(
        RECORD_KEY,
        F.col("hunk_idx").cast("int").alias("hunk_idx"),
        F.col("line_idx").cast("int").alias("line_idx"),
        F.col("l.op").alias("op"),
        F.col("l.line").alias("line"),
    )


def diff_residue_lines(records: DataFrame, n_context: int = 1) -> DataFrame:
    """Deleted lines that are leftover diff markup, which examples discard."""
    return (
        unified_diff_lines(records, n_context)
        .where((F.col("op") == "-") & is_residue(F.col("line")))
        .select(RECORD_KEY, "hunk_idx", "line_idx", "line")
    )


def edit_examples(records: DataFrame, all_blocks: bool = False, n_context: int = 1) -> DataFrame:
    """Minimal edits: one row per hunk, or per change block with ``all_blocks``."""
    h = _record_hunks(records, n_context, [RECORD_KEY, "title", "revision_comment"])
    blocks = edit_blocks(F.col("hunk"), F.col("old_lines"), F.col("new_lines"))
    cols = [RECORD_KEY, F.col("hunk_idx").cast("int").alias("edit_idx")]
    if all_blocks:
        x = h.select(
            RECORD_KEY, "hunk_idx", "title", "revision_comment",
            F.posexplode(blocks).alias("block_idx", "b"),
        )
        cols.append(F.col("block_idx").cast("int").alias("block_idx"))
    else:
        x = h.select(
            RECORD_KEY, "hunk_idx", "title", "revision_comment",
            F.element_at(blocks, 1).alias("b"),
        )
    return x.select(
        *cols,
        "title",
        F.col("b.context").alias("context"),
        F.col("b.before").alias("before"),
        F.col("b.after").alias("after"),
        "revision_comment",
    )


def edits_per_record(records: DataFrame, n_context: int = 1) -> DataFrame:
    """How many records yield 0, 1, 2, ... edits (one per hunk)."""
    counted = records.select(
        F.size(grouped_opcodes(F.col("before"), F.col("after"), n_context)).cast("int").alias("n_edits")
    )
    return counted.groupBy("n_edits").agg(F.count(F.lit(1)).alias("records"))


def growth() -> Column:
    """Net growth of an edit in code points."""
    return code_points("after") - code_points("before")


def filter_large_diffs(examples: DataFrame, max_diff_len: int = 5000, absolute: bool = False) -> DataFrame:
    """Drop edits whose text grows by more than ``max_diff_len`` (or changes, if absolute)."""
    g = growth()
    cond = (F.abs(g) if absolute else g) <= max_diff_len
    return examples.where(cond).withColumn("growth", g)


def shuffle_key(seed: int = 43) -> Column:
    return stable_hash(seed, *EXAMPLE_KEY)


def shuffle_examples(examples: DataFrame, seed: int = 43) -> DataFrame:
    """Adds ``shuffle_key``; ordering by it is left to the sink."""
    return examples.withColumn("shuffle_key", shuffle_key(seed))


def _section(tag: str, col: str) -> list[Column]:
    return [F.lit(f"<{tag}>\n"), F.coalesce(F.col(col), F.lit("")), F.lit(f"\n</{tag}>")]


def example_text() -> Column:
    """The five tagged sections joined by blank lines; NULL renders as ''."""
    parts: list[Column] = []
    for i, (tag, col) in enumerate(SECTIONS):
        if i:
            parts.append(F.lit("\n\n"))
        parts += _section(tag, col)
    return F.concat(*parts)


def prompt_text() -> Column:
    """The training text up to and including the open ``<AFTER>`` tag."""
    parts: list[Column] = []
    for tag, col in SECTIONS[:-1]:
        parts += _section(tag, col) + [F.lit("\n\n")]
    parts.append(F.lit(f"<{SECTIONS[-1][0]}>"))
    return F.concat(*parts)


def format_examples(examples: DataFrame, remove_other_columns: bool = True) -> DataFrame:
    """Adds the training text ``example``; keeps only the key unless asked."""
    out = examples.withColumn("example", example_text())
    if remove_other_columns:
        keep = [c for c in examples.columns if c in (*EXAMPLE_KEY, "block_idx", "shuffle_key")]
        out = out.select(*keep, "example")
    return out


def format_prompts(examples: DataFrame) -> DataFrame:
    """Prompt text ending at ``<AFTER>`` and the held-back ``actual`` after text."""
    keep = [c for c in examples.columns if c in (*EXAMPLE_KEY, "block_idx")]
    return examples.select(*keep, prompt_text().alias("prompt"), F.col("after").alias("actual"))


def build_training_set(records: DataFrame, seed: int = 43, max_diff_len: int = 5000) -> DataFrame:
    """Corpus records to keyed training texts: edits, spam filter, shuffle key, text."""
    ex = filter_large_diffs(edit_examples(records), max_diff_len)
    return format_examples(shuffle_examples(ex, seed)).select(
        "record_id", "edit_idx", "shuffle_key", "example"
    )
