"""Line matching and diff rendering.

Matching is Python's ``difflib.SequenceMatcher`` (longest contiguous match,
then recursion on both sides, with the popular-line rule for sequences of
200 or more lines).  It is the only step that runs in Python: one
Arrow-batched UDF turns two line arrays into grouped opcodes.  Everything
else here -- context and unified rendering, hunk sides, change blocks --
is built from Spark's array functions and stays in the JVM.

Opcodes use difflib's convention: ``tag`` is 'equal', 'replace', 'delete'
or 'insert'; ``i1:i2`` and ``j1:j2`` are 0-based half-open line ranges of
the old and the new side.  A hunk is the list of opcodes of one group.
"""

from __future__ import annotations

import difflib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editcorpus.functions.batches import map_rows
from editcorpus.functions.text import is_blank, py_strip

OPCODE_TYPE = T.StructType(
    [
        T.StructField("tag", T.StringType(), False),
        T.StructField("i1", T.IntegerType(), False),
        T.StructField("i2", T.IntegerType(), False),
        T.StructField("j1", T.IntegerType(), False),
        T.StructField("j2", T.IntegerType(), False),
    ]
)
HUNKS_TYPE = T.ArrayType(T.ArrayType(OPCODE_TYPE, False), False)

_ARROW_OPCODE = pa.struct(
    [
        pa.field("tag", pa.string(), nullable=False),
        pa.field("i1", pa.int32(), nullable=False),
        pa.field("i2", pa.int32(), nullable=False),
        pa.field("j1", pa.int32(), nullable=False),
        pa.field("j2", pa.int32(), nullable=False),
    ]
)
_ARROW_HUNKS = pa.list_(pa.list_(_ARROW_OPCODE))

_OPCODE_KEYS = ("tag", "i1", "i2", "j1", "j2")


def grouped_opcodes_py(old: str, new: str, n_context: int) -> list:
    """Per-row helper: difflib's grouped opcodes of two texts' lines.

    Lines are ``str.splitlines``; equal line lists give no hunks.
    """
    matcher = difflib.SequenceMatcher(None, old.splitlines(), new.splitlines())
    return [
        [dict(zip(_OPCODE_KEYS, op)) for op in group]
        for group in matcher.get_grouped_opcodes(n_context)
    ]


@F.arrow_udf(HUNKS_TYPE)
def _grouped_opcodes_udf(
    old: pa.Array, new: pa.Array, n_context: pa.Array
) -> pa.Array:
    def diff(*columns: list) -> list:
        return [None if a is None or b is None else grouped_opcodes_py(a, b, n) for a, b, n in zip(*columns)]

    return map_rows(diff, _ARROW_HUNKS, old, new, n_context)


_GROUPED_OPCODES = _grouped_opcodes_udf.asNondeterministic()


def grouped_opcodes(old_text: Column, new_text: Column, n_context: int) -> Column:
    """``array<array<opcode>>``: the hunks of the line diff of two texts.

    Line ranges index the texts' ``lines()``; a NULL text gives NULL.

    Equal line lists give an empty array.  The UDF is marked
    non-deterministic so that the optimizer never copies it into a filter
    or a second projection: each pair is diffed exactly once.
    """
    return _GROUPED_OPCODES(old_text, new_text, F.lit(int(n_context)))


# ---------------------------------------------------------------- hunk shape


def hunk_bounds(hunk: Column) -> dict[str, Column]:
    first = F.element_at(hunk, 1)
    last = F.element_at(hunk, -1)
    return {
        "old_start": first["i1"],
        "old_end": last["i2"],
        "new_start": first["j1"],
        "new_end": last["j2"],
    }


def _side_slice(side_lines: Column, start: Column, end: Column) -> Column:
    return F.slice(side_lines, start + 1, end - start)


def _prefix(tag: Column) -> Column:
    return (
        F.when(tag == "equal", F.lit("  "))
        .when(tag == "replace", F.lit("! "))
        .when(tag == "delete", F.lit("- "))
        .otherwise(F.lit("+ "))
    )


def context_section(hunk: Column, side_lines: Column, side: str) -> Column:
    """Prefixed lines of one side of a context-format hunk ('old' or 'new')."""
    lo, hi = ("i1", "i2") if side == "old" else ("j1", "j2")
    return F.flatten(
        F.transform(
            hunk,
            lambda o: F.transform(
                _side_slice(side_lines, o[lo], o[hi]),
                lambda line: F.concat(_prefix(o["tag"]), line),
            ),
        )
    )


def section_shown(hunk: Column, side: str) -> Column:
    """Whether context format prints this side (it has its own changes)."""
    tags = ["replace", "delete"] if side == "old" else ["replace", "insert"]
    return F.exists(hunk, lambda o: o["tag"].isin(*tags))


def context_range(start: Column, end: Column) -> Column:
    """'first,last' (1-based), one number for at most one line, 0 for none."""
    length = end - start
    beginning = F.when(length == 0, start).otherwise(start + 1)
    return F.when(length <= 1, beginning.cast("string")).otherwise(
        F.concat_ws(",", beginning.cast("string"), (beginning + length - 1).cast("string"))
    )


def context_diff_text(
    hunk: Column, old_lines: Column, new_lines: Column, is_last: Column
) -> Column:
    """One hunk as context-diff text, without the file header and old range.

    A newline, the old section when it has changes, the ``--- a,b ----``
    line, the new section when it has changes, and one more newline when
    the hunk is not the pair's last.
    """
    b = hunk_bounds(hunk)
    old_sec = F.array_join(context_section(hunk, old_lines, "old"), "\n")
    new_sec = F.array_join(context_section(hunk, new_lines, "new"), "\n")
    return F.concat(
        F.lit("\n"),
        F.when(section_shown(hunk, "old"), F.concat(old_sec, F.lit("\n"))).otherwise(F.lit("")),
        F.lit("--- "),
        context_range(b["new_start"], b["new_end"]),
        F.lit(" ----"),
        F.when(section_shown(hunk, "new"), F.concat(F.lit("\n"), new_sec)).otherwise(F.lit("")),
        F.when(is_last, F.lit("")).otherwise(F.lit("\n")),
    )


def _unmark(line: Column) -> Column:
    marked = line.startswith("+") | line.startswith("-") | line.startswith("!")
    return F.when(marked, F.substring(line, 3, 1 << 30)).otherwise(line)


def stored_sides(hunk: Column, old_lines: Column, new_lines: Column) -> tuple[Column, Column]:
    """The (before, after) passages as the stored corpus format builds them.

    Each shown section is stripped as a whole, blank lines are dropped, an
    empty side is filled from the other side's unmarked lines, markers are
    cut and the joined text is stripped again.
    """
    old_sec = F.when(
        section_shown(hunk, "old"),
        F.array_join(context_section(hunk, old_lines, "old"), "\n"),
    ).otherwise(F.lit(""))
    new_sec = F.when(
        section_shown(hunk, "new"),
        F.array_join(context_section(hunk, new_lines, "new"), "\n"),
    ).otherwise(F.lit(""))
    old_s = py_strip(old_sec)
    new_s = py_strip(new_sec)
    old_kept = F.filter(F.split(old_s, "\n", -1), lambda x: ~is_blank(x))
    new_kept = F.filter(F.split(new_s, "\n", -1), lambda x: ~is_blank(x))
    before_lines = F.when(
        old_s == "", F.filter(new_kept, lambda x: ~x.startswith("+"))
    ).otherwise(old_kept)
    after_lines = (
        F.when(old_s == "", new_kept)
        .when(new_s == "", F.filter(old_kept, lambda x: ~x.startswith("-")))
        .otherwise(new_kept)
    )
    before = py_strip(F.array_join(F.transform(before_lines, _unmark), "\n"))
    after = py_strip(F.array_join(F.transform(after_lines, _unmark), "\n"))
    return before, after


def verbatim_sides(hunk: Column, old_lines: Column, new_lines: Column) -> tuple[Column, Column]:
    """The hunk's old and new lines exactly as in the two texts."""
    b = hunk_bounds(hunk)
    before = F.array_join(_side_slice(old_lines, b["old_start"], b["old_end"]), "\n")
    after = F.array_join(_side_slice(new_lines, b["new_start"], b["new_end"]), "\n")
    return before, after


def unified_lines(hunk: Column, old_lines: Column, new_lines: Column) -> Column:
    """``array<struct<op, line>>`` of a hunk in unified order.

    ' ' equal, '-' deleted, '+' added; within a replacement all deleted
    lines precede the added ones.
    """

    def tagged(lines_: Column, op: str) -> Column:
        return F.transform(lines_, lambda x: F.struct(F.lit(op).alias("op"), x.alias("line")))

    return F.flatten(
        F.transform(
            hunk,
            lambda o: F.when(
                o["tag"] == "equal", tagged(_side_slice(old_lines, o["i1"], o["i2"]), " ")
            ).otherwise(
                F.concat(
                    tagged(_side_slice(old_lines, o["i1"], o["i2"]), "-"),
                    tagged(_side_slice(new_lines, o["j1"], o["j2"]), "+"),
                )
            ),
        )
    )


def change_blocks_of(hunk: Column) -> Column:
    """The non-equal opcodes of a hunk (each a maximal run of changed lines)."""
    return F.filter(hunk, lambda o: o["tag"] != "equal")


# ------------------------------------------------------------- residue lines

# Deleted lines that are leftovers of context-diff markup: exactly fifteen
# asterisks, or an old-range line such as '*** 12 ****' or '*** 3,7 ****'.
RESIDUE_STARS = "*" * 15
RESIDUE_RANGE = "^\\*\\*\\* [0-9]+(,[0-9]+)? \\*\\*\\*\\*"


def is_residue(line: Column) -> Column:
    return (line == F.lit(RESIDUE_STARS)) | line.rlike(RESIDUE_RANGE)


def edit_blocks(hunk: Column, old_lines: Column, new_lines: Column) -> Column:
    """Minimal edits of a unified hunk after dropping residue deletions.

    Returns ``array<struct<context, before, after>>``, one element per
    change block that still has lines; the context of a block is the equal
    lines since the previous block (or the hunk start), each with its
    one-space diff prefix.  A hunk whose only changes were residue gives a
    single element with empty sides and all of its equal lines as context.
    """
    empty = F.array().cast("array<string>")
    ops = F.transform(
        hunk,
        lambda o: F.struct(
            F.when(o["tag"] == "equal", _side_slice(old_lines, o["i1"], o["i2"]))
            .otherwise(empty)
            .alias("eq"),
            F.when(
                o["tag"] != "equal",
                F.filter(_side_slice(old_lines, o["i1"], o["i2"]), lambda x: ~is_residue(x)),
            )
            .otherwise(empty)
            .alias("del"),
            F.when(o["tag"] != "equal", _side_slice(new_lines, o["j1"], o["j2"]))
            .otherwise(empty)
            .alias("add"),
        ),
    )
    return F.aggregate(
        ops,
        F.struct(
            F.array().cast("array<struct<context:string,before:string,after:string>>").alias("out"),
            empty.alias("pending"),
        ),
        lambda acc, o: F.when(
            (F.size(o["del"]) + F.size(o["add"])) > 0,
            F.struct(
                F.concat(
                    acc["out"],
                    F.array(
                        F.struct(
                            F.array_join(
                                F.transform(acc["pending"], lambda x: F.concat(F.lit(" "), x)), "\n"
                            ).alias("context"),
                            F.array_join(o["del"], "\n").alias("before"),
                            F.array_join(o["add"], "\n").alias("after"),
                        )
                    ),
                ).alias("out"),
                empty.alias("pending"),
            ),
        ).otherwise(
            F.struct(acc["out"].alias("out"), F.concat(acc["pending"], o["eq"]).alias("pending"))
        ),
        lambda acc: F.when(F.size(acc["out"]) > 0, acc["out"]).otherwise(
            F.array(
                F.struct(
                    F.array_join(
                        F.transform(acc["pending"], lambda x: F.concat(F.lit(" "), x)), "\n"
                    ).alias("context"),
                    F.lit("").alias("before"),
                    F.lit("").alias("after"),
                )
            )
        ),
    )
