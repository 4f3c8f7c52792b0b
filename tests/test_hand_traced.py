"""Small cases worked out by hand: hunk sides and the edits cut from them.

In the texts ``/`` separates lines.
"""

from __future__ import annotations

import datetime as dt

import pytest

from editcorpus.operators import examples as E
from editcorpus.operators import history as H
from editcorpus.operators import hunks as K
from editcorpus.sources.revisions import REVISION_SCHEMA

# name: old text, new text, before, after, edits as (context, before, after)
HUNKS = {
    "replace": ("a/b/c/d/e", "a/b/C/d/e", "a\n  b\nc\n  d\n  e", "a\n  b\nC\n  d\n  e", [("   b", "c", "C")]),
    "insert": ("a/b/c/d", "a/b/X/c/d", "a\n  b\n  c\n  d", "a\n  b\nX\n  c\n  d", [("   b", "", "X")]),
    "delete": ("a/b/X/c/d", "a/b/c/d", "a\n  b\nX\n  c\n  d", "a\n  b\n  c\n  d", [("   b", "X", "")]),
    "last of two hunks": ("a/b/c/d/e/f/g/h/i", "A/b/c/d/e/f/g/h/I", "g\n  h\ni", "g\n  h\nI", [("   h", "i", "I")]),
    "gap of two": ("a/b/c/d/e/f", "a/B/c/d/E/f", "a\nb\n  c\n  d\ne\n  f", "a\nB\n  c\n  d\nE\n  f", [(" a", "b", "B")]),
    "gap of three": (
        "a/b/c/d/e/f/g", "a/B/c/d/e/F/g", "a\nb\n  c\n  d\n  e\nf\n  g", "a\nB\n  c\n  d\n  e\nF\n  g",
        [(" a", "b", "B"), ("   e", "f", "F")],
    ),
    "from empty": ("", "a/b", "", "a\nb", [("", "", "a\nb")]),
    "blanking": ("a/b", "", "a\nb", "", [("", "a\nb", "")]),
    "insert at top": ("a/b/c", "X/a/b/c", "a\n  b", "X\n  a\n  b", [("", "a", "X\n  a")]),
    "blank context": ("a//b/c", "a//B/c", "a\nb\n  c", "a\nB\n  c", [(" a", "b", "B")]),
    "leading minus": ("-10 C/b/c", "-10 C/b/C", "0 C\n  b\nc", "0 C\n  b\nC", [("   b", "c", "C")]),
    "leading plus": ("+1 x/b", "+1 x/b/X", "b", "x\n  b\nX", [("", "b", "x\n  b\nX")]),
    "blank line added": ("a/b", "a//b", "a\n  b", "a\n\n  b", [(" a", "", "")]),
    "marker in the text": ("a/b", "a/--- 1,2 ----", "a\nb", "a\n--- 1,2 ----", None),
}
RECORDS = {
    "changed line": ("foo\nbar", "foo\nbaz", [(" foo", "bar", "baz")]),
    "residue only": ("a\n***************\nb", "a\nb", [(" a\n b", "", "")]),
    "equal sides": ("a", "a", []),
    "marker": ("a", "x @@ -1 +1 @@ y", [("", "a", "x @@ -1 +1 @@ y")]),
}


@pytest.fixture(scope="module")
def hunks(spark):
    when = dt.datetime(2020, 1, 1)
    texts = [(old.replace("/", "\n"), new.replace("/", "\n")) for old, new, *_ in HUNKS.values()]
    texts.append(("a\nb", "a\r\nb\n"))  # line endings only: no hunk
    made = [(2 * p + i, p, "T", when, "c", t, when) for p, pair in enumerate(texts) for i, t in enumerate(pair)]
    pairs = H.pair_revisions(spark.createDataFrame(made, REVISION_SCHEMA))
    return {r["page_id"]: (r["before"], r["after"]) for r in K.corpus_hunks(pairs).collect()}


def edits(spark, records):
    df = spark.createDataFrame(
        [(name, "T", "c", before, after) for name, (before, after) in records.items()],
        "record_id string, title string, revision_comment string, before string, after string",
    )
    found = {name: [] for name in records}
    for r in sorted(E.edit_examples(df).collect(), key=lambda r: r["edit_idx"]):
        found[r["record_id"]].append((r["context"], r["before"], r["after"]))
    return found


def test_hunk_sides(hunks):
    assert hunks == {p: case[2:4] for p, case in enumerate(HUNKS.values())}


def test_edits_of_hunks(spark):
    found = edits(spark, {name: case[2:4] for name, case in HUNKS.items() if case[4] is not None})
    assert found == {name: case[4] for name, case in HUNKS.items() if case[4] is not None}


def test_edits_of_records(spark):
    assert edits(spark, {n: c[:2] for n, c in RECORDS.items()}) == {n: c[2] for n, c in RECORDS.items()}
