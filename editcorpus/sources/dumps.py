"""Page histories from MediaWiki XML exports, one row per revision.

Spark's text reader cuts the files at every ``<revision`` tag, so a file is
read by as many tasks as it has splits (bzip2 files too) and a page's history
may run through any number of them; a task holds one revision at a time.  What
a revision needs to know of its page stands before the page's first revision,
maybe in an earlier split: every split reports the page that it ends in, and
the splits after it continue that page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CUT = "<revision"
#: Elements that are open between two revisions of a page.
BETWEEN = ["mediawiki", "page"]
FIELDS = {"id": "rev_id", "timestamp": "rev_ts", "comment": "comment", "text": "text"}

PARSED = "file string, split long, place string, page_id long, title string, rev_id long, rev_ts string, comment string, text string"
_ARROW = pa.schema(
    [("file", pa.string()), ("split", pa.int64()), ("place", pa.string()), ("page_id", pa.int64()), ("title", pa.string())]
    + [("rev_id", pa.int64()), ("rev_ts", pa.string()), ("comment", pa.string()), ("text", pa.string())]
)
#: Characters of text after which rows are handed on.
BATCH_CHARS = 4_000_000


class Piece:
    """One stretch of XML from a revision tag to the next one, or from the start of a file.

    ``open`` lists the elements that are open at its end, ``revision`` has the
    fields of its revision and ``page`` those of the last page that starts in it.
    """

    def __init__(self, xml: str):
        self.open: list[str] = []
        self.revision: dict[str, str | None] | None = None
        self.page: dict[str, str] | None = None
        self.text: list[str] = []
        parser = expat.ParserCreate()
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = self.start, self.end
        parser.CharacterDataHandler = self.text.append
        if not re.match(r"﻿?\s*<", xml):  # only the start of a file starts with a tag
            parser.Parse("<mediawiki><page>", False)
            self.page, xml = None, CUT + xml
        parser.Parse(xml, False)
        if not self.open:
            parser.Parse("", True)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if self.open == ["mediawiki"] and tag == "page":
            self.page = {"id": "", "title": ""}
        elif self.open == BETWEEN and tag == "revision":
            self.revision = {"id": "", "timestamp": "", "comment": "", "text": ""}
        self.open.append(tag)
        self.text.clear()
        self.deleted = "deleted" in attributes

    def end(self, tag: str) -> None:
        self.open.pop()
        if self.open == [*BETWEEN, "revision"] and tag in FIELDS:
            self.revision[tag] = None if self.deleted else "".join(self.text)
        elif self.open == BETWEEN and self.page and tag in self.page:
            self.page[tag] = "".join(self.text)
        self.text.clear()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of revisions, and one of each split's end: its last page, and the place in the file's structure."""
    rows: list[dict] = []
    size = 0
    at: tuple[str, int] | None = None
    page: dict = {}
    before, place = "", ""

    def known(found: dict[str, str] | None) -> dict:
        return {"page_id": int(found["id"]), "title": found["title"]} if found else {}

    def finish() -> dict:
        if before:
            raise ValueError(f"{at[0]}: a revision is cut off, or one that holds an unescaped {CUT} tag lies across two splits")
        return {"file": at[0], "split": at[1], "place": place} | page

    for batch in batches:
        for xml, *new in zip(*(batch[c] for c in ("value", "file", "split"))):
            new = tuple(x.as_py() for x in new)
            if new != at:
                if at:
                    rows.append(finish())
                at, page = new, {}
            xml = before + xml.as_py()
            try:
                piece = Piece(xml)
            except expat.ExpatError as e:
                raise ValueError(f"{at[0]}: malformed XML: {e}") from e
            if piece.open not in ([], BETWEEN):  # the cut was inside a comment, a CDATA section or a longer tag
                before = xml + CUT
                continue
            before, place = "", "page" if piece.open else "end"
            if piece.revision:
                fields = {FIELDS[k]: v for k, v in piece.revision.items()} | {"rev_id": int(piece.revision["id"])}
                rows.append({"file": at[0], "split": at[1]} | page | fields)
                size += len(xml)
            page = known(piece.page) or page
            if size >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)
                rows, size = [], 0
    if at:
        rows.append(finish())
    yield pa.RecordBatch.from_pylist(rows, _ARROW)


def scan_history_dump(spark: SparkSession, path: str) -> DataFrame:
    """``rev_id, page_id, title, rev_ts, comment, text`` of every revision element under ``path``.

    ``title`` is the page's present one.  Deleted texts and comments are NULL,
    missing and empty ones ''.  Unknown elements and attributes are skipped.
    Malformed files and files that end too early fail the read.  So does a
    CDATA section or comment that holds ``<revision`` and lies across two
    splits, which a larger ``spark.sql.files.maxPartitionBytes`` avoids.
    """
    pieces = spark.read.option("lineSep", CUT).option("recursiveFileLookup", True).text(path)
    pieces = pieces.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    parsed = pieces.mapInArrow(_parse, PARSED)

    # One row for each split, few enough to go to every task: no text is shuffled. The second reading keeps no texts.
    in_file = Window.partitionBy("file").orderBy("split")
    last = F.lead("split").over(in_file).isNull()
    page = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "title"))
    broken = F.raise_error(F.concat(F.lit("history dump is cut off or goes on after its end: "), "file"))
    carried = parsed.where(F.col("place").isNotNull()).select(
        "file",
        "split",
        F.last(page, ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.when(last == (F.col("place") == "end"), F.lit(True)).otherwise(broken.cast("boolean")).alias("whole"),
    )
    revisions = parsed.where(F.col("place").isNull()).join(F.broadcast(carried), ["file", "split"]).where("whole")
    return revisions.select(
        "rev_id",
        F.coalesce("page_id", "before.page_id").alias("page_id"),
        F.coalesce("title", "before.title").alias("title"),
        F.to_timestamp_ntz(F.substring("rev_ts", 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")).alias("rev_ts"),
        "comment",
        "text",
    )
