"""Diff-corpus sources and sinks.

A corpus record holds ``before``, ``after``, ``diff_text``, ``title`` and
``revision_comment``; its key ``record_id`` is the stored file name
without ``.json``, normally ``page<page>_rev<old>_rev<new>``.  Records can
live in a table (one row per file, with a ``file_name`` column), in a
folder of one JSON object per file, or in compressed JSON-lines shards.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editcorpus.session import ensure_checkpoint_dir

CORPUS_FIELDS = ("before", "after", "diff_text", "title", "revision_comment")

CORPUS_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CORPUS_FIELDS])

DIFF_FILES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in CORPUS_FIELDS]
)

_KEY_PATTERN = "^page([0-9]+)_rev([0-9]+)_rev([0-9]+)\\z"


def with_record_keys(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Add ``record_id`` and the page and revision ids parsed from it.

    Ids are NULL when the name does not have the standard form or a
    number does not fit a BIGINT.
    """
    rid = F.regexp_replace(F.col(name_col), "\\.json\\z", "")
    matched = rid.rlike(_KEY_PATTERN)

    def part(i: int) -> F.Column:
        return F.when(matched, F.regexp_extract(rid, _KEY_PATTERN, i).try_cast("bigint"))

    return files.select(
        rid.alias("record_id"),
        part(1).alias("page_id"),
        part(2).alias("old_rev_id"),
        part(3).alias("new_rev_id"),
        *CORPUS_FIELDS,
    )


def scan_diff_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus table (``file_name`` plus the five fields) with its schema."""
    return spark.read.schema(DIFF_FILES_SCHEMA).parquet(path)


def scan_diff_corpus(spark: SparkSession, path: str, layout: str = "table") -> DataFrame:
    """Load corpus records with their keys.

    ``layout`` is ``"table"`` for a Parquet table of stored files (a
    ``file_name`` column plus the five fields), ``"files"`` for a folder
    tree of ``*.json`` files holding one object each (the key is the file's
    path below ``path``), or ``"jsonl"`` for JSON-lines shards with a
    ``file_name`` field.  Malformed JSON fails the read.
    """
    if layout == "table":
        return with_record_keys(scan_diff_files(spark, path))
    if layout == "files":
        root = path.rstrip("/")
        df = (
            spark.read.schema(CORPUS_RECORD_SCHEMA)
            .option("mode", "FAILFAST")
            .option("multiLine", True)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.json")
            .json(root)
        )
        # The folder's own path is cut off as it is, whatever characters it has and however often its name occurs.
        folder = "/" + re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", root).lstrip("./") + "/"
        file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        name = F.substring(file, F.instr(file, folder) + len(folder), F.length(file))
        return with_record_keys(df.select("*", name.alias("file_name")))
    if layout == "jsonl":
        return with_record_keys(read_export(spark, path))
    raise ValueError(f"unknown corpus layout: {layout}")


def record_json(df: DataFrame) -> F.Column:
    """The stored JSON object of a record; NULL fields are written as null."""
    return F.to_json(
        F.struct(*[F.col(c) for c in CORPUS_FIELDS]), {"ignoreNullFields": "false"}
    )


def _filesystem(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
    return pafs.LocalFileSystem(), path


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the session's default file system where it names none."""
    if re.match("[a-z0-9]+:", path):
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return path if default.startswith("file:") else f"{default.rstrip('/')}/{path.lstrip('/')}"


def write_diff_corpus_files(df: DataFrame, path: str) -> int:
    """Write each record as ``<path>/<record_id>.json``; returns the file count.

    Files with the same name are replaced and other files in the folder
    are kept, so a rerun into the same folder merges by key.  Every attempt of
    a task writes into a folder of its own below ``<path>/_staging-...``, which
    readers skip; only when all tasks are done do tasks move the files of the
    finished attempts to their places.  So tasks that fail or run twice leave
    nothing, and no list of files passes through the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rendered = df.select("record_id", record_json(df).alias("json"))
    path = _qualified(df.sparkSession, path)

    staging = f"_staging-{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(path)
        attempt = f"{staging}/{uuid.uuid4().hex}"
        for batch in batches:
            names = batch.column(0).to_pylist()
            for name, text in zip(names, batch.column(1).to_pylist()):
                target = f"{root}/{attempt}/{name}.json"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(text.encode("utf-8"))
            yield pa.RecordBatch.from_pydict({"attempt": pa.array([attempt] * len(names), pa.string()), "name": batch.column(0)})

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(path)
        for batch in batches:
            for attempt, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                written, target = f"{root}/{attempt}/{name}.json", f"{root}/{name}.json"
                # A repeated task finds the files that its first attempt moved at their places.
                if filesystem.get_file_info(written).type == FileType.File:
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    filesystem.move(written, target)
            yield pa.RecordBatch.from_pydict({"moved": pa.array([batch.num_rows], pa.int64())})

    filesystem, root = _filesystem(path)
    filesystem.create_dir(f"{root}/{staging}", recursive=True)
    try:
        finished = rendered.mapInArrow(write_partition, "attempt string, name string").checkpoint()
        return finished.mapInArrow(move_partition, "moved long").agg(F.coalesce(F.sum("moved"), F.lit(0))).first()[0]
    finally:
        filesystem.delete_dir(f"{root}/{staging}")


def export_corpus(df: DataFrame, path: str, n_shards: int = 16) -> None:
    """Pack rows into at most ``n_shards`` gzip-compressed JSON-lines files.

    NULL fields are written as null so that they read back as NULL.  The
    rows are merged into the shards without a shuffle.
    """
    (
        df.coalesce(n_shards)
        .write.mode("overwrite")
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_export(spark: SparkSession, path: str, schema: T.StructType = DIFF_FILES_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)

