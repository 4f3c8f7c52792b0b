"""Sinks round-trip exactly; keyed tables merge by key."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from editcorpus import jobs
from editcorpus.sources import corpus as SC

FIELDS = ["record_id", "before", "after", "diff_text", "title", "revision_comment"]


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _odd_records(spark):
    # Made-up records: NULL next to empty text, white space, Unicode and a
    # name inside a sub-folder.
    return spark.createDataFrame(
        [
            ("page1_rev2_rev3", "  a\n\tb ", "", None, "Tïtle 😀", None),
            ("export-0/x y+z", "", "\r\n", "\n--- 1 ----", None, ""),
            ("page9_rev1_rev2", "</AFTER>", "{{x}} %s", None, "", "c"),
        ],
        ", ".join(f"{c} string" for c in FIELDS),
    )


def test_files_round_trip_and_merge(spark):
    folder = tempfile.mkdtemp(prefix="corpus-files-")
    df = _odd_records(spark)
    assert SC.write_diff_corpus_files(df, folder) == 3
    back = SC.scan_diff_corpus(spark, folder, layout="files")
    assert rows(back, FIELDS) == rows(df, FIELDS)
    update = spark.createDataFrame([("page9_rev1_rev2", "new", "x", None, None, None)], df.schema)
    SC.write_diff_corpus_files(update, folder)
    merged = {r["record_id"]: r["before"] for r in SC.scan_diff_corpus(spark, folder, layout="files").collect()}
    assert merged == {"page1_rev2_rev3": "  a\n\tb ", "export-0/x y+z": "", "page9_rev1_rev2": "new"}


def test_failed_write_leaves_the_folder_as_it_was(spark, tmp_path):
    df = _odd_records(spark).coalesce(1)
    SC.write_diff_corpus_files(df, str(tmp_path))
    before = {p: p.read_text() for p in tmp_path.rglob("*.json")}
    own = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")  # files are written before the task fails
    try:
        failing = df.withColumn("before", F.when(F.col("record_id") == "page9_rev1_rev2", F.raise_error(F.lit("stopped"))).otherwise(F.lit("new")))
        with pytest.raises(Exception, match="stopped"):
            SC.write_diff_corpus_files(failing, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", own)
    assert {p: p.read_text() for p in tmp_path.rglob("*") if p.is_file() and not p.name.endswith(".crc")} == before
    assert not list(tmp_path.glob("_staging*"))


def test_export_keeps_nulls_and_shard_count(spark, sf001):
    out = jobs.export_corpus(spark, sf001, n_shards=4)
    src = spark.read.parquet(f"{sf001}/diff_files.parquet")
    cols = ["file_name", "before", "after", "diff_text", "title", "revision_comment"]
    assert rows(out, cols) == rows(src, cols)
    folder = out.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    shards = [f for f in os.listdir(folder) if f.endswith(".json.gz")]
    assert 1 <= len(shards) <= 4


def test_corpus_job_stores_and_reruns(spark, sf001):
    first = jobs.build_diff_corpus(spark, sf001)
    cols = list(first.columns)
    assert first.count() == first.select("record_id").distinct().count()
    again = jobs.build_diff_corpus(spark, sf001)
    assert rows(first, cols) == rows(again, cols)
