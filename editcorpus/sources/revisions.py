"""Page-history sources: revision feeds and page tables.

Revisions are read with a declared schema so that a file whose columns
drift fails instead of silently changing types.  Parquet and JSON lines
are supported here, MediaWiki XML exports in :mod:`editcorpus.sources.dumps`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("rev_id", T.LongType(), True),
        T.StructField("page_id", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("rev_ts", T.TimestampNTZType(), True),
        T.StructField("comment", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("ingest_ts", T.TimestampNTZType(), True),
    ]
)

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("namespace", T.IntegerType(), True),
        T.StructField("is_redirect", T.BooleanType(), True),
        T.StructField("created_ts", T.TimestampNTZType(), True),
    ]
)

PAGE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType(), True),
        T.StructField("list_name", T.StringType(), True),
        T.StructField("n_revisions", T.IntegerType(), True),
    ]
)


def scan_revisions(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a revision feed (Parquet or JSON lines) with the declared schema."""
    reader = spark.read.schema(REVISION_SCHEMA)
    if format == "parquet":
        return reader.parquet(path)
    if format in ("json", "jsonl"):
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported revision format: {format}")


def scan_articles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARTICLE_SCHEMA).parquet(path)


def scan_page_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGE_LIST_SCHEMA).parquet(path)
