"""Jobs agree with their DuckDB statements on the real and the odd tables.

Each statement in ``editcorpus.jobs`` says in plain SQL what a job returns
with its default parameters; DuckDB runs it over the same Parquet files,
registered as views under the table names, and the rows must be equal as
multisets (doubles to ten significant digits, NaN as NULL).
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from editcorpus import jobs

TABLES = ["revisions", "articles", "page_list", "diff_files", "token_sequences", "generations"]

STATEMENTS = {
    "load_revisions": jobs.LOAD_REVISIONS_SQL,
    "revision_pairs": jobs.REVISION_PAIRS_SQL,
    "changed_pairs": jobs.CHANGED_PAIRS_SQL,
    "dropped_pairs": jobs.DROPPED_PAIRS_SQL,
    "first_revisions": jobs.FIRST_REVISIONS_SQL,
    "select_pages": jobs.SELECT_PAGES_SQL,
    "revision_counts": jobs.REVISION_COUNTS_SQL,
    "feed_delivery_audit": jobs.FEED_DELIVERY_AUDIT_SQL,
    "page_texts_at_dates": jobs.PAGE_TEXTS_AT_DATES_SQL,
    "sample_pages": jobs.SAMPLE_PAGES_SQL,
    "sample_articles": jobs.SAMPLE_ARTICLES_SQL,
    "top_pages_by_revisions": jobs.TOP_PAGES_BY_REVISIONS_SQL,
    "scan_diff_corpus": jobs.SCAN_DIFF_CORPUS_SQL,
    "length_features": jobs.LENGTH_FEATURES_SQL,
    "diff_len_band": jobs.DIFF_LEN_BAND_SQL,
    "total_len_outliers": jobs.TOTAL_LEN_OUTLIERS_SQL,
    "corpus_length_outliers_by_page": jobs.CORPUS_LENGTH_OUTLIERS_BY_PAGE_SQL,
    "band_row_at": jobs.BAND_ROW_AT_SQL,
    "length_histogram": jobs.LENGTH_HISTOGRAM_SQL,
    "token_length_histogram": jobs.TOKEN_LENGTH_HISTOGRAM_SQL,
    "filter_token_length": jobs.FILTER_TOKEN_LENGTH_SQL,
    "token_filter_counts": jobs.TOKEN_FILTER_COUNTS_SQL,
    "train_test_split": jobs.TRAIN_TEST_SPLIT_SQL,
    "hash_threshold_split": jobs.HASH_THRESHOLD_SPLIT_SQL,
    "collate_batches": jobs.COLLATE_BATCHES_SQL,
    "batch_padding_stats": jobs.BATCH_PADDING_STATS_SQL,
    "truncate_at_stop": jobs.TRUNCATE_AT_STOP_SQL,
    "stop_rate_by_model": jobs.STOP_RATE_BY_MODEL_SQL,
    "generation_limit_check": jobs.GENERATION_LIMIT_CHECK_SQL,
    "generation_prompts": jobs.GENERATION_PROMPTS_SQL,
    "sequence_perplexity": jobs.SEQUENCE_PERPLEXITY_SQL,
    "evaluate_perplexity": jobs.EVALUATE_PERPLEXITY_SQL,
    "export_corpus": jobs.EXPORT_CORPUS_SQL,
    "write_diff_corpus_files": jobs.WRITE_DIFF_CORPUS_FILES_SQL,
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(f"{float(v):.10g}")
    return v


def _rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    got = getattr(jobs, name)(spark, folder)
    res = _duckdb(folder).execute(STATEMENTS[name])
    assert [c[0] for c in res.description] == got.columns
    assert _rows(tuple(r) for r in got.collect()) == _rows(res.fetchall())
