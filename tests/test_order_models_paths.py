"""Order of stored texts, losses of unseen tokens, time zones, splits and folder names."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from editcorpus import jobs
from editcorpus.functions.hashing import stable_hash
from editcorpus.operators import models as M
from editcorpus.operators import tokens as T
from editcorpus.sources import corpus as SC


def test_training_set_is_ordered_over_many_files(spark, sf001):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        rows = [(r.shuffle_key, r.record_id, r.edit_idx) for r in jobs.build_training_set(spark, sf001).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(rows) > 80 and rows == sorted(rows)


def test_unseen_tokens_have_a_smoothed_loss(spark):
    seen = spark.createDataFrame([(1, [0, 1, 1])], "seq_id long, input_ids array<int>")
    new = spark.createDataFrame([(2, [0, 2, 1])], "seq_id long, input_ids array<int>")
    row = M.score_with_token_model(new, M.unigram_token_model(seen, vocab_size=4)).first()
    assert row["nll"] == pytest.approx(-math.log(1 / 7) - math.log(3 / 7))
    with pytest.raises(Exception, match="no token id 2"):
        M.score_with_token_model(new, spark.createDataFrame([(1, -1.0)], "token_id int, log_prob double")).collect()


def test_jobs_take_a_contextual_model(spark, sf001):
    class CountsPrefix:
        """A contextual model made up for the test: the loss of a token is the length of its prefix."""

        def log_probs(self, ids):
            return [-float(i) for i in range(1, len(ids))]

    rows = jobs.sequence_perplexity(spark, sf001, factory=CountsPrefix).limit(20).collect()
    assert all(r["nll"] == r["n_scored"] * (r["n_scored"] + 1) / 2 for r in rows)


def test_delivery_audit_ignores_the_session_time_zone(spark, sf001):
    found = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted(map(tuple, jobs.feed_delivery_audit(spark, sf001).collect())))
    assert found[0] == found[1]


def test_exact_split_takes_the_smallest_hashes_without_a_shuffle(spark):
    rows = spark.range(5000).withColumnRenamed("id", "k").withColumn("input_ids", F.array("k"))
    split = T.exact_split(rows, ["k"], test_size=0.013)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    smallest = [r["k"] for r in rows.orderBy(stable_hash(41, "k"), "k").limit(65).collect()]
    assert sorted(r["k"] for r in split.where("split = 'test'").collect()) == sorted(smallest)


def test_corpus_folders_with_odd_names_keep_their_keys(spark, odd, tmp_path):
    corpus = SC.scan_diff_corpus(spark, f"{odd}/diff_files.parquet").limit(5)
    names = sorted(r["record_id"] for r in corpus.collect())
    for folder in ("my corpus", "wiki(1)", "corpus/x/corpus"):
        path = str(tmp_path / folder)
        SC.write_diff_corpus_files(corpus, path)
        assert sorted(r["record_id"] for r in SC.scan_diff_corpus(spark, path, layout="files").collect()) == names
