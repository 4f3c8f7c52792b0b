"""Histograms, bands, token operators, splits, batches and scoring."""

from __future__ import annotations

import math
import re

import brute as B
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from editcorpus import jobs
from editcorpus.functions.hashing import stable_hash
from editcorpus.operators import models as M
from editcorpus.operators import profile as P
from editcorpus.operators import ranking as R
from editcorpus.operators import tokens as T


def hist(spark, values, bins):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    return [tuple(r) for r in P.column_histogram(df, F.col("v"), bins).orderBy("bin").collect()]


@pytest.mark.parametrize(
    "values,bins",
    [([0, 1, 2, 3, 4], 4), ([5, 5], 4), (list(range(111)), 100), ([0.1, 0.7, 0.7, 3.3, 1e6], 7)],
)
def test_histogram_equals_numpy(spark, values, bins):
    assert hist(spark, values, bins) == B.histogram(values, bins)


def test_histogram_small_cases(spark):
    assert [c for *_, c in hist(spark, [0, 1, 2, 3, 4], 4)] == [1, 1, 1, 2]
    h = hist(spark, [5, 5], 4)
    assert [c for *_, c in h] == [0, 0, 2, 0] and h[0][1] == 4.5 and h[-1][2] == 5.5


def test_profile_matches_numpy(spark, sf001):
    files = pd.read_parquet(f"{sf001}/diff_files.parquet")
    b = files["before"].str.len()
    a = files["after"].str.len()
    got = {}
    for r in jobs.profile_corpus(spark, sf001).collect():
        got.setdefault(r["metric"], []).append((r["bin"], r["lo"], r["hi"], r["count"]))
    assert sorted(got["side_len"]) == B.histogram(list(b) + list(a), 100)
    assert sorted(got["diff_len"]) == B.histogram(list((a - b).abs()), 100)
    norm = [abs(x - y) / max(x, y) if max(x, y) else None for x, y in zip(a, b)]
    assert sorted(got["diff_len_norm"]) == B.histogram(norm, 100)


def test_length_features_of_empty_sides(spark):
    df = spark.createDataFrame([("", ""), ("ab", "abcd")], "before string, after string")
    rows = P.length_features(df).select("total_len", "diff_len", "diff_len_norm").collect()
    assert [tuple(r) for r in rows] == [(0, 0, None), (6, 2, 0.5)]


def test_quantile_rank_error(spark, sf001):
    files = pd.read_parquet(f"{sf001}/diff_files.parquet")
    vals = np.sort(files["before"].str.len().to_numpy())
    n = len(vals)
    for r in jobs.approx_length_quantiles(spark, sf001).where("metric = 'before_len'").collect():
        lo = np.searchsorted(vals, r["value"], "left")
        hi = np.searchsorted(vals, r["value"], "right")
        target = r["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
        assert r["n"] == n


def test_stop_truncation(spark):
    df = spark.createDataFrame(
        [(1, [1, 2, 3, 2, 3]), (2, [9, 9]), (3, None), (4, []), (5, [2, 3])], "gen_id long, output_ids array<int>"
    )
    got = {r["gen_id"]: (r["output_ids"], r["stopped"], r["n_kept"]) for r in T.truncate_at_stop(df, [(2, 3)]).collect()}
    assert got[1] == ([1, 2, 3], True, 3)
    assert got[2] == ([9, 9], False, 2)
    assert got[3] == (None, False, None)
    assert got[4] == ([], False, 0)
    assert got[5] == ([2, 3], True, 2)


def test_default_stop_is_matched_on_ids(spark):
    df = spark.createDataFrame(
        [(1, [7, 25970, 8579, 5781, 29, 4]), (2, [7, 3556, 8579, 5781, 29, 4, 3556, 8579, 5781, 29])],
        "gen_id long, output_ids array<int>",
    )
    got = {r["gen_id"]: r["n_kept"] for r in T.truncate_at_stop(df).collect()}
    assert got == {1: 6, 2: 5}


def test_token_limit_keeps_max_plus_one(spark):
    df = spark.createDataFrame([(1, [0] * 1025), (2, [0] * 1026)], "seq_id long, input_ids array<int>")
    assert [r[0] for r in T.filter_token_length(df).select("seq_id").collect()] == [1]


def test_exact_split_sizes_do_not_depend_on_partitioning(spark):
    df = spark.range(101).select(F.col("id").alias("seq_id"))
    a = T.exact_split(df.repartition(7), ["seq_id"])
    b = T.exact_split(df.coalesce(1), ["seq_id"])
    test_a = sorted(r[0] for r in a.where("split = 'test'").collect())
    test_b = sorted(r[0] for r in b.where("split = 'test'").collect())
    assert len(test_a) == 2 and test_a == test_b
    expected = sorted(sorted(range(101), key=lambda k: (B.stable_hash(41, k), k))[:2])
    assert test_a == expected
    assert a.count() == 101


def test_stable_hash_value(spark):
    v = spark.range(1).select(stable_hash(41, F.lit(7))).first()[0]
    assert v == 604506696622014894 == B.stable_hash(41, 7)


def test_global_rank_matches_sort(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") * 7919 % 1000).alias("v"))
    ranked = R.with_global_rank(df.repartition(5), ["v", "k"], "r", n_ranges=16)
    got = [(r["v"], r["k"]) for r in ranked.orderBy("r").collect()]
    assert got == sorted(got)
    assert [r["r"] for r in ranked.orderBy("r").collect()] == list(range(5000))


def test_collate_left_padding(spark):
    df = spark.createDataFrame([(1, [5, 6, 7]), (2, [8])], "seq_id long, input_ids array<int>")
    out = T.collate(T.assign_batches(df, ["seq_id"], 8), pad_id=0, side="left")
    row = out.where("seq_id = 2").first()
    assert (row["input_ids"], row["attention_mask"], row["labels"]) == ([0, 0, 8], [0, 0, 1], [-100, -100, 8])


def test_collate_masks_real_end_tokens(spark):
    df = spark.createDataFrame([(1, [5, 50256]), (2, [8])], "seq_id long, input_ids array<int>")
    out = {r["seq_id"]: r for r in T.collate(T.assign_batches(df, ["seq_id"], 8)).collect()}
    assert out[1]["labels"] == [5, -100] and out[2]["input_ids"] == [8, 50256]
    assert out[2]["attention_mask"] == [1, 0] and out[2]["labels"] == [8, -100]


def test_uniform_model_perplexity(spark, sf001):
    row = jobs.evaluate_perplexity(spark, sf001).first()
    assert math.isclose(row["perplexity"], 50257, rel_tol=1e-9)
    seqs = pd.read_parquet(f"{sf001}/token_sequences.parquet")
    assert row["n_tokens"] == sum(len(x) - 1 for x in seqs["input_ids"])


def test_python_model_path_weights_tokens(spark):
    class IdLossModel:
        """Scorer whose log probability is a fixed function of each token id."""

        def log_probs(self, ids):
            return [-(t % 7) / 10.0 for t in ids[1:]]

    df = spark.createDataFrame([(1, [3, 4, 5]), (2, [9]), (3, [1, 13])], "seq_id long, input_ids array<int>")
    scores = M.score_with_model(df, IdLossModel)
    got = {r["seq_id"]: (r["n_scored"], round(r["nll"], 9)) for r in scores.collect()}
    assert got == {1: (2, 0.9), 2: (0, 0.0), 3: (1, 0.6)}
    total = M.corpus_perplexity(scores).first()
    assert total["n_tokens"] == 3 and math.isclose(total["mean_nll"], 1.5 / 3)
    table = spark.createDataFrame([(t, -(t % 7) / 10.0) for t in range(20)], "token_id int, log_prob double")
    joined = {r["seq_id"]: (r["n_scored"], round(r["nll"], 9)) for r in M.score_with_token_model(df, table).collect()}
    assert joined == got


def test_tokenizer_encodes_stop_text(spark):
    df = spark.createDataFrame([("</AFTER>",), (".</AFTER>",), (" two  spaces\t",)], "example string")
    got = [r["input_ids"] for r in M.tokenize_examples(df).collect()]
    assert got[0] == [3556, 8579, 5781, 29] and got[1] == [25970, 8579, 5781, 29]
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(M.default_tokenizer_path())
    assert got[2] == tok.encode(" two  spaces\t", add_special_tokens=False).ids


def test_token_arrays_are_shuffled_once(spark, capsys):
    df = spark.createDataFrame([(i, [1] * (i % 5 + 1)) for i in range(100)], "seq_id long, input_ids array<int>")
    own = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to every task
    try:
        T.collate(T.assign_batches(df, ["seq_id"])).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", own)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(shuffled) > 1 and sum("input_ids" in columns for columns in shuffled) == 1
