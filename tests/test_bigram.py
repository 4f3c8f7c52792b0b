"""The bigram model agrees with a plain-Python computation of the same formulas."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from editcorpus.operators import bigram as BG

V = 50257

# Made-up token rows: a repeated pair, a single-token row, an end-of-text id
# and ids that never occur in the training rows.
TRAIN = [(1, [5, 6, 5, 6, 7]), (2, [6, 7, 7]), (3, [9]), (4, [50256, 5, 6])]
HELD = [(10, [5, 6, 7, 8]), (11, [8, 8]), (12, [4])]


def _brute_model():
    big = Counter()
    uni = Counter()
    for _, ids in TRAIN:
        uni.update(ids)
        big.update(zip(ids[:-1], ids[1:]))
    ctx = Counter()
    for (s, _), c in big.items():
        ctx[s] += c
    return big, ctx, uni, sum(uni.values())


def _brute_probs(s, t, weights):
    big, ctx, uni, n = _brute_model()
    pb = big[(s, t)] / ctx[s] if ctx[s] else 0.0
    pu = uni[t] / n
    return weights["bigram"] * pb + weights["unigram"] * pu + weights["base"] / V, (pb, pu, 1 / V)


@pytest.fixture(scope="module")
def fitted(spark):
    train = spark.createDataFrame(TRAIN, "seq_id long, input_ids array<int>")
    counts = BG.fit_counts(train)
    counts["base"] = BG.uniform_base(spark)
    n_uni = counts["unigrams"].agg({"count": "sum"}).first()[0]
    return counts, int(n_uni)


def test_token_pairs_skip_first_token(spark):
    df = spark.createDataFrame(HELD, "seq_id long, input_ids array<int>")
    got = sorted(tuple(r) for r in BG.token_pairs(df).collect())
    assert got == [(10, 5, 6), (10, 6, 7), (10, 7, 8), (11, 8, 8)]


def test_scores_match_brute_force(spark, fitted):
    model, n_uni = fitted
    weights = {"bigram": 0.5, "unigram": 0.3, "base": 0.2}
    held = spark.createDataFrame(HELD, "seq_id long, input_ids array<int>")
    got = {r["seq_id"]: (r["n_scored"], r["nll"]) for r in BG.score_rows(held, model, weights, n_uni).collect()}
    for key, ids in HELD:
        nll = -sum(math.log(_brute_probs(s, t, weights)[0]) for s, t in zip(ids[:-1], ids[1:]))
        assert got[key][0] == len(ids) - 1
        assert got[key][1] == pytest.approx(nll, rel=1e-12)


def test_em_step_matches_brute_force(spark, fitted):
    model, n_uni = fitted
    weights = {"bigram": 1 / 3, "unigram": 1 / 3, "base": 1 / 3}
    held = spark.createDataFrame(HELD, "seq_id long, input_ids array<int>")
    pairs = BG.pair_counts(held).withColumn("part", F.lit("heldout"))
    probs = BG.component_probs(pairs, model["bigrams"], model["contexts"], model["unigrams"], model["base"], n_uni)
    stats = BG.em_statistics(probs, weights, "part").first()
    resp = {c: 0.0 for c in BG.COMPONENTS}
    nll = 0.0
    n = 0
    for _, ids in HELD:
        for s, t in zip(ids[:-1], ids[1:]):
            p, parts = _brute_probs(s, t, weights)
            nll -= math.log(p)
            n += 1
            for c, pc in zip(BG.COMPONENTS, parts):
                resp[c] += weights[c] * pc / p
    assert stats["n_tokens"] == n
    assert stats["nll"] == pytest.approx(nll, rel=1e-12)
    new = BG.next_weights(stats)
    for c in BG.COMPONENTS:
        assert new[c] == pytest.approx(resp[c] / n, rel=1e-9)
    assert sum(new.values()) == pytest.approx(1.0)


def test_fine_tune_lowers_heldout_loss_and_saves(spark, data_root):
    from editcorpus import jobs

    folder = f"{data_root}/sf0.001"
    hist = jobs.fine_tune_model(spark, folder, epochs=2).collect()
    assert [r["epoch"] for r in hist] == [0, 1, 2]
    losses = [r["heldout_nll"] for r in hist]
    assert losses[1] <= losses[0] + 1e-12 and losses[2] <= losses[1] + 1e-12
    for r in hist:
        assert r["w_bigram"] + r["w_unigram"] + r["w_base"] == pytest.approx(1.0)
    saved = jobs.evaluate_perplexity(spark, folder, model_path=hist[-1]["model_path"]).first()
    uniform = jobs.evaluate_perplexity(spark, folder).first()
    assert saved["n_tokens"] == uniform["n_tokens"]
    assert saved["perplexity"] < uniform["perplexity"]
