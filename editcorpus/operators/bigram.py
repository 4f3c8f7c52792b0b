"""An interpolated bigram language model that Spark fits, fine-tunes and applies.

The model gives the probability of token ``t`` after token ``s`` as

    p(t | s) = w_bigram * c(s, t) / c(s) + w_unigram * c(t) / N + w_base * p0(t)

where the counts come from the training rows, ``p0`` is a base
context-free model (uniform over the vocabulary unless another token
model is given) and the three weights sum to one.  Fine-tuning starts
from equal weights and runs EM epochs on held-out rows of the training
split: each epoch is one distributed aggregation that returns three
numbers, so nothing but the weights reaches the driver.

Scale notes:

* Bigram counts are a ``groupBy(prev, token_id)`` with map-side partial
  aggregation; a pair that makes up a third of all tokens is one key of a
  hash aggregate, not a skewed task.  Context and unigram counts have at
  most one row per vocabulary id, which Spark broadcasts when they are small.
* Held-out and test tokens are first reduced to ``(prev, token_id, n)``
  multiplicities, so the join with the bigram table has unique keys on
  both sides and the per-epoch work is proportional to distinct pairs,
  not tokens.  That table is stored once and reused by every epoch.
* Per-row scoring joins each row's pairs with the per-pair probabilities
  of the distinct pairs it uses; hot pairs on the row side are split by
  adaptive skew-join handling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editcorpus.operators.models import VOCAB_SIZE

COMPONENTS = ("bigram", "unigram", "base")


def token_pairs(seqs: DataFrame, key: str = "seq_id") -> DataFrame:
    """``key, prev, token_id``: every token after the first with the token before it."""
    n = F.size("input_ids")
    m = F.greatest(n - 1, F.lit(0))
    pairs = F.arrays_zip(
        F.slice("input_ids", 1, m).alias("prev"), F.slice("input_ids", 2, m).alias("token_id")
    )
    return seqs.select(key, F.explode(pairs).alias("p")).select(key, "p.prev", "p.token_id")


def pair_counts(seqs: DataFrame) -> DataFrame:
    """``prev, token_id, n``: how often each adjacent pair occurs."""
    return token_pairs(seqs).groupBy("prev", "token_id").agg(F.count(F.lit(1)).alias("n"))


def bigram_counts(train: DataFrame) -> DataFrame:
    """``prev, token_id, count`` over the training rows."""
    return pair_counts(train).withColumnRenamed("n", "count")


def context_counts(bigrams: DataFrame) -> DataFrame:
    """``prev, count``: pairs starting with each token (at most one row per id)."""
    return bigrams.groupBy("prev").agg(F.sum("count").cast("bigint").alias("count"))


def unigram_counts(train: DataFrame) -> DataFrame:
    """``token_id, count`` over every token of the training rows."""
    return (
        train.select(F.explode("input_ids").alias("token_id"))
        .groupBy("token_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def fit_counts(train: DataFrame) -> dict[str, DataFrame]:
    """Bigram, context and unigram count tables of the training rows.

    All three are lazy; a job that stores them should store ``bigrams``
    first and derive the contexts from the stored table.
    """
    bigrams = bigram_counts(train)
    return {"bigrams": bigrams, "contexts": context_counts(bigrams), "unigrams": unigram_counts(train)}


def uniform_base(spark: SparkSession, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    return spark.range(vocab_size).select(
        F.col("id").cast("int").alias("token_id"), F.lit(-math.log(vocab_size)).alias("log_prob")
    )


def component_probs(
    pairs: DataFrame,
    bigrams: DataFrame,
    contexts: DataFrame,
    unigrams: DataFrame,
    base: DataFrame,
    n_unigram_tokens: int,
    vocab_size: int = VOCAB_SIZE,
) -> DataFrame:
    """Adds ``p_bigram``, ``p_unigram`` and ``p_base`` to rows keyed by ``prev, token_id``.

    ``pairs`` should hold each ``(prev, token_id)`` once (with its
    multiplicity in another column); unseen contexts and tokens get 0 from
    the count components and the base model's value (``1/V`` if missing).
    """
    ctx = contexts.select("prev", F.col("count").alias("_ctx"))
    uni = unigrams.select("token_id", F.col("count").alias("_uni"))
    b0 = base.select("token_id", F.col("log_prob").alias("_lp0"))
    big = bigrams.select("prev", "token_id", F.col("count").alias("_big"))
    j = (
        pairs.join(big, ["prev", "token_id"], "left")
        .join(ctx, "prev", "left")
        .join(uni, "token_id", "left")
        .join(b0, "token_id", "left")
    )
    p_big = F.when(F.col("_ctx") > 0, F.coalesce(F.col("_big"), F.lit(0)) / F.col("_ctx")).otherwise(F.lit(0.0))
    p_uni = (
        F.coalesce(F.col("_uni"), F.lit(0)) / F.lit(float(n_unigram_tokens))
        if n_unigram_tokens > 0
        else F.lit(0.0)
    )
    p_base = F.exp(F.coalesce(F.col("_lp0"), F.lit(-math.log(vocab_size))))
    return j.withColumns(
        {"p_bigram": p_big.cast("double"), "p_unigram": p_uni.cast("double"), "p_base": p_base}
    ).drop("_big", "_ctx", "_uni", "_lp0")


def mixture(weights: dict[str, float]):
    """The mixed probability column for given component weights."""
    return sum(F.lit(float(weights[c])) * F.col(f"p_{c}") for c in COMPONENTS)


def em_statistics(probs: DataFrame, weights: dict[str, float], group: str) -> DataFrame:
    """Per ``group``: tokens, summed negative log probability and responsibilities."""
    p = mixture(weights)
    n = F.col("n")
    aggs = [
        F.sum(n).cast("bigint").alias("n_tokens"),
        (-F.sum(n * F.log(p))).alias("nll"),
    ]
    aggs += [F.sum(n * F.lit(float(weights[c])) * F.col(f"p_{c}") / p).alias(f"r_{c}") for c in COMPONENTS]
    return probs.groupBy(group).agg(*aggs)


def next_weights(stats_row, floor: float = 1e-6) -> dict[str, float]:
    """M step: weights proportional to summed responsibilities (kept above ``floor``)."""
    raw = {c: max(float(stats_row[f"r_{c}"] or 0.0), 0.0) for c in COMPONENTS}
    total = sum(raw.values())
    if total <= 0:
        return {c: 1.0 / len(COMPONENTS) for c in COMPONENTS}
    w = {c: max(v / total, floor) for c, v in raw.items()}
    s = sum(w.values())
    return {c: v / s for c, v in w.items()}


def pair_log_probs(pairs: DataFrame, model: dict[str, DataFrame], weights: dict[str, float], n_unigram_tokens: int) -> DataFrame:
    """``prev, token_id, log_prob`` for each distinct pair of ``pairs``."""
    distinct = pairs.select("prev", "token_id").distinct()
    probs = component_probs(
        distinct, model["bigrams"], model["contexts"], model["unigrams"], model["base"], n_unigram_tokens
    )
    return probs.select("prev", "token_id", F.log(mixture(weights)).alias("log_prob"))


def score_rows(seqs: DataFrame, model: dict[str, DataFrame], weights: dict[str, float], n_unigram_tokens: int, key: str = "seq_id") -> DataFrame:
    """``key, n_scored, nll`` of every row; the first token is not scored."""
    pairs = token_pairs(seqs, key)
    lp = pair_log_probs(pairs, model, weights, n_unigram_tokens)
    sums = (
        pairs.join(lp, ["prev", "token_id"])
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), (-F.sum("log_prob")).alias("nll"))
    )
    return seqs.select(key).join(sums, key, "left").select(
        key,
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n_scored"),
        F.coalesce(F.col("nll"), F.lit(0.0)).cast("double").alias("nll"),
    )


def score_corpus(seqs: DataFrame, model: dict[str, DataFrame], weights: dict[str, float], n_unigram_tokens: int) -> DataFrame:
    """``n_sequences, n_tokens, nll`` of all rows together, from counts of the distinct pairs."""
    probs = component_probs(
        pair_counts(seqs), model["bigrams"], model["contexts"], model["unigrams"], model["base"], n_unigram_tokens
    )
    totals = probs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        (-F.sum(F.col("n") * F.log(mixture(weights)))).alias("nll"),
    )
    return seqs.agg(F.count(F.lit(1)).alias("n_sequences")).crossJoin(totals)


def save_model(spark: SparkSession, path: str, model: dict[str, DataFrame], weights: dict[str, float], n_unigram_tokens: int) -> None:
    """Writes the count tables, the base model and the weights below ``path``."""
    for name in ("bigrams", "contexts", "unigrams", "base"):
        model[name].write.mode("overwrite").parquet(f"{path}/{name}")
    save_weights(spark, path, weights, n_unigram_tokens)


def save_weights(spark: SparkSession, path: str, weights: dict[str, float], n_unigram_tokens: int) -> None:
    """Writes the mixing weights of a model whose tables are already below ``path``."""
    row = [(float(weights["bigram"]), float(weights["unigram"]), float(weights["base"]), int(n_unigram_tokens))]
    spark.createDataFrame(
        row, "w_bigram double, w_unigram double, w_base double, n_unigram_tokens bigint"
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/weights")


def load_model(spark: SparkSession, path: str) -> tuple[dict[str, DataFrame], dict[str, float], int]:
    """The tables, weights and unigram token total of a saved model."""
    model = {n: spark.read.parquet(f"{path}/{n}") for n in ("bigrams", "contexts", "unigrams", "base")}
    w = spark.read.parquet(f"{path}/weights").first()
    weights = {"bigram": w["w_bigram"], "unigram": w["w_unigram"], "base": w["w_base"]}
    return model, weights, int(w["n_unigram_tokens"])
