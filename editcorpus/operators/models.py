"""Tokenizer and language-model steps, run on the executors.

Models are supplied by the caller as a *factory*: a picklable
zero-argument callable that builds the model.  Each Python worker calls
it once and keeps the model for every batch it sees, so weights are
loaded per worker, never shipped per row and never pass through the
driver.

* Tokenizing uses the ``tokenizers`` library on an Arrow batch.
* Scoring has two paths.  A context-free model (a table of per-token
  log probabilities, at most one row per vocabulary id) is applied with
  a join and sums, all in the JVM.  Any other model implements
  ``log_probs(ids) -> array`` and runs in ``mapInArrow``; only
  ``(nll, n_scored)`` per row comes back.
* Generation implements ``generate(prompts) -> texts`` and runs in
  ``mapInArrow`` on batches of prompts.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editcorpus.functions.batches import ROWS_AT_ONCE, map_rows

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
VOCAB_SIZE = 50257

# ---------------------------------------------------------------- tokenizer

_TOKENIZERS: dict = {}


def default_tokenizer_path() -> str:
    """``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    d = os.environ.get("TOKENIZER_DIR")
    if not d:
        raise ValueError("pass tokenizer_path or set TOKENIZER_DIR")
    return os.path.join(d, DEFAULT_TOKENIZER_FILE)


def _tokenizer(path: str):
    tok = _TOKENIZERS.get(path)
    if tok is None:
        from tokenizers import Tokenizer

        # Spark runs a task on each core; threads of each worker's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tok = Tokenizer.from_file(path)
        _TOKENIZERS[path] = tok
    return tok


def encode_texts(texts: list, path: str) -> list:
    """Token ids of each text: no truncation, padding or added special tokens."""
    tok = _tokenizer(path)
    present = [t for t in texts if t is not None]
    encoded = iter(tok.encode_batch(present, add_special_tokens=False)) if present else iter(())
    return [None if t is None else next(encoded).ids for t in texts]


def encode_column(texts: pa.Array, path: str) -> pa.Array:
    """:func:`encode_texts` of an Arrow column, a few rows at a time."""
    return map_rows(lambda rows: encode_texts(rows, path), pa.list_(pa.int32()), texts)


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """``ARRAY<INT>`` token ids of ``text``, computed on Arrow batches.

    Marked non-deterministic so that filtering on the result does not
    evaluate the tokenizer a second time.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def _encode(texts: pa.Array) -> pa.Array:
        return encode_column(texts, tokenizer_path)

    return _encode.asNondeterministic()(text)


def tokenize_examples(df: DataFrame, tokenizer_path: str | None = None, text_col: str = "example") -> DataFrame:
    """Adds ``input_ids``, ``attention_mask`` (a 1 per id) and ``n_tokens``."""
    path = tokenizer_path or default_tokenizer_path()
    out = df.withColumn("input_ids", token_ids(F.col(text_col), path))
    return out.withColumns(
        {
            "attention_mask": F.array_repeat(F.lit(1), F.size("input_ids")),
            "n_tokens": F.size("input_ids").cast("int"),
        }
    )


# ------------------------------------------------------------------ scoring


def uniform_token_model(spark, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """A context-free model giving every id probability 1/V (perplexity V)."""
    return spark.range(vocab_size).select(
        F.col("id").cast("int").alias("token_id"), F.lit(-math.log(vocab_size)).alias("log_prob")
    )


def unigram_token_model(sequences: DataFrame, vocab_size: int = VOCAB_SIZE, alpha: float = 1.0) -> DataFrame:
    """Add-alpha unigram model fitted on the ids of ``sequences``.

    The result has one row for each id below ``vocab_size``; ids never seen
    get the smoothed floor.
    """
    counts = sequences.select(F.explode("input_ids").alias("token_id")).groupBy("token_id").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    denom = float(total) + alpha * vocab_size
    ids = sequences.sparkSession.range(vocab_size).select(F.col("id").cast("int").alias("token_id"))
    return ids.join(counts, "token_id", "left").select(
        "token_id", F.log((F.coalesce("count", F.lit(0)) + F.lit(alpha)) / F.lit(denom)).alias("log_prob")
    )


def score_with_token_model(seqs: DataFrame, model: DataFrame, unseen_log_prob: float | None = None, key: str = "seq_id") -> DataFrame:
    """``key, n_scored, nll`` under a context-free model; the first id is not scored.

    ``model`` has ``token_id, log_prob`` with one row per vocabulary id.  An
    id it lacks takes ``unseen_log_prob``, or fails the job if none is given.
    """
    scored = seqs.select(key, F.posexplode("input_ids").alias("pos", "token_id")).where(F.col("pos") >= 1)
    joined = scored.join(model, "token_id", "left")
    if unseen_log_prob is None:
        unseen = F.raise_error(F.concat(F.lit("the model has no token id "), F.col("token_id"))).cast("double")
    else:
        unseen = F.lit(unseen_log_prob)
    lp = F.coalesce("log_prob", unseen)
    sums = joined.groupBy(key).agg(F.count(F.lit(1)).alias("n"), (-F.sum(lp)).alias("nll"))
    return seqs.select(key).join(sums, key, "left").select(
        key,
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n_scored"),
        F.coalesce(F.col("nll"), F.lit(0.0)).cast("double").alias("nll"),
    )


def score_with_model(seqs: DataFrame, factory: Callable, key: str = "seq_id") -> DataFrame:
    """``key, n_scored, nll`` under any model with ``log_probs(ids)``.

    ``log_probs`` returns the log probability of ids[1:] given their
    prefixes.  The model is built once per Python worker.
    """
    holder: dict = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "m" not in holder:
            holder["m"] = factory()
        model = holder["m"]
        for b in batches:
            keys = b.column(0).to_pylist()
            nll, n = [], []
            for ids in b.column(1).to_pylist():
                lp = model.log_probs(ids) if len(ids) > 1 else []
                nll.append(-float(sum(lp)))
                n.append(len(ids) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(n, pa.int32()), pa.array(nll, pa.float64())],
                names=[key, "n_scored", "nll"],
            )

    return seqs.select(key, "input_ids").mapInArrow(run, f"{key} long, n_scored int, nll double")


def with_perplexity(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "perplexity",
        F.when(F.col("n_scored") > 0, F.exp(F.col("nll") / F.col("n_scored"))),
    )


def corpus_perplexity(scores: DataFrame) -> DataFrame:
    """Token-weighted perplexity: ``exp(sum nll / sum n_scored)``, one row."""
    return perplexity_of(
        scores.agg(
            F.count(F.lit(1)).alias("n_sequences"),
            F.coalesce(F.sum("n_scored"), F.lit(0)).cast("bigint").alias("n_tokens"),
            F.sum("nll").alias("nll"),
        )
    )


def perplexity_of(totals: DataFrame) -> DataFrame:
    """Mean loss and perplexity of summed ``n_sequences, n_tokens, nll``."""
    mean = F.try_divide(F.col("nll"), F.col("n_tokens").cast("double"))
    return totals.select("n_sequences", "n_tokens", mean.alias("mean_nll"), F.exp(mean).alias("perplexity"))


# --------------------------------------------------------------- generation


class CopyEditModel:
    """Baseline edit model: predicts that the passage stays as it was.

    It reads the BEFORE section of each prompt and answers with it,
    closed by the AFTER end tag; a useful floor for any trained model.
    """

    def generate(self, prompts: list[str]) -> list[str]:
        out = []
        for p in prompts:
            start = p.rfind("<BEFORE>\n")
            end = p.rfind("\n</BEFORE>")
            before = p[start + len("<BEFORE>\n") : end] if 0 <= start < end else ""
            out.append(before + "\n</AFTER>")
        return out


def cut_to_tokens(text: str, n_tokens: int, tokenizer_path: str) -> str:
    """The longest start of ``text``, in whole tokens, that encodes to at most ``n_tokens``."""
    while text:
        encoded = _tokenizer(tokenizer_path).encode(text, add_special_tokens=False)
        if len(encoded.ids) <= n_tokens:
            return text
        # A character may be several tokens: it goes with the first one that has no room.
        text = text[: min(encoded.offsets[n_tokens][0], len(text) - 1)] if n_tokens > 0 else ""
    return text


def generate_texts(
    prompts: DataFrame,
    factory: Callable,
    key_cols: list[str],
    batch_size: int = 8,
    carry: tuple[str, ...] = (),
    max_length: int | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Adds ``generated`` by calling the model on batches of ``prompt``.

    ``carry`` columns pass through unchanged beside the keys, so callers
    never need to join the generations back to their input.  Prompt and
    generated text have at most ``max_length`` tokens together; a prompt that
    leaves no room gets an empty text.
    """
    path = None if max_length is None else tokenizer_path or default_tokenizer_path()
    holder: dict = {}
    cols = [*key_cols, "prompt", *carry]
    schema = prompts.select(*cols).schema.add("generated", T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "m" not in holder:
            holder["m"] = factory()
        model = holder["m"]
        rows = batch_size * max(1, ROWS_AT_ONCE // batch_size)
        for b in (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows)):
            texts = b.column(len(key_cols)).to_pylist()
            gen: list = []
            for i in range(0, len(texts), batch_size):
                gen += model.generate(texts[i : i + batch_size])
            if path is not None:
                room = [max_length - len(ids) for ids in encode_texts(texts, path)]
                gen = [cut_to_tokens(g, n, path) for g, n in zip(gen, room)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(gen, pa.string())], names=[*cols, "generated"])

    return prompts.select(*cols).mapInArrow(run, schema)


def cut_at_stop_text(text: Column, stop: str = "</AFTER>") -> Column:
    """Text up to the first ``stop`` (dropped), with one trailing newline removed."""
    pos = F.instr(text, stop)
    head = F.when(pos > 0, F.substring(text, F.lit(1), pos - 1)).otherwise(text)
    return F.regexp_replace(head, "\\n\\z", "")
