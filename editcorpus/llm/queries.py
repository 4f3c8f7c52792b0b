"""Ready-to-run jobs over a folder of Parquet tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editcorpus.llm import (
    alignment,
    collocations,
    imatch,
    main_text,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
    repetition,
    simhash,
    toxicity,
)
from editcorpus.llm.labels import fold


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target", (F.col("_mix.copies") * F.col("_mix.size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", simhash.hex_fingerprint(F.col("fp")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = pii.personal_spans(_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*pii.BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer())


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences"
    )


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.train(docs, labels.where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def fingerprinted_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return imatch.fingerprint_edits(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the text that repeats."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_phrases(_table(spark, tables_dir, "documents"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's repetition, and whether the quality rules keep it."""
    return repetition.judge_repetition(_table(spark, tables_dir, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "line_share", "ngram_shares"
    )


def aligned_tokenizers(spark: SparkSession, tables_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece BPE match in every document."""
    a, b = a_file or default_tokenizer("byte_bpe_50k.json"), b_file or default_tokenizer("piece_bpe_32k.model")
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"), a, b)
