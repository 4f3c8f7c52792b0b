"""Phrases whose words belong together, mined shard by shard and then counted exactly.

A phrase with ``min_count`` occurrences in all texts has at least its share of
them, ``min_count / shards``, in some shard.  So every shard is mined for the
phrases that reach that lower support, the finds of all shards are united, and
only they are counted in all texts.  ``min_count`` doesn't grow with the
collection, so neither does the number of shards: a shard is a fixed part of
the tasks, and its counts are added up by Spark.

Mining works on hashes and goes from short phrases to long ones, as a
phrase is frequent only if its parts are.  What was found is kept in a bitmap
of fixed size; whatever else falls on its bits is counted too and then dropped,
so hashes never change the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from editcorpus.session import ensure_checkpoint_dir

#: Bits of the filter for phrases that are frequent in some shard, a power of two.
FILTER_BITS = 1 << 27
#: Characters of text for each range of hashes that one task mines; twice as many words and word pairs are sent at most.
PART_CHARS = 1 << 25
#: Characters of text that are read together; a longer text is read alone.
BLOCK_CHARS = 4_000_000
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
TO_PIECES = bytes.maketrans(SEPARATORS + b"\t", b"." * len(SEPARATORS) + b" ")
NO_LANGUAGE = "und"


class Block:
    """The words of some texts of one language, with a gap after every piece."""

    def __init__(self, lang: str, texts: list[str]):
        self.lang = lang
        number: defaultdict[bytes, int] = defaultdict(count().__next__)
        assert number[b"."] == 0  # a full stop is no part of a word and stands for the gaps
        tokens = b".".join(t.encode().lower() for t in texts).translate(TO_PIECES).replace(b".", b" . ").split()
        self.ids = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
        self.words = list(number)
        seed = xxh64_intdigest(lang.encode())
        hashes = np.fromiter((xxh64_intdigest(w, seed) for w in self.words), np.uint64, len(self.words))
        self.hashes = hashes[self.ids]

    def phrases(self, max_words: int, found: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of words, starts and hashes of the phrases whose parts are all in the filter ``found``."""
        starts = np.flatnonzero(self.ids)
        hashes = self.hashes[starts]
        yield 1, starts, hashes
        for n in range(2, max_words + 1):
            if found is not None:
                passed = in_filter(found, hashes)
                starts, hashes = starts[passed], hashes[passed]
            # A phrase starts where a part is followed by the next one.
            joined = np.flatnonzero(np.diff(starts) == 1)
            starts = starts[joined]
            hashes = hashes[joined] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[starts + n - 1]
            hashes ^= hashes >> np.uint64(31)
            yield n, starts, hashes

    def counted(self, n: int, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The phrases of ``n`` words at ``starts``, told apart by their words, how often each occurs there, and which start shows it."""
        codes = self.ids[starts]
        for k in range(1, n):
            codes = np.unique(codes, return_inverse=True)[1] * len(self.words) + self.ids[starts + k]
        _, first, counts = np.unique(codes, return_index=True, return_counts=True)
        words = pa.array(self.words, pa.binary())
        parts = [words.take(pa.array(self.ids[starts[first] + k])) for k in range(n)]
        return pc.binary_join_element_wise(*parts, b" "), counts, first


def in_filter(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit that the leading digits of each hash name is set in ``found``, which has a power of two bits."""
    at = hashes >> np.uint64(65 - (8 * len(found)).bit_length())
    return (found[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    waiting: defaultdict[str, list[str]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), (t.as_py() for t in batch["text"])):
            if text:
                waiting[lang].append(text)
                size += len(text)
            if size >= BLOCK_CHARS:
                yield from (Block(*x) for x in waiting.items())
                waiting.clear()
                size = 0
    yield from (Block(*x) for x in waiting.items())


def _mined(docs: DataFrame, sizes: tuple[int, ...], shards: int, support: int, parts: int, found: np.ndarray | None) -> np.ndarray:
    """Filter of the phrases of ``sizes`` words that reach ``support`` in a shard, added to ``found``.

    Tasks send the hashes of each of ``parts`` ranges as one array of 32-bit
    numbers, the digits after those that name the range.
    """
    shared = docs.sparkSession.sparkContext.broadcast(found)
    digits = parts.bit_length() - 1
    bits = FILTER_BITS // parts

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for block in _blocks(batches):
            hashes = np.concatenate([h for n, _, h in block.phrases(max(sizes), shared.value) if n in sizes])
            short, counts = np.unique(hashes >> np.uint64(32 - digits), return_counts=True)
            short = np.repeat(short, np.minimum(counts, support))  # more are not needed to see that it is frequent
            cuts = np.searchsorted(short, np.arange(1, parts, dtype=np.uint64) << np.uint64(32))
            sent = [x.astype("<u4").tobytes() for x in np.split(short, cuts)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "shard": pa.array([shard] * parts, pa.int32()), "hashes": sent})

    def mine(sent: pd.DataFrame) -> pd.DataFrame:
        filled = np.zeros(bits, bool)
        for _, own in sent.groupby("shard")["hashes"]:
            hashes, counts = np.unique(np.frombuffer(b"".join(own), "<u4"), return_counts=True)
            filled[hashes[counts >= support] // np.uint32((1 << 32) // bits)] = True
        return pd.DataFrame({"part": sent["part"][:1], "bits": [np.packbits(filled, bitorder="little").tobytes()]})

    mined = docs.mapInArrow(send, "part int, shard int, hashes binary").groupBy("part").applyInPandas(mine, "part int, bits binary")
    out = np.zeros(FILTER_BITS // 8, np.uint8) if found is None else found.copy()
    for part, own in mined.toLocalIterator():
        out[part * bits // 8 : (part + 1) * bits // 8] |= np.frombuffer(own, np.uint8)
    return out


def count_phrases(docs: DataFrame, min_count: int = 10, max_words: int = 3, shards: int = 2) -> DataFrame:
    """``(lang, words, phrase, n)``: every phrase of up to ``max_words`` words that occurs ``min_count`` times in its language.

    The row with 0 words has the number of all words of the language.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    support = -(-min_count // shards)
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = min(1 << (size // PART_CHARS).bit_length(), FILTER_BITS // 8)
    found = _mined(texts, (1, 2), shards, support, parts, None)
    for n in range(3, max_words + 1):
        found = _mined(texts, (n,), shards, support, parts, found)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            rows = [(0, block.lang, 0, _packed(pa.array([b""]), np.array([np.count_nonzero(block.ids)])))]
            for n, starts, hashes in block.phrases(max_words, shared.value):
                passed = in_filter(shared.value, hashes)
                phrases, counts, first = block.counted(n, starts[passed])
                part = hashes[passed][first] >> np.uint64(32) >> np.uint64(33 - parts.bit_length())
                order = np.argsort(part, kind="stable")
                phrases, counts = phrases.take(pa.array(order)), counts[order]
                cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64)).tolist()
                rows += [(k, block.lang, n, _packed(phrases[i:j], counts[i:j])) for k, (i, j) in enumerate(pairwise(cuts)) if i < j]
            yield pa.RecordBatch.from_pydict(dict(zip(("part", "lang", "words", "phrases"), map(list, zip(*rows)))), sent)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (lang, words), own in rows.groupby(["lang", "words"])["phrases"]:
            counts = pa.concat_tables(map(_unpacked, own)).group_by("phrase").aggregate([("n", "sum")])
            if words:
                counts = counts.filter(pc.field("n_sum") >= min_count)
            phrases = counts["phrase"].cast(pa.string()).to_pandas()
            out.append(pd.DataFrame({"phrase": phrases, "n": counts["n_sum"].to_numpy(), "lang": lang, "words": words}))
        return pd.concat(out)[["lang", "words", "phrase", "n"]]

    sent = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("words", pa.int32()), ("phrases", pa.binary())])
    counts = texts.mapInArrow(send, "part int, lang string, words int, phrases binary")
    return counts.groupBy("part").applyInPandas(add_up, "lang string, words int, phrase string, n long").checkpoint()


def _packed(phrases: pa.Array, counts: np.ndarray) -> bytes:
    """Phrases and their counts in few bytes; no phrase has a line break."""
    listed = b"\n".join(phrases.to_pylist())
    return zstandard.compress(np.array([len(counts), *counts], "<u4").tobytes() + listed, 1)


def _unpacked(packed: bytes) -> pa.Table:
    data = zstandard.decompress(packed)
    end = 4 + 4 * int.from_bytes(data[:4], "little")
    return pa.table({"phrase": pa.array(data[end:].split(b"\n"), pa.binary()), "n": np.frombuffer(data[4:end], "<u4").astype(np.int64)})


def mine_phrases(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, top: int = 2000, max_covered: int = 50, shards: int = 2
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than their counts suggest.

    Letters A-Z are lower-cased; phrases don't cross punctuation or line
    breaks.  A phrase's score is that of its weakest cut into two parts, which
    occur ``l`` and ``r`` times: a million times ``a * a / (l * r)``, rounded
    down.  A phrase of which ``max_covered`` percent stand inside one longer
    phrase is left out.  Null texts are empty and texts without a language
    count as ``und``; repeated rows count each; other columns are ignored.
    """
    counts = count_phrases(docs, min_count, max_words, shards)
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    def joined(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    size = F.size("parts")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: joined(i, n))))
    covered = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(covered, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {int(max_covered)} * a"))

    cuts = own.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, size).alias("right"))
    parts = counts.where("words > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    a, l, r = (f"CAST({c} AS DECIMAL(15, 0))" for c in "alr")
    cuts = cuts.withColumn("score", F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * {a} * {a}) DIV ({l} * {r})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
