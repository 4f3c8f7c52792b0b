"""Alignment of two tokenizers over the same texts, by coalescing byte intervals.

Tokens of both tokenizers are byte intervals of the text.  Sorted by start,
they fall into groups that break wherever a start reaches the running maximum
of the ends, which is where both tokenizers end a token; within a group the
tokens that share a byte are linked.

Neither tokenizer has a token that goes on past the end of a word, so a text
is aligned unit by unit (white space and the word after it) and each distinct
unit of a block of texts only once.  How often two tokens are linked in the
whole collection is counted by Spark; every block then asks for the counts of
the token pairs it has, so no task or broadcast holds all pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from editcorpus.session import ensure_checkpoint_dir

#: Characters of text that a block holds before it is closed; a longer text is a block of its own.
BLOCK_CHARS = 4_000_000
SPACE_AFTER_SPACE = re.compile(r"\s ")


class Units(NamedTuple):
    """Alignments of a list of units, one entry each; links are cut by ``link_stop``."""

    right: np.ndarray  # whether both tokenizers restore the unit; other units have no tokens
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]  # each group ends in a semicolon
    links: np.ndarray  # A and B id of each link
    link_stop: np.ndarray


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of tokens laid end to end on one byte axis.

    Takes the bytes of every A token and of every B token.  Returns the group
    of each A and each B token and the linked pairs as two arrays of token
    numbers.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    ends = np.concatenate([a_ends, b_ends])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks) - 1
    # The B tokens that share a byte with an A token follow one another.
    first = np.searchsorted(b_ends, starts[: len(a_ends)], "right")
    last = np.searchsorted(starts[len(a_ends) :], a_ends, "left")
    n = last - first
    a_link = np.repeat(np.arange(len(a_ends)), n)
    b_link = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    return group[: len(a_ends)], group[len(a_ends) :], a_link, b_link


class Aligner:
    """Aligns a byte-level BPE (A) with a SentencePiece BPE (B)."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self.a = Tokenizer.from_buffer(a_file)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=b_file)
        # Byte-level tokens show printable Latin-1 bytes as themselves and the others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)).difference(shown))
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(byte_of.get, token, repeat(0)))
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any(re.search(b"[^ ] ", p) for p in self.b_bytes):
            raise ValueError("a SentencePiece token goes on past the end of a word")
        self.shown = [f"{i}{end}" for end in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))]

    def align(self, units: list[str]) -> Units:
        """Align distinct units, each given without its first space."""
        a_ids = [e.ids for e in self.a.encode_batch_fast([f" {u}" for u in units], add_special_tokens=False)]
        # A text's last space is a token, though an empty string has none.
        b_ids = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(units, num_threads=1)]
        (a, a_len, a_size), (b, b_len, b_size) = _laid_out(a_ids, self.a_bytes), _laid_out(b_ids, self.b_bytes)
        texts = [f" {u}".encode() for u in units]
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        right = (a_size == size) & (b_size == size)
        if not right.all() or not b"".join(texts) == _joined(a, self.a_bytes) == _joined(b, self.b_bytes):
            right = np.array([t == _joined(x, self.a_bytes) == _joined(y, self.b_bytes) for t, x, y in zip(texts, a_ids, b_ids)], bool)
            a_ids, b_ids = ([ids if r else [] for ids, r in zip(found, right)] for found in (a_ids, b_ids))
            (a, a_len, _), (b, b_len, _) = _laid_out(a_ids, self.a_bytes), _laid_out(b_ids, self.b_bytes)

        a_group, b_group, a_link, b_link = coalesce(a_len, b_len)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
        a_stop, token_stop = np.cumsum(n_a), np.cumsum(n_a + n_b)
        group_stop = np.concatenate([[0], a_group + 1])[a_stop]
        # Each group's A tokens, then its B tokens; what follows a token tells whether it is the last of either.
        order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a_group, b_group])))
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
        n = len(self.shown) // 3
        shown = list(map(self.shown.__getitem__, np.concatenate([a + n * last_a, b + 2 * n * last_b])[order].tolist()))
        cuts = [0, *token_stop.tolist()]
        return Units(
            right, n_a, n_b, np.diff(group_stop, prepend=0), ["".join(shown[i:j]) for i, j in pairwise(cuts)],
            np.stack([a[a_link], b[b_link]], 1), np.searchsorted(a_link, a_stop),
        )


def _joined(ids: Iterable[int], token_bytes: list[bytes]) -> bytes:
    return b"".join(map(token_bytes.__getitem__, ids))


def _laid_out(ids: list[list[int]], token_bytes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, the bytes of each token and the bytes of each unit."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    sizes = np.fromiter(map(len, token_bytes), np.int64, len(token_bytes))[flat]
    stop = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
    return flat, sizes, np.diff(np.concatenate([[0], np.cumsum(sizes)])[stop], prepend=0)


def units_of(text: str) -> list[str]:
    """``text`` after a space, cut before each space that follows a visible character; units lack their first space."""
    words = text.split(" ")
    if text[0] != " " and not SPACE_AFTER_SPACE.search(text):
        return words
    units, open_ = [], False
    for word in words:
        if open_:
            units[-1] += f" {word}"
        else:
            units.append(word)
        open_ = not word or word[-1].isspace()
    return units


def align_block(aligner: Aligner, texts: list[str | None]) -> dict:
    """Digests by text, links by distinct unit, and how often each token pair of the block is linked."""
    index: defaultdict[str, int] = defaultdict(count().__next__)
    split = [units_of(t) if t else [] for t in texts]
    numbers = [np.fromiter(map(index.__getitem__, units), np.int64, len(units)) for units in split]
    units = aligner.align(list(index))
    numbers = [n if units.right[n].all() else n[:0] for n in numbers]
    n_links = np.diff(units.link_stop, prepend=0)
    sizes = np.stack([units.n_a, units.n_b, units.n_groups, n_links], 1)
    packed, link_pair = np.unique(units.links[:, 0] << 32 | units.links[:, 1], return_inverse=True)
    used = np.bincount(np.concatenate([np.zeros(0, np.int64), *numbers]), minlength=len(index))
    n = np.bincount(link_pair, np.repeat(used, n_links), len(packed))
    return {
        "docs": [
            (*sizes[n].sum(0).tolist(), _digest(map(units.groups.__getitem__, n.tolist())))
            for n in numbers
        ],
        "pairs": list(zip((packed >> 32).tolist(), (packed & 0xFFFFFFFF).tolist(), n.astype(np.int64).tolist())),
        # Little-endian: the pair of each link of each unit, where units end among the links, the units of each text, where texts end among them.
        "link_pair": link_pair.astype("<u4").tobytes(),
        "unit_stop": units.link_stop.astype("<u4").tobytes(),
        "doc_unit": b"".join(n.astype("<u4").tobytes() for n in numbers),
        "doc_stop": np.cumsum([len(n) for n in numbers]).astype("<u4").tobytes(),
    }


def _digest(groups: Iterable[str]) -> str:
    listed = "".join(groups)
    return hashlib.sha256(listed[:-1].encode()).hexdigest() if listed else ""


@lru_cache(1)
def _aligner(a_file: bytes, b_file: bytes) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(a_file, b_file)


def _aligned_blocks(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Blocks of texts as :func:`align_block` gives them, with ``doc_id`` and a number of their own."""
    with open(a_path, "rb") as a, open(b_path, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block bigint, doc_id array<{key}>, docs array<struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>>,"
        "pairs array<struct<a:int,b:int,n:bigint>>, link_pair binary, unit_stop binary, doc_unit binary, doc_stop binary"
    )

    types = to_arrow_schema(DataType.fromDDL(schema))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        aligner = _aligner(*files.value)
        number = TaskContext.get().partitionId() << 33

        def block(ids: list[pa.Array], texts: list[str | None]) -> pa.RecordBatch:
            nonlocal number
            number += 1
            found = align_block(aligner, texts)
            ids = pa.concat_arrays(ids)
            columns = [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
            columns += [pa.array([found[f.name]], f.type) for f in list(types)[2:]]
            return pa.RecordBatch.from_arrays(columns, names=types.names)

        ids, texts, size = [], [], 0
        for batch in batches:
            start = 0
            for i, text in enumerate(batch["text"]):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_CHARS:
                    yield block([*ids, batch["doc_id"][start : i + 1]], texts)
                    ids, texts, size, start = [], [], 0, i + 1
            ids.append(batch["doc_id"][start:])
        if texts:
            yield block(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(blocks, schema)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How the tokens of two tokenizers match in every text, and how usual their links are in all of ``docs``.

    Returns ``doc_id``, the numbers of A tokens, B tokens, groups and links,
    ``n_best`` (links whose pair is the most frequent one of its B token),
    ``count_sum`` (over links, how often their pair is linked in all texts) and
    ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2,b3``.  Texts that are
    null, empty or not restored by both tokenizers have no tokens.  Repeated
    rows count each for themselves; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = _aligned_blocks(docs, a_path, b_path).checkpoint()
    counts = blocks.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("pair.n").alias("n"))
    best = counts.groupBy("b").agg(F.max("n").alias("best"))
    counts = counts.join(best, "b").select("a", "b", "n", (F.col("n") == F.col("best")).alias("best"))

    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).select("block", "at", "pair.a", "pair.b")
    answered = asked.join(counts, ["a", "b"]).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("pair"))

    @F.arrow_udf("array<struct<n_best:bigint,count_sum:bigint>>")
    def by_doc(link_pair: pa.Array, unit_stop: pa.Array, doc_unit: pa.Array, doc_stop: pa.Array, n: pa.Array, best: pa.Array) -> pa.Array:
        def summed(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], stops]).astype(np.int64)])

        out = []
        for row in zip(link_pair, unit_stop, doc_unit, doc_stop, n, best):
            pair, units, unit, docs_ = (np.frombuffer(x.as_py(), "<u4") for x in row[:4])
            values = [x.values.to_numpy(zero_copy_only=False).astype(np.int64) if x.is_valid else np.zeros(0, np.int64) for x in row[4:]]
            count_sum, n_best = (summed(summed(v[pair], units)[unit], docs_).tolist() for v in values)
            out.append([{"n_best": b, "count_sum": c} for b, c in zip(n_best, count_sum)])
        return pa.array(out, pa.list_(pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])))

    links = by_doc("link_pair", "unit_stop", "doc_unit", "doc_stop", "pair.n", "pair.best")
    found = blocks.join(answered, "block", "left").select(F.explode(F.arrays_zip("doc_id", "docs", links.alias("links"))).alias("x"))
    return found.select("x.doc_id", "x.docs.n_a", "x.docs.n_b", "x.docs.n_groups", "x.docs.n_links", "x.links.n_best", "x.links.count_sum", "x.docs.groups_sha256")
