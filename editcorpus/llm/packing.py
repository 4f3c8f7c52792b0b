"""Pack token pieces into fixed-length sequences by planning over a length histogram.

Best-fit packing only depends on how many pieces have each length, and there
are at most as many lengths as a sequence has tokens.  The plan is made from
those counts alone; pieces then take its slots by their rank within their
length.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from editcorpus.session import ensure_checkpoint_dir

#: Words after which a Python worker forgets those that its latest texts don't have.
CACHED_WORDS = 200_000
#: Characters of the longest word that is remembered: without spaces, a "word" can be a whole text.
CACHED_LENGTH = 40
#: New words that are encoded as one text.
JOINED_WORDS = 5_000
#: Bytes of texts that are encoded together, about.
TOGETHER = 2 << 20
#: Latin-1 letters. Later ones may be normalised to a letter and a combining mark, which joins the punctuation.
LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
#: Parts in which the pieces of one length are ranked.
PARTS = 256


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, remembering those of recent words.

    For tokenizers that ignore case, drop the white space they split at and end
    a word's letters at punctuation other than an apostrophe: a text's ids are
    then those of its words and marks in turn.
    """

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: By id, whether a token ends a word; never true for tokenizers that don't mark it.
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        #: Texts that are one token whatever surrounds them.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        marks = set(string.punctuation).difference("'", *self.added)
        self.marked = f"([{LETTERS}])([{re.escape(''.join(sorted(marks)))}])"
        self.plain = self._plain_tokenizer()
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _plain_tokenizer(self) -> Tokenizer | None:
        """The model without normalisation and patterns, if those leave words of plain letters as they are."""
        letters, full = string.ascii_lowercase, self.tokenizer
        normal = full.normalizer.normalize_str(letters) if full.normalizer else letters
        if not full.pre_tokenizer or full.pre_tokenizer.pre_tokenize_str(normal) != [(letters, (0, len(letters)))]:
            return None
        if any(token.isalpha() for token in self.added):
            return None
        plain = Tokenizer(full.model)
        plain.pre_tokenizer = WhitespaceSplit()
        return plain

    @property
    def known(self) -> list[str]:
        """The words that are remembered."""
        return self.words.to_pylist()

    def encode_letters(self, tokenizer: Tokenizer, words: list[str]) -> dict[str, bytes]:
        """The ids of words of letters alone: encoded as one text and told apart by their last tokens."""
        joined = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        ids = ids.tobytes()
        return {w: ids[start:end] for w, start, end in zip(words, [0, *ends], ends)} if len(ends) == len(words) else {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of these different words."""
        letters = [w for w in words if w.isalpha() and (w.isascii() or max(w) <= "\xff")] if self.ends_word.any() else []
        plain = {w for w in letters if w.isascii() and w.islower()} if self.plain else set()
        found = {}
        for tokenizer, group in (self.plain, list(plain)), (self.tokenizer, [w for w in letters if w not in plain]):
            for at in range(0, len(group), JOINED_WORDS):
                found.update(self.encode_letters(tokenizer, group[at : at + JOINED_WORDS]))
        others = [w for w in words if w not in found]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, encoded))
        return [found[w] for w in words]

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each of these different words, which are remembered."""
        at = pc.index_in(words, self.words)
        new = words.filter(at.is_null())
        encoded = pa.array(self.encode_words(new.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        places = pa.array(np.arange(len(self.words), len(self.words) + len(new)), at.type)
        known, ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, encoded])
        found = ids.take(pc.replace_with_mask(at, at.is_null(), places))
        if len(known) > CACHED_WORDS:
            known, ids = words, found
        short = pc.less_equal(pc.utf8_length(known), CACHED_LENGTH)
        self.words, self.ids = known.filter(short), ids.filter(short)
        return found

    def fold(self, text: str) -> str:
        """``text`` on one line, in lower case where that depends on no neighbours and makes no added token."""
        with suppress(UnicodeEncodeError):
            text.encode("latin-1")
            lower = text.lower()
            text = text if any(token in lower for token in self.added) else lower
        return text.replace("\n", " ")

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a null one has none."""
        folded = pa.array([self.fold(text or "") for text in texts.to_pylist()], pa.large_string())
        words = pc.split_pattern(pc.replace_substring_regex(folded, self.marked, r"\1 \2"), " ")
        distinct = words.values.dictionary_encode()
        ids = self.look_up(distinct.dictionary).take(distinct.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type))

    def encode(self, text: str) -> bytes:
        return self.encode_texts(pa.array([text]))[0].as_py()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of some ``TOGETHER`` bytes: encoding takes several times the memory of its texts."""
    rows = max(1, batch.num_rows * TOGETHER // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


@lru_cache(1)
def _encoder(tokenizer: bytes) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks find its words."""
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every document's tokens, cut at ``length``.

    ``end_id`` ends each document, so a null or empty text has one token.
    The tokenizer file is read here and sent to the tasks.
    """
    with open(tokenizer_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    key = docs.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {key}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        encoder = _encoder(shared.value)
        for batch in (part for whole in batches for part in _parts(whole)):
            rows = []
            for row, encoded in enumerate(encoder.encode_texts(batch["text"])):
                ids = encoded.as_py() + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch["doc_id"].take(pa.array(row)), pa.array(numbers[0], pa.int32()), *map(pa.array, numbers[1:])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, out)


def plan_slots(counts: dict[int, int], length: int = 4096) -> pd.DataFrame:
    """Best-fit decreasing over ``counts`` of pieces by length.

    Each row gives ``n`` pieces of length ``size``, from rank ``rank`` on, a
    place: ``each`` of them in every sequence from ``sequence`` on, the first
    at ``offset``.
    """
    rooms: list[int] = []  # free lengths that some open sequence has, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # by free length: first sequence and number of sequences
    used, slots = 0, []

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in open_:
                insort(rooms, room)
                open_[room] = []
            open_[room].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, first, n = length, used, -(-left // (length // size))
                used += n
            each = room // size
            full = min(n, left // each)
            if full:
                slots.append((size, rank, full * each, each, first, length - room))
                put(room - each * size, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n:
                if left:  # fewer pieces are left than the next sequence can take
                    slots.append((size, rank, left, left, first + full, length - room))
                    put(room - left * size, first + full, 1)
                    full, left = full + 1, 0
                put(room, first + full, n - full)
    return pd.DataFrame(slots, columns=["size", "rank", "n", "each", "sequence", "offset"], dtype="int64")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Returns the columns of :func:`token_pieces` and the place.  Repeated rows
    are packed each for itself; a null ``doc_id`` is kept; other columns are
    ignored; an empty table gives none.  The plan holds at most a few rows for
    each pair of lengths, whatever the number of documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, length, end_id).checkpoint()
    counts = {int(n): int(k) for n, k in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_slots(counts, length))

    # Ranks within a length, a frequent one in parts that follow one another.
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    sizes = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = parted.withColumn("rank", within - 1).join(starts, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        slots = plan.value
        order = slots.sort_values(["size", "rank"])
        wide = int(order["rank"].max()) + int(order["n"].max()) + 1
        at = np.searchsorted((order["size"] * wide + order["rank"]).to_numpy(), (sizes * wide + ranks).to_numpy(), "right") - 1
        slot = order.iloc[at].reset_index(drop=True)
        nth = ranks.to_numpy() - slot["rank"]
        return pd.DataFrame({"sequence_id": slot["sequence"] + nth // slot["each"], "offset": slot["offset"] + nth % slot["each"] * sizes.to_numpy()})

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.sequence_id", "place.offset")
