"""Removal of text that repeats anywhere in a collection, byte by byte.

Names stand for strings: equal names mean equal strings.  Bytes are named
first, then triples of names, and so on, until a name covers a whole window of
``WINDOW`` bytes; sorted names then show repeated windows side by side.

Naming every window of a large collection would shuffle many times its size.
So each window is first known by the triple name of ``SEED`` bytes that is
smallest inside it.  Equal windows have equal seeds at equal places, so a
window whose seed is unique in the collection is unique, and only the windows
of repeated seeds are named in full and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of a repeat, and of the names that seeds are chosen from, in bytes.
WINDOW, SEED = 200, 81
#: Windows read at once from a long text.
CHUNK = 1 << 19
#: Seeds found more often than this are compared window by window across tasks.
CROWDED = 50_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _triples(names: np.ndarray, middle: int, last: int) -> np.ndarray:
    """Names of the strings that three names cover together, ``middle`` and ``last`` places apart."""
    n = len(names) - last
    mixed = names[:n] * _FACTORS[0]
    mixed += names[middle : middle + n]
    mixed *= _FACTORS[1]
    mixed ^= mixed >> np.uint64(31)
    mixed += names[last:]
    mixed *= _FACTORS[2]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def seed_names(data: np.ndarray) -> np.ndarray:
    """Names of all strings of ``SEED`` bytes."""
    names = data.astype(np.uint64) + np.uint64(1)
    for size in (1, 3, 9, 27):
        names = _triples(names, size, 2 * size)
    return names


def window_names(data: np.ndarray) -> np.ndarray:
    """Names of all strings of ``WINDOW`` bytes."""
    return _triples(seed_names(data), (WINDOW - SEED + 1) // 2, WINDOW - SEED)


def find_seeds(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Seed, first and last start of the windows that have it, in runs of windows with the same one."""
    reach = WINDOW - SEED + 1
    index = np.uint64(2 * CHUNK - 1)
    for at in range(0, max(0, len(data) - WINDOW + 1), CHUNK):
        names = seed_names(np.frombuffer(data, np.uint8, min(CHUNK + WINDOW - 1, len(data) - at), at))
        # The place in the low bits makes the smallest name tell where it is; of equal ones the first counts.
        low = (names & ~index) | np.arange(len(names), dtype=np.uint64)
        size = 1
        while 2 * size <= reach:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        low = np.minimum(low[: len(low) - (reach - size)], low[reach - size :])
        place = (low & index).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        yield names[place[first]].view(np.int64), first + at, last + at


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes outside of all ``spans``, the number removed and of maximal removed runs."""
    kept, end, removed, runs = [], 0, 0, 0
    at = None
    for a, b in sorted(spans):
        if at is None or a > end:
            kept.append(data[end:a])
            runs, at = runs + 1, a
            removed += b - a
        else:
            removed += max(0, b - end)
        end = max(end, b)
    return b"".join([*kept, data[end:]]), removed, runs


def _repeated(names: np.ndarray) -> np.ndarray:
    """Whether each name occurs more than once, by comparing neighbours in sorted order."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    found = np.zeros(len(names), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated windows among ``rows``, which hold all windows of their seeds."""
    counts = (rows["last"] - rows["first"] + 1).to_numpy()
    sizes = rows["bytes"].str.len().to_numpy()
    row = np.repeat(np.arange(len(rows)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    names = window_names(np.frombuffer(b"".join(rows["bytes"]), np.uint8))[(np.cumsum(sizes) - sizes)[row] + nth]
    found = _repeated(names)
    edge = np.diff(np.concatenate([[0], found, [0]])) != 0
    edge[1:-1] |= found[1:] & (row[1:] != row[:-1]) & found[:-1]
    starts = np.flatnonzero(found & edge[:-1])
    ends = np.flatnonzero(found & (np.append(row[1:] != row[:-1], True) | ~np.append(found[1:], False)))
    first = rows["first"].to_numpy()
    return pd.DataFrame({"key": rows["key"].to_numpy()[row[starts]], "start": first[row[starts]] + nth[starts], "end": first[row[ends]] + nth[ends] + WINDOW})


def _distinct(parts: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int, int, int]]:
    """Name, first and last start, and number of the windows of one document.

    ``parts`` has the first start and the names of stretches of windows.  Each
    name comes once, however often the document repeats it; what it repeats
    comes as whole stretches besides, under one of their names.
    """
    if parts:
        starts = np.concatenate([first + np.arange(len(names)) for first, names in parts])
        order = np.argsort(starts, kind="stable")
        starts, names = starts[order], np.concatenate([names for _, names in parts])[order]
        each, at, inverse, n = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        yield from zip(each.tolist(), starts[at].tolist(), starts[at].tolist(), n.tolist())
        twice = np.flatnonzero(n[inverse] > 1)
        if len(twice):
            breaks = np.flatnonzero(np.diff(starts[twice]) != 1) + 1
            for run in np.split(twice, breaks):
                yield int(names[run[0]]), int(starts[run[0]]), int(starts[run[-1]]), 2


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row; ``kept`` is binary.

    Every byte goes that lies in a string of ``WINDOW`` UTF-8 bytes which also
    starts anywhere else, in the same document or another, overlaps included.
    All copies go, and what repeats is judged on the input.  Strings never
    cross documents; null texts are empty.  A repeated row is another
    document.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"))

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for seed, first, last in find_seeds(text.encode("utf-8", "replace")):
                    yield pd.DataFrame({"seed": seed, "key": key, "first": first, "last": last})

    found = keyed.select("key", "text").mapInPandas(_grouped(seeds), "seed long, key long, first int, last int")
    often = found.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = found.join(often, "seed").groupBy("key").agg(F.collect_set(F.struct("seed", "n", "first", "last")).alias("places"))

    def located(chosen) -> DataFrame:
        """The windows of the chosen places.  All columns of ``keyed`` go along, so that its shuffle is used again."""
        own = places.select("key", F.filter("places", chosen).alias("places")).where(F.size("places") > 0)
        return keyed.join(own, "key").mapInPandas(windows, "name long, key long, first int, last int, bytes binary, n int")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, places in zip(batch["key"], batch["text"], batch["places"]):
                data = text.encode("utf-8", "replace")
                crowded = []
                for p in places:
                    part = data[p["first"] : p["last"] + WINDOW]
                    if p["n"] <= CROWDED:
                        rows.append((p["seed"], key, p["first"], p["last"], part, 1))
                    else:
                        crowded.append((p["first"], window_names(np.frombuffer(part, np.uint8)).view(np.int64)))
                rows += [(name, key, first, last, None, n) for name, first, last, n in _distinct(crowded)]
            yield pd.DataFrame(rows, columns=["name", "key", "first", "last", "bytes", "n"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:  # sorted by seed: the last seed of a batch may go on in the next
            cut = int(np.searchsorted(batch["name"].to_numpy(), batch["name"].iloc[-1]))
            if cut or (waiting and waiting[-1]["name"].iloc[-1] != batch["name"].iloc[0]):
                yield _compare(pd.concat([*waiting, batch.iloc[:cut]]))
                waiting = []
            waiting.append(batch.iloc[cut:])
        if waiting:
            yield _compare(pd.concat(waiting))

    usual = located(lambda p: p["n"] <= CROWDED).repartition("name").sortWithinPartitions("name")
    spans = usual.mapInPandas(compare, "key long, start int, end int")
    single = located(lambda p: p["n"] > CROWDED).select("name", "key", "first", "last", "n")
    common = single.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1").select("name")
    spans = spans.union(single.join(common, "name").select("key", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data = text.encode("utf-8", "replace")
            kept, removed, runs = remove_spans(data, [(s["start"], s["end"]) for s in own] if own is not None else [])
            rows.append((len(data), removed, runs, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    own = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return keyed.join(own, "key", "left").withColumn("cut", cut("text", "spans")).select("doc_id", "cut.*")


def _grouped(per_text):
    """Joins the many small frames of one batch to few large ones."""

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for part in per_text(batches):
            parts.append(part)
            size += len(part)
            if size > 100_000:
                yield pd.concat(parts)
                parts, size = [], 0
        if parts:
            yield pd.concat(parts)

    return joined
