"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints within ``d`` bits must, when their bits are dealt into ``m``
groups with thresholds that add up to ``d - m + 1``, lie within the threshold
of at least one group.  Correlated bits share a group, and each fingerprint
gets the thresholds that give it the fewest candidates: -1 skips a crowded
group, 1 widens a sparse one.  Probes look up exact group values and the full
fingerprints are compared afterwards.

A fingerprint for which every choice is crowded sits in a dense cloud of near
copies.  Such fingerprints meet through the fingerprints that lie half-way
between them instead, which needs a fixed number of keys each and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editcorpus.operators.components import connected_components
from editcorpus.session import ensure_checkpoint_dir

BITS = 64
#: Group values held by more fingerprints than this are listed as crowded.
CROWDED = 64
#: No more crowded values than this are listed for each group.
MAX_CROWDED = 1 << 16
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A-Z are lower-cased, words end at ASCII white space and are joined by one
    space.  Each shingle, repeats included, is hashed with XXH64 (UTF-8, seed
    42); a bit is set if it is set in over half of the hashes.  A text of
    fewer words is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(map((1).__add__, map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = partial(xxhash.xxh64_digest, seed=42)
    last = ends[shingle_words - 1 :] or ends[-1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(last), BLOCK):
        hashes = b"".join([digest(joined[a:b]) for a, b in zip(starts[at : at + BLOCK], last[at : at + BLOCK])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of every document, as a BIGINT."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fp"))


def hex_fingerprint(fp: Column) -> Column:
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``(doc_id, fp, component_id)``, one row per input row;
    ``component_id`` is the smallest ``doc_id`` of the group.  Fingerprints
    link at ``max_distance`` or fewer differing bits.  Texts without words,
    null ones included, share fingerprint 0 and link like any other.  Rows
    without a ``doc_id`` take part; they never name a group, so a group of
    such rows alone has a null ``component_id``.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = fingerprints(docs, shingle_words).checkpoint()
    distinct = printed.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    components = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    labelled = distinct.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_doc", F.coalesce("component", "fp").alias("component")
    )
    # Only fingerprints with a link need the smallest document of their component.
    names = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = labelled.join(names, "component").select("fp", "component_id")
    return printed.join(named, "fp").select("doc_id", "fp", "component_id")


def fingerprint_links(distinct: DataFrame, max_distance: int = 2, n_groups: int = 3) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Every returned pair is within the distance, and fingerprints within the
    distance are always connected, directly or through others.
    """
    groups = bit_groups(distinct, n_groups)
    index = distinct.select("fp", F.posexplode(_group_values(groups)(F.col("fp"))).alias("part", "value"))
    # Counts of crowded values: at most MAX_CROWDED rows for each group reach the driver.
    n_distinct = distinct.count()
    floor = max(CROWDED, n_distinct // MAX_CROWDED)
    crowded = index.groupBy("part", "value").count().where(F.col("count") > floor).toPandas()
    known = [
        crowded[crowded["part"] == k].sort_values("value")[["value", "count"]].to_numpy(np.int64) for k in range(n_groups)
    ]
    shared = distinct.sparkSession.sparkContext.broadcast((groups, known, n_distinct))
    low, high = _masks(BITS, max_distance // 2), _masks(BITS, (max_distance + 1) // 2)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, known, n = shared.value
        for batch in batches:
            fps = batch["fp"].to_numpy(np.int64)
            values = group_values(fps, groups)
            thresholds, cost = allocate(values, groups, known, n, max_distance, len(low) + len(high))
            dense = np.isinf(cost)
            for k in range(n_groups):
                for t in range(max_distance + 1):
                    own = ~dense & (thresholds[:, k] == t)
                    if own.any():
                        keys = values[own, k][:, None] ^ _masks(len(groups[k]), t)[None, :]
                        yield _rows(fps[own], keys, k)
            for part, masks in ((-1, low), (-2, high)):
                if dense.any():
                    yield _rows(fps[dense], fps[dense][:, None] ^ masks[None, :], part)

    probes = distinct.mapInPandas(probe, "fp long, part int, value long").checkpoint()
    found = (
        probes.where("part >= 0")
        .withColumnRenamed("fp", "a")
        .join(index.withColumnRenamed("fp", "b"), ["part", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )
    # Half-way keys: whoever reaches a key in the smaller radius is within the
    # distance of all who reach it in the larger one, so two stars join them.
    halfway = probes.where("part < 0")
    ends = halfway.groupBy("value").agg(
        F.min(F.when(F.col("part") == -1, F.col("fp"))).alias("near"),
        F.min(F.when(F.col("part") == -2, F.col("fp"))).alias("far"),
    )
    stars = halfway.join(ends, "value").select(
        F.col("fp").alias("a"), F.when(F.col("part") == -1, F.col("far")).otherwise(F.col("near")).alias("b")
    )
    return found.union(stars.where("a <> b")).distinct()


def _rows(fps: np.ndarray, keys: np.ndarray, part: int) -> pd.DataFrame:
    return pd.DataFrame({"fp": np.repeat(fps, keys.shape[1]), "part": np.int32(part), "value": keys.ravel()})


def _masks(width: int, radius: int) -> np.ndarray:
    """All numbers of ``width`` bits with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return np.array(masks, np.uint64).view(np.int64)


def bit_groups(distinct: DataFrame, n_groups: int) -> list[list[int]]:
    """Deal the bits into groups of nearly equal size, correlated bits together."""

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch["fp"].to_numpy(np.int64)).astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    cells = distinct.select("fp").mapInPandas(together, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # one row for each pair of bits
        both[cell] = n
    both = both.reshape(BITS, BITS) / max(1, distinct.count())
    share = both.diagonal()
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    related = np.abs((both - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for k in range(n_groups):
        size = len(left) // (n_groups - k)
        group = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _bits(fps: np.ndarray) -> np.ndarray:
    """Bit ``b`` of each number in column ``b``."""
    return np.unpackbits(np.ascontiguousarray(fps).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_values(fps: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """The value of each bit group, one column for each group."""
    bits = _bits(fps).astype(np.int64)
    return np.stack([bits[:, g] @ (1 << np.arange(len(g), dtype=np.int64)) for g in groups], axis=1)


def _group_values(groups: list[list[int]]):
    """The same as a column function of built-in bit operations."""

    def values(fp: Column) -> Column:
        return F.array(
            *[
                sum((F.shiftleft(F.shiftrightunsigned(fp, b).bitwiseAND(1), i) for i, b in enumerate(g)), F.lit(0).cast("long"))
                for g in groups
            ]
        )

    return values


def allocate(
    values: np.ndarray, groups: list[list[int]], known: list[np.ndarray], n: int, max_distance: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds for each fingerprint and group, and their estimated cost in probes and candidates.

    The estimate for a group value is its count if it is listed in ``known``,
    otherwise what evenly spread values would give.  Dynamic programming over
    the groups finds the cheapest thresholds of at least -1 that add up to
    ``max_distance - len(groups) + 1``.  A cost over ``limit`` is infinite.
    """
    rows, m = values.shape
    cost = np.full((m, max_distance + 2, rows), np.inf)  # by group and threshold + 1
    cost[:, 0] = 0
    for k, group in enumerate(groups):
        for t in range(max_distance + 1):
            masks = _masks(len(group), t)
            if len(masks) > limit:  # too many probes whatever they find
                break
            keys = values[:, k][:, None] ^ masks[None, :]
            crowd = np.full(keys.shape, n / 2.0 ** len(group))
            if len(known[k]):
                at = np.minimum(np.searchsorted(known[k][:, 0], keys), len(known[k]) - 1)
                crowd = np.where(known[k][at, 0] == keys, known[k][at, 1], crowd)
            cost[k, t + 1] = keys.shape[1] + crowd.sum(axis=1)
    # Sums of thresholds + 1 run from 0 to max_distance + 1.
    total = max_distance + 1
    best = np.full((total + 1, rows), np.inf)
    best[0] = 0
    chosen = np.zeros((m, total + 1, rows), np.int64)
    for k in range(m):
        after = np.full_like(best, np.inf)
        for s in range(total + 1):
            for t in range(min(s, max_distance + 1) + 1):
                way = best[s - t] + cost[k, t]
                better = way < after[s]
                after[s][better] = way[better]
                chosen[k, s][better] = t
        best = after
    thresholds, left = np.zeros((rows, m), np.int64), np.full(rows, total)
    for k in reversed(range(m)):
        t = chosen[k, left, np.arange(rows)]
        thresholds[:, k], left = t - 1, left - t
    return thresholds, np.where(best[total] > limit, np.inf, best[total])


def keep_first(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group, all columns kept: the one with the smallest ``doc_id``.

    Of several rows with that id any one stays.  Rows without a ``doc_id``
    cannot be told apart afterwards and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.select(F.struct("*").alias("_doc")).join(first, F.col("_doc.doc_id") == F.col("_first"))
    nth = F.row_number().over(Window.partitionBy("_first").orderBy(F.lit(1)))
    one = kept.withColumn("_nth", nth).where("_nth = 1").select("_doc.*")
    return one.union(docs.where("doc_id IS NULL"))
