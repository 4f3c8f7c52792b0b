"""Reproducible keyed hashes for sampling, shuffling and splitting.

``stable_hash(seed, k1, k2, ...)`` is the first 15 hex digits of
``md5('<seed>:<k1>:<k2>...')`` read as a BIGINT (a 60-bit non-negative
value).  It depends only on the seed and the key values, never on
partitioning or input order, and any SQL engine with ``md5`` can
recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def stable_hash(seed: int, *keys: Column | str) -> Column:
    cols = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *cols))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_threshold(fraction: float) -> int:
    """Hash value below which a row falls into a share ``fraction`` of keys."""
    return int(fraction * (1 << HASH_BITS))
