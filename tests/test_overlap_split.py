"""Training and test records share no page and no longer line."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from editcorpus import jobs
from editcorpus.operators.splits import split_without_overlap


def check(records: list, split: dict, test_size: float, min_len: int) -> None:
    """Groups are exactly the components of pages and lines, and as many fit into the test set as can."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in records:
        for line in {s.strip() for s in [*r.before.splitlines(), *r.after.splitlines()]}:
            if len(line) >= min_len:
                parent[root(line)] = root(r.page_id)
    smallest: dict = {}
    for r in sorted(records, key=lambda r: r.page_id):
        smallest.setdefault(root(r.page_id), r.page_id)
    sizes: dict = defaultdict(int)
    sides: dict = {}
    for r in records:
        own = split[r.record_id]
        assert own.group_id == smallest[root(r.page_id)]
        sizes[own.group_id] += 1
        assert sides.setdefault(own.group_id, own.split) == own.split
    room = math.ceil(test_size * len(records)) - sum(n for g, n in sizes.items() if sides[g] == "test")
    assert room >= 0 and all(n > room for g, n in sizes.items() if sides[g] == "train")


@pytest.mark.parametrize("test_size", [0.01, 0.3])
def test_corpus(spark, sf001, tmp_path, test_size):
    got = jobs.split_corpus_without_overlap(spark, sf001, test_size, output_path=f"{tmp_path}/s")
    records = spark.read.parquet(f"{tmp_path}/s").collect()
    check(records, {r.record_id: r for r in got.collect()}, test_size, 40)


def test_order_does_not_matter(spark):
    """Made-up records: lines shared by two pages each, a chain, and white space around them."""
    rows = [(f"r{i}", i % 40, f"  line {i // 7 % 19} of some length\n" + "short", f"own {i}") for i in range(300)]
    rows += [("long", 99, "", "　line 3 of some length\t")]
    records = spark.createDataFrame(rows, "record_id string, page_id long, before string, after string")
    for test_size in (0.0, 0.2, 1.0):
        a = {r.record_id: r for r in split_without_overlap(records, test_size, 15).collect()}
        b = {r.record_id: r for r in split_without_overlap(records.orderBy("after").repartition(3), test_size, 15).collect()}
        assert a == b
        check(records.collect(), a, test_size, 15)
    assert split_without_overlap(records.limit(0)).count() == 0
