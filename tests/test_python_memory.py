"""Python steps hold a few rows of an Arrow batch at a time, whatever its size."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa

from editcorpus import jobs
from editcorpus.functions import batches, diff
from editcorpus.operators import models as M
from editcorpus.session import ARROW_BATCH_BYTES, BATCH_BYTES


class Echo:
    def generate(self, prompts: list[str]) -> list[str]:
        return [p.upper() for p in prompts]


def test_generation_hands_on_rows_before_it_has_a_whole_batch(spark, monkeypatch):
    prompts = spark.createDataFrame([(0, "a")], "k long, prompt string")
    steps = []
    monkeypatch.setattr(type(prompts), "mapInArrow", lambda self, step, schema: steps.append(step))
    M.generate_texts(prompts, Echo, ["k"], batch_size=8)
    batch = pa.RecordBatch.from_pydict({"k": list(range(1000)), "prompt": [f"p{i}" for i in range(1000)]})
    out = list(steps[0](iter([batch])))
    assert max(b.num_rows for b in out) <= batches.ROWS_AT_ONCE
    rows = [r for b in out for r in b.to_pylist()]
    assert rows == [{"k": i, "prompt": f"p{i}", "generated": f"P{i}"} for i in range(1000)]


def test_tokenizer_gets_a_few_rows_at_a_time(monkeypatch):
    sizes = []

    def lengths(texts: list, path: str) -> list:
        sizes.append(len(texts))
        return [None if t is None else [len(t)] for t in texts]

    monkeypatch.setattr(M, "encode_texts", lengths)
    texts = pa.array([None if i % 7 == 0 else "x" * (i % 5) for i in range(1000)])
    got = M.encode_column(texts, "any").to_pylist()
    assert got == [None if i % 7 == 0 else [i % 5] for i in range(1000)]
    assert max(sizes) <= batches.ROWS_AT_ONCE
    assert M.encode_column(pa.array([], pa.string()), "any").to_pylist() == []


def test_tokenizer_starts_no_threads_of_its_own(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "")  # restored after the test
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    monkeypatch.setattr(M, "_TOKENIZERS", {})
    before = len(os.listdir("/proc/self/task"))
    assert all(M.encode_texts(["some words of a text"] * 500, M.default_tokenizer_path()))
    assert len(os.listdir("/proc/self/task")) <= before


def test_line_diff_of_a_large_batch_needs_little_memory():
    old = pa.array(["x" * 20_000 + f"\nold {i}" for i in range(3000)])
    new = pa.array(["x" * 20_000 + f"\nnew {i}" for i in range(3000)])
    step = diff._grouped_opcodes_udf.func
    tracemalloc.start()
    hunks = step(old.slice(0, 300), new.slice(0, 300), pa.array([0] * 300))
    few = tracemalloc.get_traced_memory()[1]
    del hunks
    tracemalloc.reset_peak()
    hunks = step(old, new, pa.array([0] * 3000))
    many = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert many < 2 * few
    assert hunks.to_pylist() == [diff.grouped_opcodes_py("x\nold", "x\nnew", 0)] * 3000


def test_jobs_bound_the_batches_of_python_steps(spark, sf001):
    spark.conf.unset(ARROW_BATCH_BYTES)
    try:
        jobs.revisions_of(spark, sf001)
        texts = spark.range(0, 1000, 1, 1).selectExpr("repeat('x', 20000) AS text")
        sizes = texts.mapInArrow(lambda bs: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in bs), "n long").collect()
        assert max(r["n"] for r in sizes) < 6_000_000
        spark.conf.set(ARROW_BATCH_BYTES, "9m")
        jobs.revisions_of(spark, sf001)
        assert spark.conf.get(ARROW_BATCH_BYTES) == "9m"
    finally:
        spark.conf.set(ARROW_BATCH_BYTES, BATCH_BYTES)
