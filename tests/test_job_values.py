"""Values of the counting, sampling and generation jobs against the plain-Python model."""

from __future__ import annotations

import math
from collections import Counter

import brute as B
import pandas as pd
import pytest

from editcorpus import jobs
from editcorpus.operators import models as M

PAIR = ("page_id", "old_rev_id", "new_rev_id")


@pytest.fixture(scope="module")
def hunks(sf001):
    return B.hunk_rows(pd.read_parquet(f"{sf001}/revisions.parquet"))


@pytest.fixture(scope="module")
def files(sf001):
    return pd.read_parquet(f"{sf001}/diff_files.parquet")


@pytest.fixture(scope="module")
def examples(files):
    return B.edit_examples(files)


def growth(e):
    return len(e["after"]) - len(e["before"])


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_last_hunk_and_hunk_counts(spark, sf001, hunks):
    cols = [*PAIR, "hunk_idx", "n_hunks", "before", "after", "diff_text"]
    last = [tuple(h[c] for c in cols) for h in hunks if h["hunk_idx"] == h["n_hunks"] - 1]
    assert rows(jobs.last_hunk_per_pair(spark, sf001), cols) == sorted(last)
    counts = Counter(h["n_hunks"] for h in hunks if h["hunk_idx"] == 0)
    assert dict(rows(jobs.hunks_per_pair(spark, sf001), ["n_hunks", "pairs"])) == counts


def test_change_blocks(spark, sf001):
    expected = []
    for p in B.revision_pairs(pd.read_parquet(f"{sf001}/revisions.parquet")):
        if B.is_changed(p):
            groups = B.hunks(p["old_text"].splitlines(), p["new_text"].splitlines(), 2)
            blocks = [(i, *op) for i, g in enumerate(groups) for op in g if op[0] != "equal"]
            expected += [(*(p[c] for c in PAIR), n, *b) for n, b in enumerate(blocks)]
    cols = [*PAIR, "block_idx", "hunk_idx", "kind", "old_start", "old_end", "new_start", "new_end"]
    assert rows(jobs.change_blocks(spark, sf001), cols) == sorted(expected)


def test_title_coverage(spark, sf001):
    records = Counter(r["page_id"] for r in jobs.build_corpus_for_titles(spark, sf001, "medium").collect())
    revs = pd.read_parquet(f"{sf001}/revisions.parquet")
    asked = pd.read_parquet(f"{sf001}/page_list.parquet").query("list_name == 'medium'")["title"]
    expected = []
    for title in set(asked):
        pages = set(revs.loc[revs["title"] == title, "page_id"])
        expected.append((title, len(pages), sum(records[p] for p in pages)))
    assert rows(jobs.corpus_title_coverage(spark, sf001, "medium"), ["title", "n_pages", "n_records"]) == sorted(expected)


def test_edit_and_spam_counts(spark, sf001, files, examples):
    per_record = Counter(e["record_id"] for e in examples)
    counts = Counter(per_record[B.record_id_of(f)] for f in files["file_name"])
    assert dict(rows(jobs.edits_per_record(spark, sf001), ["n_edits", "records"])) == counts
    g = [growth(e) for e in examples]
    signed = sum(x <= 50 for x in g)
    expected = (len(g), signed, sum(abs(x) <= 50 for x in g), len(g) - signed, sum(x < -50 for x in g))
    assert tuple(jobs.spam_filter_counts(spark, sf001, limit=50).first()) == expected


def test_text_lengths_and_samples(spark, sf001, examples):
    texts = {(e["record_id"], e["edit_idx"]): B.format_example(e) for e in examples if growth(e) <= 5000}
    got = rows(jobs.example_length_histogram(spark, sf001), ["bin", "lo", "hi", "count"])
    assert got == B.histogram([len(t) for t in texts.values()], 100)
    band = sorted((k for k, t in texts.items() if 200 <= len(t) <= 900), key=lambda k: (B.stable_hash(3, *k), k))[:7]
    sample = jobs.sample_band_examples(spark, sf001, 200, 900, n=7, seed=3)
    assert rows(sample, ["record_id", "edit_idx", "example"]) == sorted((*k, texts[k]) for k in band)


def test_band_rows(spark, sf001, files):
    size = (files["after"].str.len() - files["before"].str.len()).abs()
    band = files.assign(record_id=files["file_name"].map(B.record_id_of))[size.between(1, 5000)].sort_values("record_id")
    chosen = band.iloc[13]
    got = jobs.band_row_at(spark, sf001, "diff_len", 1, 5000, True, 13, 1).first()
    assert (got["rank"], got["record_id"], got["before"]) == (13, chosen["record_id"], chosen["before"])
    lines = [
        (chosen["record_id"], i, *line) for i, h in enumerate(B.unified_hunks(chosen["before"], chosen["after"], 3)) for line in h
    ]
    diff = jobs.band_row_diff(spark, sf001, "diff_len", 1, 5000).orderBy("hunk_idx", "line_idx")
    assert [tuple(r[c] for c in ("record_id", "hunk_idx", "op", "line")) for r in diff.collect()] == lines


def test_token_splits(spark, sf001, examples):
    texts = {(e["record_id"], e["edit_idx"]): B.format_example(e) for e in examples if growth(e) <= 5000}
    ids = dict(zip(texts, M.encode_texts(list(texts.values()), M.default_tokenizer_path())))
    kept = sorted((k for k in ids if len(ids[k]) <= 301), key=lambda k: (B.stable_hash(41, *k), k))
    n_test = math.ceil(0.1 * len(kept))
    expected = [(*k, "test" if i < n_test else "train", len(ids[k]), ids[k]) for i, k in enumerate(kept)]
    got = jobs.prepare_token_splits(spark, sf001, max_length=300, test_size=0.1)
    assert rows(got, ["record_id", "edit_idx", "split", "n_tokens", "input_ids"]) == sorted(expected)


def test_predictions(spark, sf001, examples):
    got = {(r["record_id"], r["edit_idx"]): r for r in jobs.predict_edits(spark, sf001).collect()}
    assert set(got) == {(e["record_id"], e["edit_idx"]) for e in examples}
    assert all(r["exact_match"] == (r["predicted"] == r["actual"]) for r in got.values())


def test_prompt_and_output_stay_within_the_token_limit(spark):
    class Talker:
        def generate(self, prompts):
            return ["naïve 😀 words without an end " * 20 for _ in prompts]

    df = spark.createDataFrame([(1, "a b c"), (2, "word " * 30), (3, "word " * 60)], "k int, prompt string")
    path = M.default_tokenizer_path()
    got = {r["k"]: r for r in M.generate_texts(df, Talker, ["k"], max_length=50).collect()}
    sizes = {k: sum(map(len, M.encode_texts([r["prompt"], r["generated"]], path))) for k, r in got.items()}
    assert 45 <= sizes[1] <= 50 and 45 <= sizes[2] <= 50 and got[3]["generated"] == ""


def test_generated_edits_take_a_token_limit(spark, sf001):
    path = M.default_tokenizer_path()
    free = {(r["record_id"], r["edit_idx"]): r for r in jobs.generate_edits(spark, sf001, max_length=None).collect()}
    limited = {(r["record_id"], r["edit_idx"]): r for r in jobs.generate_edits(spark, sf001, max_length=200).collect()}
    assert set(free) == set(limited)
    for key, r in limited.items():
        used, output = map(len, M.encode_texts([r["prompt"], r["generated"]], path))
        assert output == 0 or used + output <= 200
        assert (free[key]["generated"] + "\n</AFTER>").startswith(r["generated"])
