"""Edit examples, training text and their counts against the plain-Python model."""

from __future__ import annotations

import os

import brute as B
import pandas as pd
import pytest
from tokenizers import Tokenizer

from editcorpus import jobs
from editcorpus.operators import examples as E
from editcorpus.sources.corpus import with_record_keys

EX_COLS = ["record_id", "edit_idx", "title", "context", "before", "after", "revision_comment"]


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def model_rows(dicts, cols):
    return sorted(tuple(B.nz(d[c]) for c in cols) for d in dicts)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, pd.read_parquet(f"{folder}/diff_files.parquet")


def test_edit_examples(spark, tables):
    folder, files = tables
    assert rows(jobs.edit_examples(spark, folder), EX_COLS) == model_rows(B.edit_examples(files), EX_COLS)


def test_all_blocks_first_block_is_the_edit(spark, tables):
    folder, files = tables
    model = []
    for r in files.to_dict("records"):
        for i, blocks in enumerate(B.edit_blocks(r["before"], r["after"])):
            for j, b in enumerate(blocks):
                model.append(dict(record_id=B.record_id_of(r["file_name"]), edit_idx=i, block_idx=j,
                                  title=r["title"], revision_comment=r["revision_comment"], **b))
    cols = EX_COLS + ["block_idx"]
    got = jobs.edit_examples_all_blocks(spark, folder)
    assert rows(got, cols) == model_rows(model, cols)
    firsts = got.where("block_idx = 0").drop("block_idx")
    assert rows(firsts, EX_COLS) == rows(jobs.edit_examples(spark, folder), EX_COLS)


def test_unified_lines(spark, tables):
    folder, files = tables
    model = []
    for r in files.to_dict("records"):
        for h, lines_ in enumerate(B.unified_hunks(r["before"], r["after"], 3)):
            for k, (op, line) in enumerate(lines_):
                model.append(dict(record_id=B.record_id_of(r["file_name"]), hunk_idx=h, line_idx=k, op=op, line=line))
    cols = ["record_id", "hunk_idx", "line_idx", "op", "line"]
    assert rows(jobs.unified_diff_lines(spark, folder), cols) == model_rows(model, cols)


def test_training_set_text_order_and_filter(spark, tables):
    folder, files = tables
    ex = B.edit_examples(files)
    model = [
        dict(record_id=e["record_id"], edit_idx=e["edit_idx"],
             shuffle_key=B.stable_hash(43, e["record_id"], e["edit_idx"]), example=B.format_example(e))
        for e in ex
        if len(e["after"]) - len(e["before"]) <= 5000
    ]
    cols = ["record_id", "edit_idx", "shuffle_key", "example"]
    got = [tuple(r[c] for c in cols) for r in jobs.build_training_set(spark, folder).collect()]
    assert sorted(got) == model_rows(model, cols)
    assert got == sorted(got, key=lambda t: (t[2], t[0], t[1]))


def test_summary_counts(spark, tables):
    folder, files = tables
    ex = B.edit_examples(files)
    kept = [e for e in ex if len(e["after"]) - len(e["before"]) <= 5000]
    row = jobs.training_set_summary(spark, folder).first()
    assert row["records"] == len(files)
    assert row["examples"] == len(ex)
    assert row["kept"] == len(kept)
    assert row["example_chars"] == sum(len(B.format_example(e)) for e in kept)
    assert row["residue_only"] == sum(e["before"] == "" and e["after"] == "" for e in ex)
    assert row["records_no_edit"] == len(files) - len({e["record_id"] for e in ex})
    lens = [len(B.format_example(e)) for e in kept]
    assert row["max_example_len"] == (max(lens) if lens else None)


def _records(spark, rows_):
    df = spark.createDataFrame(rows_, "file_name string, before string, after string, diff_text string, title string, revision_comment string")
    return with_record_keys(df)


def test_residue_lines_are_dropped(spark):
    # Made-up corpus record whose deleted lines include context-diff markup.
    before = "keep\n***************\n*** 3,7 ****\nold line\nend"
    after = "keep\nnew line\nend"
    recs = _records(spark, [("r.json", before, after, None, "T", "c")])
    ex = E.edit_examples(recs).collect()
    assert [(r["context"], r["before"], r["after"]) for r in ex] == [(" keep", "old line", "new line")]
    res = E.diff_residue_lines(recs).select("line").collect()
    assert sorted(r[0] for r in res) == ["*** 3,7 ****", "***************"]


def test_residue_only_hunk_and_equal_sides(spark):
    recs = _records(spark, [
        ("a.json", "x\n***************\ny", "x\ny", None, None, None),
        ("b.json", "same\n", "same", None, None, None),
    ])
    ex = E.edit_examples(recs).collect()
    assert [(r["record_id"], r["context"], r["before"], r["after"]) for r in ex] == [("a", " x\n y", "", "")]


def test_template_lengths_and_laws(spark):
    recs = spark.createDataFrame(
        [("k", 0, "", "", "", "", ""), ("m", 0, "{{x}} %s", "</AFTER>", "b", "a\n</AFTER>", None)],
        "record_id string, edit_idx int, title string, context string, before string, after string, revision_comment string",
    )
    ex = {r["record_id"]: r["example"] for r in E.format_examples(recs).collect()}
    pr = {r["record_id"]: (r["prompt"], r["actual"]) for r in E.format_prompts(recs).collect()}
    assert len(ex["k"]) == 119 and len(pr["k"][0]) == 109
    for k in ex:
        prompt, actual = pr[k]
        assert ex[k] == prompt + "\n" + actual + "\n</AFTER>"
    assert "{{x}} %s" in ex["m"]


def test_spam_filter_bounds(spark):
    recs = spark.createDataFrame(
        [("g5000", "", "x" * 5000), ("g5001", "", "x" * 5001), ("del", "y" * 32000, "")],
        "record_id string, before string, after string",
    )
    signed = sorted(r[0] for r in E.filter_large_diffs(recs).select("record_id").collect())
    absolute = sorted(r[0] for r in E.filter_large_diffs(recs, absolute=True).select("record_id").collect())
    assert signed == ["del", "g5000"] and absolute == ["g5000"]


def test_record_keys_from_file_names(spark):
    recs = _records(spark, [
        ("page12_rev3_rev4.json", "a", "b", None, None, None),
        ("export-0/page1_rev2_rev3.json", "a", "b", None, None, None),
        ("page1_rev99999999999999999999_rev3.json", "a", "b", None, None, None),
        ("page1_rev2_rev3.json.json", "a", "b", None, None, None),
    ]).collect()
    got = {r["record_id"]: (r["page_id"], r["old_rev_id"], r["new_rev_id"]) for r in recs}
    assert got["page12_rev3_rev4"] == (12, 3, 4)
    assert got["export-0/page1_rev2_rev3"] == (None, None, None)
    assert got["page1_rev99999999999999999999_rev3"] == (1, None, 3)
    assert got["page1_rev2_rev3.json"] == (None, None, None)


def _cut_at_after_tag(text: str) -> str:
    # Generation ends at the first AFTER end tag, which the text itself
    # may contain; one newline before the tag is dropped.
    head = text.split("</AFTER>")[0]
    return head[:-1] if head.endswith("\n") else head


def _fitting(tokenizer: Tokenizer, prompt: str, text: str, limit: int = 1024) -> str:
    # Prompt and generated text share the limit; what has no room is cut off in whole tokens.
    room = limit - len(tokenizer.encode(prompt, add_special_tokens=False).ids)
    if room <= 0:
        return ""
    tokens = tokenizer.encode(text, add_special_tokens=False)
    return text if len(tokens.ids) <= room else text[: tokens.offsets[room][0]]


def test_generation_with_copy_model_returns_before_and_actual(spark, tables):
    folder, _ = tables
    edits = {
        (r["record_id"], r["edit_idx"]): (r["before"], r["after"])
        for r in jobs.edit_examples(spark, folder).collect()
    }
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    gen = jobs.generate_edits(spark, folder).collect()
    assert len(gen) == len(edits)
    for r in gen:
        before, after = edits[(r["record_id"], r["edit_idx"])]
        assert r["generated"] == _cut_at_after_tag(_fitting(tokenizer, r["prompt"], before + "\n</AFTER>"))
        assert r["actual"] == after
        assert r["prompt"].endswith("<AFTER>")


def test_shuffle_positions_are_the_rank_by_key(spark, tables):
    folder, _ = tables
    got = [tuple(r) for r in jobs.shuffle_examples(spark, folder).collect()]
    by_key = sorted(got, key=lambda r: (r[2], r[0], r[1]))
    assert [r[3] for r in by_key] == list(range(len(got)))
    assert len({(r[0], r[1]) for r in got}) == len(got)
