"""Phrase mining, repetition rules and tokenizer alignment against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from editcorpus.llm import alignment, collocations, repetition


def made_up_texts() -> list[str | None]:
    r = random.Random(11)
    words = ["".join(r.choice("aeiLMNrst") for _ in range(r.randrange(1, 6))) for _ in range(60)] + ["é", "don't", "x\x1cy", "日本"]
    out: list[str | None] = [None, "", " \n\t ", "one", "one", "Two  words ", "a.b,c", "New York. new york! NEW\tYORK"]
    for _ in range(250):
        text = r.choice(words)
        for _ in range(r.randrange(120)):
            text += r.choice([" ", " ", " ", " ", " ", ", ", ".\n", "  ", "\t"]) + r.choice(words)
        out.append(text + r.choice(["", " in spite of it", " in spite of", ".\nSame line again.\nSame line again.\n"]))
    return [*out, out[20], out[21], "ha " * 3000, " ".join(r.choices(words, k=9000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names the operators use inside."""
    langs = [None, "en", "de"]
    rows = [(i, t, langs[i % 3], i, "x", True) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, phrase string, kept boolean").repartition(5)


def phrases_by_counting(top: int) -> list[tuple]:
    """What mine_phrases returns, from plain counts of all phrases."""
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for i, text in enumerate(made_up_texts()):
        lang = ["und", "en", "de"][i % 3]
        low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in kept.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in kept.items()):
                continue
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 4])
def test_phrases_equal_plain_counts(docs, shards):
    assert sorted(map(tuple, collocations.mine_phrases(docs, top=40, shards=shards).collect())) == phrases_by_counting(40)


def test_full_filter_changes_nothing(docs, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 1 << 15)  # far fewer bits than phrases
    monkeypatch.setattr(collocations, "BLOCK_CHARS", 500)
    assert sorted(map(tuple, collocations.mine_phrases(docs).collect())) == phrases_by_counting(2000)


def test_scores_of_huge_counts_are_exact(spark, monkeypatch):
    a, left, right = 123_456_789_012, 900_000_000_001, 700_000_000_003
    rows = [("en", 0, "", 10**13), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)]
    counts = spark.createDataFrame(rows, "lang string, words int, phrase string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    row = collocations.mine_phrases(counts).first()
    assert row.score == 10**6 * a * a // (left * right)


def repetition_by_pairs(text: str | None) -> dict:
    words = [(m.start(), m.group()) for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
    plain = [w for _, w in words]
    chars = sum(map(len, plain))

    def inside(n):
        grams = Counter(tuple(plain[i : i + n]) for i in range(len(plain) - n + 1))
        return {i + k for i in range(len(plain) - n + 1) if grams[tuple(plain[i : i + n])] > 1 for k in range(n)}

    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": len(inside(8)),
        "ngram_shares": [sum(len(plain[i]) for i in inside(n)) / max(chars, 1) for n in range(5, 11)],
    }


def test_repetition_equals_comparing_all_ngrams(docs):
    texts = [t for t in made_up_texts() if len(t or "") < 9000]
    for text in [*texts, "# $5 | a\n\n#\n#\n# ", "a b c d e f g h " * 3, "a b c d e a b c d e"]:
        got = repetition.measure(text)._asdict()
        want = repetition_by_pairs(text)
        assert got["ngram_shares"] == pytest.approx(want.pop("ngram_shares"))
        assert {k: got[k] for k in want} == want


def test_colliding_hashes_are_no_repeats(monkeypatch):
    own, tried = repetition.Rolling.of, []

    def colliding(self, n, starts):
        tried.append(n)
        return np.zeros(len(starts), np.uint64) if len(tried) == 1 else own(self, n, starts)

    monkeypatch.setattr(repetition.Rolling, "of", colliding)
    assert not any(repetition.measure(" ".join(map(str, range(50)))).ngram_shares)
    assert len(tried) > 1


def test_repetitive_texts_are_dropped(docs):
    judged = {r.doc.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    texts = made_up_texts()
    assert len(judged) == len(texts)
    for i, text in enumerate(texts):
        m = repetition.measure(text)
        assert judged[i].base_failed == (m.n_words < 20 or 100 * m.n_repeat_words > 30 * m.n_words)
        assert not (judged[i].base_failed and judged[i].kept)
    assert judged[len(texts) - 1].kept and not judged[len(texts) - 2].kept
    # No 8 words repeat here, yet nearly all text is made of two phrases.
    phrases = " ".join(f"over and over we go {i} on and on it went {i + 99}" for i in range(30))
    assert repetition.measure(phrases).n_repeat_words == 0 and repetition.measure(phrases).ngram_shares[0] > 0.4
    left = repetition.drop_repetitive(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, r in judged.items() if r.kept}


needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")


def tokenizer_files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def aligned_by_offsets(aligner: alignment.Aligner, text: str | None) -> tuple[list, list]:
    """Groups and linked id pairs of a text encoded as a whole, from every pair of its tokens."""
    if not text:
        return [], []
    ids = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    parts = [aligner.a_bytes[t] for t in ids[0]], [aligner.b_bytes[t] for t in ids[1]]
    if not b"".join(parts[0]) == b"".join(parts[1]) == f" {text}".encode():
        return [], []
    ends = [np.cumsum([len(p) for p in side]).tolist() for side in parts]
    groups, start = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[t for t, e in zip(ids[s], ends[s]) if start < e <= cut] for s in (0, 1)])
        start = cut
    links, b_from = [], 0
    for a, end, part in zip(ids[0], ends[0], parts[0]):
        while ends[1][b_from] <= end - len(part):
            b_from += 1
        k = b_from
        while k < len(ids[1]) and ends[1][k] - len(parts[1][k]) < end:
            links.append((a, ids[1][k]))
            k += 1
    return groups, links


@needs_tokenizers
def test_alignment_equals_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 3000)
    odd = ["  x", " ", "  ", "a  b", "a ", "a\n b", "\n\nx y\t z  ", "<|endoftext|> x<s>", "x▁y z", "a\x1c b", "it's 12 34.5 'll", "ﬁ ① é", None, ""]
    texts = [*odd, *(t for t in made_up_texts()[:120]), "word " * 3000]
    rows = [(2**60 + i if i != 5 else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int").repartition(4)
    got = {r.doc_id: r for r in alignment.align_tokenizers(docs, *tokenizer_files()).collect()}

    aligner = alignment.Aligner(*(open(f, "rb").read() for f in tokenizer_files()))
    want = [aligned_by_offsets(aligner, t) for t in texts]
    times = Counter(link for _, links in want for link in links)
    best = {b: max(n for (_, x), n in times.items() if x == b) for _, b in times}
    assert len(got) == len(texts)
    for (key, _, _), (groups, links) in zip(rows, want):
        listed = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert tuple(got[key]) == (
            key, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(times[x] == best[x[1]] for x in links), sum(times[x] for x in links),
            hashlib.sha256(listed.encode()).hexdigest() if listed else "",
        )


@needs_tokenizers
def test_empty_tables(docs):
    none = docs.limit(0)
    assert collocations.mine_phrases(none).count() == repetition.judge_repetition(none).count() == 0
    assert alignment.align_tokenizers(none, *tokenizer_files()).count() == 0
    only_null = docs.withColumn("text", F.lit(None).cast("string"))
    assert collocations.mine_phrases(only_null).count() == 0
    assert alignment.align_tokenizers(only_null, *tokenizer_files()).agg(F.sum("n_a")).first()[0] == 0
