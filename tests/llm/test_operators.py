"""Training-data operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from editcorpus.llm import imatch, main_text, mixing, neighbours, packing, pii, quality, repeats, simhash, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> list[str | None]:
    """Invented words; null, empty, very long, repeated and nearly repeated texts."""
    r = random.Random(5)
    words = ["".join(r.choice("aeioulmnrst") for _ in range(r.randrange(2, 8))) for _ in range(400)]
    out: list[str | None] = [None, "", " \n ", "one", "one", "two words"]
    out += [" ".join(r.choices(words, k=r.randrange(5, 200))) + "." for _ in range(60)]
    out += [out[10], out[10], f"{out[11]} more", " ".join(r.choices(words, k=9000)), "The " * 700]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), i, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, size int, fp string").repartition(3)


def table(df) -> pd.DataFrame:
    return df.toPandas().sort_values("doc_id").reset_index(drop=True)


def naive_simhash(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fps: list[int], distance: int = 2) -> list[int]:
    first = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= distance:
                a, b = sorted((first[i], first[j]))
                first = [a if f == b else f for f in first]
    return first


def test_simhash_groups_equal_brute_force(docs):
    got = table(simhash.near_duplicate_groups(docs))
    fps = [naive_simhash(t) for t in texts()]
    assert [f % 2**64 for f in got["fp"]] == fps
    assert got["component_id"].tolist() == groups(fps)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups(fps)))


def test_dense_fingerprints_are_linked_without_pairs(spark, monkeypatch):
    r = random.Random(1)
    centre = r.getrandbits(63)
    fps = list({centre ^ sum(1 << r.randrange(40) for _ in range(r.randrange(4))) for _ in range(300)} | {r.getrandbits(63) for _ in range(40)})
    monkeypatch.setattr(simhash, "CROWDED", 2)
    from editcorpus.operators.components import connected_components

    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = groups(fps)
    mine = [found.get(f, f) for f in fps]
    assert len(set(zip(mine, expected))) == len(set(mine)) == len(set(expected))


def test_mix_meets_targets(docs):
    got = table(mixing.mix_sources(docs).select("doc_id", "source", "_mix.*"))
    again = table(mixing.mix_sources(docs.repartition(5)).select("doc_id", "source", "_mix.*"))
    pd.testing.assert_frame_equal(got, again)
    assert got["size"].tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts()]
    assert got["copies"].between(0, 2).all()
    by = got.assign(taken=got["copies"] * got["size"]).groupby("source", dropna=False)
    off = (by["taken"].sum() - by["target"].first()).abs()
    assert (off <= by["size"].max() / 2 + 1).all()
    assert by["target"].first().sum() == pytest.approx(1.5 * got["size"].sum())
    repeated = mixing.repeat_documents(docs.withColumn("_mix", F.lit(1)))
    assert repeated.columns == [*docs.columns, "_mix"]
    repeated = mixing.repeat_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == got["copies"].sum()


def test_preferred_documents_are_taken_more_often(docs):
    liked = docs.withColumn("like", F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(0.5))
    got = mixing.mix_sources(liked, share=0.5, preference="like").groupBy("like").agg(F.avg("_mix.copies")).collect()
    share = dict(got)
    assert share[3.0] > share[0.5]


def test_pieces_fill_sequences(docs):
    got = table(packing.pack(docs, TOKENIZER, length=512))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts()]
    assert got.groupby("doc_id")["length"].sum().tolist() == sizes
    placed = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (placed.cumsum() - ordered["length"] == ordered["offset"]).all() and placed.sum().max() <= 512
    assert got["sequence_id"].nunique() <= sum(sizes) // 512 + 2


def test_words_before_punctuation_have_the_ids_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, "rb") as f:
        encoder = packing.WordEncoder(f.read())
    for word in ("\u09b9\u09df", "\u091c\u095c", "AL\u0130", "Caf\u00e9", "\u0414\u0430"):
        for text in (f"{word}.", f"{word}, {word}"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_as_one_text():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, "rb") as f:
        encoder = packing.WordEncoder(f.read())
    given = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    words = [f"{a}{b}{c}" for a in ("rain", "Caf\u00e9", "qzx", "\u00df") for b in "aeiou\u00b5" for c in ("ly", "\u00aa", "X")]
    text = " ".join([*words, "don't", "x2", ""])
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) < 10


def test_new_words_of_all_texts_are_encoded_together():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, "rb") as f:
        encoder = packing.WordEncoder(f.read())
    calls = []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer, encoder.plain = Counting(encoder.tokenizer), Counting(encoder.plain)
    r = random.Random(5)
    # Made-up texts: letters, marks, digits and added tokens in any order, some in capitals.
    parts = [*"abcxyzABC019 \n\t.,!?#|<>_-'", *"\u00df\u00e9\u00b5\u00aa\u00b2\u00a0\u00ad\u00c9", "'s", "'LL ", "<|endoftext|>", "<|ENDOFTEXT|>", "rain", "sun, "]
    texts = ["".join(r.choices(parts, k=r.randrange(60))) + r.choice(["", "", "\u0130\u0338", " \u09b9\u09df."]) for _ in range(3000)]
    got = encoder.encode_texts(pa.array([*texts, None]))
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got.to_pylist()] == expected
    assert len(calls) < 10


def test_pieces_are_those_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(2**60 + 1, "Rain, then sun. " * 40), (None, None), (2**60 + 3, "\u6c34" * 900 + " " + "ab" * 60), (2**60 + 5, "")]
    got = packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), TOKENIZER, length=100).collect()
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        parts = [ids[i : i + 100] for i in range(0, len(ids), 100)]
        expected += [(doc_id, k, 100 * k, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]
    assert list(map(tuple, got)) == expected


def test_long_words_are_not_remembered():
    with open(TOKENIZER, "rb") as f:
        encoder = packing.WordEncoder(f.read())
    for i in range(50):
        encoder.encode(f"{chr(0x4E00 + i) * 1000} {'x' * 100}. short")
    assert max(map(len, encoder.known)) <= packing.CACHED_LENGTH


def test_repeats_equal_brute_force(docs, monkeypatch):
    data = [(t or "").encode() for t in texts()]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    expected = []
    for b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected.append((len(b), gone.sum(), bytes(np.frombuffer(b, np.uint8)[~gone])))
    for crowded in (repeats.CROWDED, 2):
        monkeypatch.setattr(repeats, "CROWDED", crowded)
        got = table(repeats.remove_repeats(docs))
        assert list(zip(got["n_bytes"], got["n_removed"], map(bytes, got["kept"]))) == expected


def test_personal_data_equals_patterns():
    r = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(20_000):
        t = "".join(r.choice("0123456789 .-+@a@..()1é") for _ in range(r.randrange(1, 40)))
        spans = pii.find_spans(t)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in email.finditer(t)]
        cards = [m for m in pii.CARD.finditer(t) if 12 <= sum(map(str.isdigit, m.group())) <= 19]
        assert [s[1:] for s in spans if s[0] == "card"] == [m.span() for m in cards if pii.luhn(re.sub("[ -]", "", m.group()))]
    # Made-up accounts and addresses.
    assert pii.redact("Mail a.b@c.example or +1 (202) 555-0143, IBAN GB82 WEST 1234 5698 7654 32.") == "Mail [EMAIL] or [PHONE], IBAN [IBAN]."
    assert pii.redact("https://me:secret@host.example/x") == "https://[LOGIN]/x"
    assert pii.redact(None) is None and pii.redact("") == ""


def test_long_runs_of_digits_are_no_addresses():
    zeros = "0" * 5000
    assert [s[0] for s in pii.find_spans(f"{zeros}.1.1.1 and {zeros}9999.1.1.1")] == ["ip"]


def test_redaction_keeps_columns(docs):
    got = pii.redact_documents(docs)
    assert got.columns == docs.columns and table(got)["text"].tolist() == texts()


def test_main_text_of_marked_and_unmarked_pages():
    body = "<p>" + "word " * 40 + "</p><p>Short &amp; sweet.</p><p>" + "more " * 40 + "</p>"
    expected = ("word " * 40 + "Short & sweet. " + "more " * 40).strip()
    parts = '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>', '<div id="comments">Nice!</div><footer>&copy; x'
    assert main_text.main_text(f"<script>'</p>'</script>{parts[0]}<article>{body}</article>{parts[1]}") == expected
    assert main_text.main_text(f"{parts[0]}<div>{body}</div>{parts[1]}") == expected
    assert [main_text.main_text(h) for h in (None, "", "<br>", "<article></article>", "<article>a</article>")] == ["", "", "", "", "a"]


def test_unknown_marked_sections_are_comments():
    assert main_text.main_text("<article>a <![foo[ b]]> c <![CDATA[ d ]]> e</article>") in ("a c e", "a c d ]]> e")


def test_short_lines_between_removed_parts_are_kept():
    share, advert = '<div class="share">Share this</div>', '<div class="ad">Buy now</div>'
    menu = '<div><a href="/">Home</a></div><div><a href="/news">News</a></div>'
    body = "<p>" + "word " * 40 + '</p><p><a href="/more">All the figures</a></p><p>' + "more " * 40 + "</p>"
    expected = "Rain ahead " + "word " * 40 + "All the figures " + "more " * 40 + "It stays wet."
    page = f"{menu}<h1>Rain ahead</h1>{share}{body}{advert}<p>It stays wet.</p>{menu}"
    assert main_text.main_text(page) == expected
    assert main_text.main_text(f"{menu}<h1>Rain ahead</h1>{share}<p>It stays wet.</p>{menu}") == "Rain ahead It stays wet."
    assert main_text.main_text(menu) == ""


def test_fingerprints_survive_edits(docs):
    got = table(imatch.fingerprint_edits(docs))
    own = texts()
    assert got["n_chars"].tolist() == [len(t or "") for t in own]
    assert got["fingerprint"][10] == got["fingerprint"][66] == got["fingerprint"][67]
    assert got["near_next"][66] == 1
    long = got[got["n_chars"] > 300]
    assert long["near_edited"].mean() > 5 * long[long["near_next"] < 1]["near_next"].mean()


def test_neighbours_find_nearly_all(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(6000, 16)) * r.uniform(0.5, 2, size=(6000, 1))
    x[5] = x[6] = x[7]
    odd = [(10000, None), (10001, [0.0] * 16), (10002, [float("nan")] * 16), (10003, [None] * 16), (10004, [1.0])]
    rows = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0, k=5).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(6000), -scores))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], scores[own.sort_values("rank")["vec_id"]])
    assert got["query_id"].nunique() == 60  # of the odd vectors none asks or is found
    assert hits >= 0.9 * 300


def labelled(seed: int, bad: str) -> pd.DataFrame:
    r = random.Random(seed)
    words = ["".join(r.choice("aeioulmnrst") for _ in range(5)) for _ in range(200)]
    rows = []
    for i in range(400):
        sentences = [" ".join(r.choices(words, k=8)) for _ in range(10)]
        if i % 4 == 0:
            sentences[3] += f" {bad}"
        rows.append((". ".join(sentences), i % 4 == 0, 1.0))
    return pd.DataFrame(rows, columns=["text", "label", "weight"]).astype({"label": int})


def test_toxicity_learns_sentences_from_documents():
    model = toxicity.fit(labelled(1, "zzgrr"))
    test = labelled(1, "zzgrr").iloc[::-1]
    found = [model.sentences(t) for t in test["text"]]
    assert ((np.array([f[0] for f in found]) >= 0.7) == test["label"].to_numpy(bool)).all()
    text, (_, spans) = test["text"].iloc[-1], found[-1]
    a, b, _ = max(spans, key=lambda s: s[2])
    assert "zzgrr" in text[a:b] and model.sentences("")[0] == 0


def test_length_alone_is_not_toxic():
    model = toxicity.SentenceModel({"zzgrr": 12.0, "mild": 0.5}, -8.0)
    clean = "Nothing to see here. A mild day. " * 25_000
    assert model.sentences(clean)[0] < 0.7 <= model.sentences(clean + "You zzgrr.")[0]
    sample = labelled(1, "zzgrr")
    fitted = toxicity.fit(sample)
    clean = ". ".join(sample["text"][sample["label"] == 0]) + ". "
    assert fitted.sentences(clean * 17)[0] < 0.7 <= fitted.sentences(clean * 17 + "You zzgrr.")[0]


def test_quality_tells_prose_from_noise(docs):
    good = labelled(2, "")["text"]
    noise = good.map(lambda t: t.replace(" ", "%%% ").upper())
    sample = pd.DataFrame({"text": [*good, *noise], "label": [1] * len(good) + [0] * len(noise), "weight": 1.0}).sample(frac=1, random_state=1)
    model = quality.fit(sample.iloc[:600])
    score = sample.iloc[600:]["text"].map(model.score)
    assert ((score >= 0.5) == (sample.iloc[600:]["label"] == 1)).mean() > 0.98
    assert quality.score_quality(docs, model).count() == docs.count()


def test_empty_table(docs):
    none = docs.limit(0)
    model = toxicity.fit(pd.DataFrame({"text": [], "label": [], "weight": []}))
    for result in (
        simhash.near_duplicate_groups(none), mixing.mix_sources(none), packing.pack(none, TOKENIZER), repeats.remove_repeats(none),
        pii.personal_spans(none), imatch.fingerprint_edits(none), toxicity.score_toxicity(none, model),
        neighbours.nearest_neighbours(none.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding"), F.lit(True)),
    ):
        assert result.count() == 0
