"""Personal data in text, found by anchors that local parsers expand.

One Aho-Corasick pass finds the characters and cues that every kind of span
must contain: at-signs, plus signs, digits, URL schemes and account cues.  A
small deterministic parser then reads outwards from each anchor, checks the
span (part ranges, check digits) and rejects what only looks alike.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban")
BASE_KINDS = KINDS[:4]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: User name and password in front of a URL's host.
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@[A-Za-z0-9.-])")
IBAN = re.compile(r"[\s:]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in ("@", "+", "://", "IBAN", "iban", *"0123456789"):
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban_valid(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data in ``text``, by start, then kind.

    Positions are code points, ends exclusive.  Within a kind, spans are the
    leftmost that do not overlap; a span that fails its check is dropped and
    still uses up its text.  Spans of different kinds may overlap.
    """
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)
    run_end = 0
    for at, anchor in _anchors().iter(text):
        if anchor.isdigit():
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                digits = m.group().replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append(("card", at, m.end()))
            # An address that doesn't start at a run's first free digit starts nowhere in it.
            if at >= done["ip"] and at >= run_end:
                if m := IP.match(text, at):
                    done["ip"] = m.end()
                    if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m.group().split("."))):
                        spans.append(("ip", at, m.end()))
                else:
                    run_end = DIGITS.match(text, at).end()
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                spans.append(("email", start, m.end()))
                done["email"] = m.end()
        elif anchor == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= sum(map(str.isdigit, m.group())) <= 15:
                    spans.append(("phone", at, m.end()))
        elif anchor == "://":
            if m := LOGIN.match(text, at + 1):
                spans.append(("login", m.start(), m.end()))
        elif m := IBAN.match(text, at + 1):
            if iban_valid(m.group(1)):
                spans.append(("iban", m.start(1), m.end(1)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None) -> str | None:
    """``text`` with each stretch of personal data replaced by its kind in brackets.

    Overlapping spans are replaced together, under the kind of the first.
    """
    if not text:
        return text
    out, end = [], 0
    for kind, a, b in find_spans(text):
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: kind, start and end of the personal data of every row.

    Null and empty texts have no spans; repeated rows are read alike and
    other columns are ignored.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: find_spans(t or ""))

    return docs.select("doc_id", spans("text").alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_chars``, if there, follows the new text."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    cleaned = docs.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
