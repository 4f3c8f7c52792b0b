"""Plain-Python statements of what the jobs compute, for differential tests.

Everything here works on small in-memory tables (pandas frames or lists)
with the standard library's ``difflib`` and ``str`` methods, one row at a
time.  It is deliberately simple and slow; the Spark jobs must agree
with it row for row.
"""

from __future__ import annotations

import difflib
import hashlib
import math

import pandas as pd


def stable_hash(seed, *keys) -> int:
    s = ":".join([str(seed), *[str(k) for k in keys]])
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:15], 16)


# ----------------------------------------------------------------- history


def distinct_revisions(revs: pd.DataFrame) -> pd.DataFrame:
    return revs.drop_duplicates("rev_id").reset_index(drop=True)


def histories(revs: pd.DataFrame) -> dict:
    """page_id -> list of revision dicts, oldest first."""
    d = distinct_revisions(revs).sort_values(["page_id", "rev_ts", "rev_id"])
    out: dict = {}
    for r in d.to_dict("records"):
        out.setdefault(r["page_id"], []).append(r)
    return out


def nz(x):
    """pandas NaN/None -> None."""
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    return x


def revision_pairs(revs: pd.DataFrame) -> list[dict]:
    out = []
    for page, hist in histories(revs).items():
        for a, b in zip(hist[:-1], hist[1:]):
            out.append(
                dict(
                    page_id=page,
                    old_rev_id=a["rev_id"],
                    new_rev_id=b["rev_id"],
                    title=b["title"],
                    revision_comment=nz(b["comment"]),
                    old_text=nz(a["text"]),
                    new_text=nz(b["text"]),
                )
            )
    return out


def is_changed(p: dict) -> bool:
    return (
        p["old_text"] is not None
        and p["new_text"] is not None
        and p["old_text"].splitlines() != p["new_text"].splitlines()
    )


# ------------------------------------------------------------------- diffs


def _range(start: int, stop: int) -> str:
    beginning = start + 1
    length = stop - start
    if not length:
        beginning -= 1
    if length <= 1:
        return str(beginning)
    return f"{beginning},{beginning + length - 1}"


def hunks(old: list[str], new: list[str], n: int):
    return list(difflib.SequenceMatcher(None, old, new).get_grouped_opcodes(n))


def context_sections(group, old, new):
    prefix = {"equal": "  ", "replace": "! ", "delete": "- ", "insert": "+ "}
    old_sec, new_sec = [], []
    if any(t in ("replace", "delete") for t, *_ in group):
        for t, i1, i2, _, _ in group:
            if t != "insert":
                old_sec += [prefix[t] + x for x in old[i1:i2]]
    if any(t in ("replace", "insert") for t, *_ in group):
        for t, _, _, j1, j2 in group:
            if t != "delete":
                new_sec += [prefix[t] + x for x in new[j1:j2]]
    return old_sec, new_sec


def diff_text(group, old, new, last: bool) -> str:
    old_sec, new_sec = context_sections(group, old, new)
    s = "\n"
    if old_sec:
        s += "\n".join(old_sec) + "\n"
    s += f"--- {_range(group[0][3], group[-1][4])} ----"
    if new_sec:
        s += "\n" + "\n".join(new_sec)
    if not last:
        s += "\n"
    return s


def stored_sides(group, old, new) -> tuple[str, str]:
    old_sec, new_sec = context_sections(group, old, new)
    o = "\n".join(old_sec).strip()
    w = "\n".join(new_sec).strip()
    o_lines = [x for x in o.split("\n") if x.strip()]
    w_lines = [x for x in w.split("\n") if x.strip()]
    if not o:
        before = [x for x in w_lines if not x.startswith("+")]
        after = w_lines
    elif not w:
        before = o_lines
        after = [x for x in o_lines if not x.startswith("-")]
    else:
        before, after = o_lines, w_lines

    def unmark(x: str) -> str:
        return x[2:] if x[:1] in ("+", "-", "!") else x

    return (
        "\n".join(unmark(x) for x in before).strip(),
        "\n".join(unmark(x) for x in after).strip(),
    )


def hunk_rows(revs: pd.DataFrame, n: int = 2) -> list[dict]:
    out = []
    for p in revision_pairs(revs):
        if not is_changed(p):
            continue
        old, new = p["old_text"].splitlines(), p["new_text"].splitlines()
        gs = hunks(old, new, n)
        for i, g in enumerate(gs):
            before, after = stored_sides(g, old, new)
            out.append(
                dict(
                    page_id=p["page_id"],
                    old_rev_id=p["old_rev_id"],
                    new_rev_id=p["new_rev_id"],
                    hunk_idx=i,
                    n_hunks=len(gs),
                    old_start=g[0][1],
                    old_end=g[-1][2],
                    new_start=g[0][3],
                    new_end=g[-1][4],
                    diff_text=diff_text(g, old, new, i == len(gs) - 1),
                    before=before,
                    after=after,
                    verbatim_before="\n".join(old[g[0][1] : g[-1][2]]),
                    verbatim_after="\n".join(new[g[0][3] : g[-1][4]]),
                    title=p["title"],
                    revision_comment=p["revision_comment"],
                    n_blocks=sum(1 for t, *_ in g if t != "equal"),
                )
            )
    return out


def corpus(revs: pd.DataFrame) -> list[dict]:
    last = {}
    for h in hunk_rows(revs):
        last[(h["page_id"], h["old_rev_id"], h["new_rev_id"])] = h
    return [
        dict(
            record_id=f"page{k[0]}_rev{k[1]}_rev{k[2]}",
            page_id=k[0],
            old_rev_id=k[1],
            new_rev_id=k[2],
            title=h["title"],
            revision_comment=h["revision_comment"],
            before=h["before"],
            after=h["after"],
            diff_text=h["diff_text"],
        )
        for k, h in last.items()
    ]


# ---------------------------------------------------------------- examples

RESIDUE_STARS = "*" * 15


def is_residue(line: str) -> bool:
    import re

    return line == RESIDUE_STARS or re.match(r"\*\*\* [0-9]+(,[0-9]+)? \*\*\*\*", line) is not None


def unified_hunks(before: str, after: str, n: int):
    """Per hunk: list of (op, line) in unified order."""
    a, b = before.splitlines(), after.splitlines()
    out = []
    for g in hunks(a, b, n):
        rows = []
        for t, i1, i2, j1, j2 in g:
            if t == "equal":
                rows += [(" ", x) for x in a[i1:i2]]
            else:
                rows += [("-", x) for x in a[i1:i2]]
                rows += [("+", x) for x in b[j1:j2]]
        out.append(rows)
    return out


def edit_blocks(before: str, after: str) -> list[list[dict]]:
    """Per hunk, the list of blocks (context, before, after), residue removed."""
    out = []
    for rows in unified_hunks(before, after, 1):
        rows = [(op, x) for op, x in rows if not (op == "-" and is_residue(x))]
        blocks, ctx, dels, adds, in_change = [], [], [], [], False
        for op, x in rows:
            if op == " ":
                if in_change:
                    blocks.append(dict(context="\n".join(ctx), before="\n".join(dels), after="\n".join(adds)))
                    ctx, dels, adds, in_change = [], [], [], False
                ctx.append(" " + x)
            else:
                in_change = True
                (dels if op == "-" else adds).append(x)
        if in_change:
            blocks.append(dict(context="\n".join(ctx), before="\n".join(dels), after="\n".join(adds)))
        if not blocks:
            blocks.append(dict(context="\n".join(ctx), before="", after=""))
        out.append(blocks)
    return out


def record_id_of(file_name: str) -> str:
    return file_name[: -len(".json")] if file_name.endswith(".json") else file_name


def edit_examples(files: pd.DataFrame) -> list[dict]:
    out = []
    for r in files.to_dict("records"):
        rid = record_id_of(r["file_name"])
        for i, blocks in enumerate(edit_blocks(r["before"], r["after"])):
            b = blocks[0]
            out.append(
                dict(
                    record_id=rid,
                    edit_idx=i,
                    title=nz(r["title"]),
                    context=b["context"],
                    before=b["before"],
                    after=b["after"],
                    revision_comment=nz(r["revision_comment"]),
                )
            )
    return out


def format_example(e: dict) -> str:
    def v(k):
        return "" if e[k] is None else e[k]

    return (
        f"<TITLE>\n{v('title')}\n</TITLE>\n\n<CONTEXT>\n{v('context')}\n</CONTEXT>\n\n"
        f"<BEFORE>\n{v('before')}\n</BEFORE>\n\n<REVISION_PROMPT>\n{v('revision_comment')}\n"
        f"</REVISION_PROMPT>\n\n<AFTER>\n{v('after')}\n</AFTER>"
    )


# ---------------------------------------------------------------- profile


def histogram(values: list[float], bins: int) -> list[tuple[int, float, float, int]]:
    import numpy as np

    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    counts, edges = np.histogram(np.array(vals, dtype=float), bins=bins)
    return [(i, float(edges[i]), float(edges[i + 1]), int(counts[i])) for i in range(bins)]
