"""Column expressions for line splitting and Python-compatible stripping.

Corpus records were produced with Python string semantics, so the JVM
expressions here reproduce ``str.splitlines`` and ``str.strip`` exactly.
All of them are built-in Spark functions and stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line boundaries of Python's str.splitlines: \r\n, \n, \r, \v, \f,
# \x1c, \x1d, \x1e, \x85, U+2028 and U+2029 (Java regex syntax).
LINE_BREAK = "\\r\\n|[\\n\\r\\u000B\\f\\u001C\\u001D\\u001E\\u0085\\u2028\\u2029]"

# The 29 characters for which Python's str.isspace() is true, as a Java
# regex character class: \t \n \v \f \r, \x1c-\x1f, space, \x85, \xa0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
PY_WHITESPACE = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Line boundaries other than a plain \n.
OTHER_BREAKS = "[\\r\\u000B\\f\\u001C\\u001D\\u001E\\u0085\\u2028\\u2029]"


# The single-character line boundaries, as Python strings.
_BREAK_CHARS = ["\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x85", "\u2028", "\u2029"]


def lines(text: Column | str) -> Column:
    """``text.splitlines()`` as ``array<string>``; NULL stays NULL, '' has no lines.

    One trailing line break is cut first, so the split needs no clean-up
    afterwards.  Texts with only ``\\n`` breaks (nearly all) take the
    single-character split; the others the full pattern.
    """
    t = _col(text)
    n = F.length(t)
    body = (
        F.when(F.substring(t, -2, 2) == "\r\n", F.substring(t, F.lit(1), n - 2))
        .when(F.substring(t, -1, 1).isin(_BREAK_CHARS), F.substring(t, F.lit(1), n - 1))
        .otherwise(t)
    )
    split = F.when(body.rlike(OTHER_BREAKS), F.split(body, LINE_BREAK, -1)).otherwise(
        F.split(body, "\n", -1)
    )
    return F.when(t == "", F.array().cast("array<string>")).otherwise(split)


# The same 29 characters as a plain string, for btrim.
PY_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def py_strip(s: Column | str) -> Column:
    """``str.strip()``: remove leading and trailing Unicode white space."""
    return F.btrim(_col(s), F.lit(PY_WHITESPACE_CHARS))


def is_blank(s: Column) -> Column:
    """True when ``s.strip() == ''`` in Python."""
    return py_strip(s) == F.lit("")


def code_points(s: Column | str) -> Column:
    """Length in code points (Spark's ``length``), as INT."""
    return F.length(_col(s)).cast("int")
