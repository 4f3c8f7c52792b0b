"""Arrow columns handled a few rows at a time.

Spark hands a Python step up to 10,000 rows at once.  As Python objects they
take several times their size, so a step turns only a few of them into objects
before it packs their results again: its memory follows the largest rows, not
the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

ROWS_AT_ONCE = 64


def map_rows(f: Callable[..., list], result: pa.DataType, *columns: pa.Array) -> pa.Array:
    """``f`` of the columns' values as lists, one result a row, called on ``ROWS_AT_ONCE`` rows."""
    parts = [
        pa.array(f(*[c.slice(i, ROWS_AT_ONCE).to_pylist() for c in columns]), type=result)
        for i in range(0, len(columns[0]), ROWS_AT_ONCE)
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], type=result)
