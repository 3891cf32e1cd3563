"""Shared helpers: run a function over whole texts in Arrow batches, and split words.

A word is a run of characters other than the space and the ASCII controls tab to carriage
return. ``bytes.split`` cuts at exactly these, unlike ``str.split``, which also cuts at other
Unicode white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\v\f\r"


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes."""
    return (text or "").encode("utf-8", "replace").split()


def map_rows(
    df: DataFrame, columns: Sequence[str], each: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Rows that ``each(*values of columns)`` yields for every row of ``df``, as ``schema``.

    The function runs in the tasks, a batch of rows at a time; memory is bounded by one batch.
    """
    kept = T._parse_datatype_string(schema)
    arrow = to_arrow_schema(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            rows = list(chain.from_iterable(map(each, *values)))
            out = zip(*rows) if rows else [()] * len(arrow)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(out, arrow)], schema=arrow)

    return df.select(*[F.col(c) for c in columns]).mapInArrow(run, kept)


#: ASCII letters in lower case and digits; every other ASCII character becomes a space.
_TERM_BYTES = bytes((b | 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
STRETCH = 1 << 20


def term_stretches(text: bytes | None, size: int = STRETCH) -> Iterator[list[bytes]]:
    """The terms of UTF-8 ``text`` in order, in lists that cover about ``size`` bytes each.

    A term is a run of ASCII letters or digits and of characters outside ASCII; only A to Z are
    lower-cased. The lists keep memory bounded however long the text is.
    """
    text = (text or b"").translate(_TERM_BYTES)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end
