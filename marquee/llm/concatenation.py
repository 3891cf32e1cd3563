"""Pack tokenised documents by laying them end to end and cutting the stream into windows.

Every document becomes token ids plus an end mark. A first pass tokenises each partition once and
notes where its documents start within it. Prefix sums over the partitions' totals, one row each,
then give every document its place in the stream of the whole corpus, and a second pass cuts it
wherever a window ends. Only the last window can be short, nothing is shuffled, and the ids are
never brought together in one place.

Defined results: a null or empty text is its end mark alone; repeated rows, and rows without a
``doc_id``, are packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.packing import END, word_ids
from marquee.llm.texts import map_rows
from marquee.session import materialize

WINDOW = 2048

_RUNS = "part long, at long, doc_id long, length long, ids binary"
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def token_runs(docs: DataFrame, tokenizer: str, end: int = END) -> DataFrame:
    """Each document's ids with the partition ``part`` it lies in and its place ``at`` there.

    Ids take two bytes each where they fit, else four.
    """
    kind = T._parse_datatype_string(_RUNS)
    schema = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, known = TaskContext.get().partitionId(), 0, word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(known.encode(text) + end.to_bytes(4, "little"), "<u4")
                small = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                rows.append((part, at, doc_id, len(ids), small.tobytes()))
                at += len(ids)
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, kind)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents in windows of ``window`` tokens, numbered by ``sequence_id``.

    A piece is what one window holds of one document, so a document that crosses a boundary has
    one on either side. With ``keep_ids`` each piece carries its ids as little-endian uint32.
    """
    runs = materialize(token_runs(docs, tokenizer, end), "token_runs")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.groupBy("part").agg(F.sum("length").alias("total"))
    # One row per partition of the input, so this is small whatever the corpus holds.
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = runs.join(F.broadcast(offsets), "part").withColumn("begin", F.col("before") + F.col("at"))

    def cut(doc_id: int | None, begin: int, length: int, ids: bytes) -> Iterator[tuple]:
        data = np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4").tobytes()
        start = 0
        while start < length:
            sequence, offset = divmod(begin + start, window)
            n = min(window - offset, length - start)
            part = data[4 * start : 4 * (start + n)]
            row = (doc_id, start, n, zlib.crc32(part), length, sequence, offset)
            yield (*row, part) if keep_ids else row
            start += n

    return map_rows(placed, ["doc_id", "begin", "length", "ids"], cut, PIECE + ", ids binary" * keep_ids)
