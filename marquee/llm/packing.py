"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents become token ids plus an end mark; only those longer than a sequence are cut. The
pieces are dealt to partitions of bounded size, each packed by best-fit decreasing. Dual-feasible
functions give a lower bound on the sequences that a partition needs, which certifies most
partitions as optimal. Those with a gap hand in their sequences that have room; the pieces are
exchanged among them and packed again, as long as that saves sequences.

Defined results: a null or empty text is one piece holding the end mark; repeated rows are
packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.texts import map_rows, words
from marquee.session import materialize

CAPACITY = 4096
END = 1
BLOCK = 50_000
MAX_CACHED_WORDS = 600_000

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: How byte-level vocabularies write bytes: printable ones as themselves, the others from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SYMBOLS = {b: 256 + n for n, b in enumerate(_HIDDEN)}

_PLACED = "key long, length long, bin long, offset long, room long, gap long"


class WordIds(dict):
    """Token ids of words as little-endian bytes, encoded on first sight.

    The tokenizer drops white space and never joins tokens across it, so a text's ids are those
    of its words in order. Repeated words then cost a lookup. The size is bounded.
    """

    def __init__(self, path: str) -> None:
        # A task has one core; the library's thread pool would wait on the others' work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)

    def _letters(self, word: str) -> bytes:
        """Ids of lower-case Latin letters, straight from the model: nothing is left to normalise."""
        byte_level = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(byte_level)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        # Case is dropped and a mark after letters is a token of its own, so a Latin word in
        # another case or with other punctuation is put together from what is known.
        text = word.decode()
        low = text.lower()
        if low.isalpha() and max(low) < "\u0250":
            ids = self._letters(text) if low == text else self[low.encode()]
        elif low[-1] in ".,!?;:" and low[:-1].isalpha() and max(low) < "\u0250":
            ids = self[low[:-1].encode()] + self[low[-1].encode()]
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, words(text)))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One cache per Python worker, kept from task to task."""
    return WordIds(path)


def pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END, keep_ids: bool = False
) -> DataFrame:
    """The pieces of every document, and with ``keep_ids`` their ids as little-endian uint32."""

    def cut(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        data = word_ids(tokenizer).encode(text) + end.to_bytes(4, "little")
        for n, at in enumerate(range(0, len(data), 4 * capacity)):
            part = data[at : at + 4 * capacity]
            row = (doc_id, n, at // 4, len(part) // 4, zlib.crc32(part))
            yield (*row, part) if keep_ids else row

    return map_rows(docs, ["doc_id", "text"], cut, PIECE + ", ids binary" * keep_ids)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that ``lengths`` need at least, by two families of dual-feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = -(-int((count * size).sum()) // capacity)
    # Pieces over capacity - t count as a whole sequence, those under t as nothing.
    upto, volume = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    whole = upto[-1] - upto[capacity - t]
    best = max(best, int((whole + -(-(volume[capacity - t] - volume[t - 1]) // capacity)).max()))
    for k in range(1, 21):
        scaled = (k + 1) * size
        share = np.where(scaled % capacity == 0, size * k, (scaled // capacity) * capacity)
        best = max(best, -(-int((count * share).sum()) // (k * capacity)))
    return best


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best-fit decreasing: per piece its sequence and offset, and per sequence the room left.

    ``open_`` has a bit for each amount of room that some sequence has, so the tightest fit is
    the lowest bit at or above the piece's length.
    """
    place, offset, room = [0] * len(lengths), [0] * len(lengths), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[i]
        fits = open_ >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            b = by_room[left].pop()
            if not by_room[left]:
                open_ &= ~(1 << left)
        else:
            left, b = capacity, len(room)
            room.append(capacity)
        place[i], offset[i] = b, capacity - left
        room[b] = left - n
        by_room[left - n].append(b)
        open_ |= 1 << (left - n)
    return place, offset, room


def _pack(capacity: int, turn: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def block(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        place, offset, room = best_fit(rows["length"].tolist(), capacity)
        first = (turn << 58) | (int(group[0]) << 20)
        return pd.DataFrame(
            {
                "key": rows["key"],
                "length": rows["length"],
                "bin": np.array(place, "int64") + first,
                "offset": offset,
                "room": np.array(room, "int64")[place],
                "gap": len(room) - lower_bound(rows["length"].to_numpy(), capacity),
            }
        )

    return block


def _deal(rows: DataFrame, n: int, turn: int, block: int) -> DataFrame:
    return rows.withColumn("_block", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(n // block + 1)))


def pack(parts: DataFrame, capacity: int = CAPACITY, block: int = BLOCK, turns: int = 3) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``; ``turns`` bounds the exchanges."""
    parts = materialize(parts.withColumn("key", F.monotonically_increasing_id()), "pieces")
    lengths = parts.select("key", "length")
    n = parts.count()
    settled = None
    for turn in range(turns):
        placed = materialize(
            _deal(lengths, n, turn, block).groupBy("_block").applyInPandas(_pack(capacity, turn), _PLACED), "placed"
        )
        loose = (F.col("gap") > 0) & (F.col("room") > 0)
        last = turn == turns - 1
        if not last:
            found = placed.where(loose).agg(
                F.count(F.lit(1)), F.countDistinct("bin"), F.ceil(F.sum("length") / capacity)
            ).first()
            # Nothing to save if the loose sequences are already as few as their tokens allow.
            last = not found[0] or found[1] <= found[2]
        kept = placed if last else placed.where(~loose)
        settled = kept if settled is None else settled.unionByName(kept)
        if last:
            break
        n, lengths = found[0], placed.where(loose).select("key", "length")
    places = settled.select("key", F.col("bin").alias("sequence_id"), "offset")
    return parts.join(places, "key").drop("key")
