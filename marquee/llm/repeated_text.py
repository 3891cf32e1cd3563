"""Find every stretch of text that repeats, in one document or across the corpus.

A byte is removed if a string of ``LENGTH`` bytes covers it that also starts anywhere else. Sorting
all suffixes of a corpus would find these strings, but moves every position. Here the suffixes
are thinned first: of every window of ``LENGTH`` bytes only the 64-byte gram with the smallest
hash is an anchor, and equal windows have equal anchors at the same place. Neighbouring windows
share their anchor, so there is one run of windows per 170 bytes or so.

Runs that are equal as a whole are found by counting 128-bit digests of their bytes. The rest, where a repeated passage
begins or ends, are compared by a suffix sort of the text at their anchors: prefix polynomial
hashes and a binary search give the common extension of two suffixes, so a merge sort needs a
logarithmic number of hash comparisons each. Suffixes that agree to the right form intervals of the
sorted order; the order of the reversed text to the left then gives the longest common string
around each anchor. Reported strings are compared byte by byte; if two differ, their group is sorted
again by hashes of another base. An anchor with too many different runs for one task is not sorted:
128-bit hashes of all windows of its runs are counted, and those found twice are repeats.

Defined results: null texts are empty; texts shorter than ``LENGTH`` bytes keep everything;
repeated rows repeat each other's text and lose it all. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import map_rows
from marquee.operators.skew import salted_join
from marquee.session import materialize

LENGTH = 400
GRAM = 64
#: Runs of one anchor that are sorted together; those of a larger group are compared by window hashes.
SORTED = 5_000
#: Windows of a text that are looked at together, which bounds memory on very long texts.
BLOCK = 1 << 22

_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 28) - 1)


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for factor in (base, pow(base, -1, 2**64)):
        row = np.full(n, factor, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


class Prefixes:
    """Prefix hashes of some bytes; the hash of any substring takes one subtraction."""

    def __init__(self, data: bytes, base: int = _BASE) -> None:
        self.data = np.frombuffer(data, np.uint8)
        power, self.inverse = _powers(1 << max(16, len(data).bit_length()), base)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def anchors(data: bytes) -> dict[str, np.ndarray | list[bytes]]:
    """Runs of windows with one anchor: first window, end of the last, anchor, its hash, and the run's digest."""
    p = Prefixes(data)
    n = len(data) - GRAM + 1
    grams = (p.sums[GRAM:] - p.sums[:n]) * p.inverse[:n]
    # Hash above, place below: the minimum is the leftmost gram of the smallest hash.
    low = (_mixed(grams) & ~_PLACE) | np.arange(n, dtype=np.uint64)
    width, reach = 1, LENGTH - GRAM + 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    windows = len(data) - LENGTH + 1
    low = np.minimum(low[:windows], low[reach - width :][:windows])
    at = (low & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    end = np.r_[first[1:], windows] - 1 + LENGTH
    at = at[first]
    return {
        "start": first,
        "end": end,
        "anchor": at,
        "gram": grams[at].view(np.int64),
        "whole": [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(first.tolist(), end.tolist())],
    }


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        # One table per batch: a table per document would take longer than its hashes.
        found: dict[str, list] = {c: [] for c in ("doc", "start", "end", "anchor", "gram", "whole")}
        for doc, text in zip(rows["doc"], rows["text"]):
            data = (text or "").encode("utf-8", "replace")
            # A run cut by the end of a block is two runs with one anchor, which meet all others there.
            for at in range(0, len(data) - LENGTH + 1, BLOCK):
                runs = anchors(data[at : at + BLOCK + LENGTH - 1])
                found["doc"].append(np.full(len(runs["start"]), doc))
                for c in ("start", "end", "anchor"):
                    found[c].append(runs[c] + at)
                found["gram"].append(runs["gram"])
                found["whole"] += runs["whole"]
        if found["whole"]:
            yield pd.DataFrame({c: v if c == "whole" else np.concatenate(v) for c, v in found.items()})


class Collision(ArithmeticError):
    """Two different strings have one hash."""


class Suffixes:
    """The text around anchors, one entry per run, for sorting and comparing."""

    def __init__(self, texts: list[bytes], anchor: np.ndarray, group: np.ndarray, base: int = _BASE) -> None:
        size = np.array([len(t) for t in texts])
        self.text = b"".join(texts)
        self.prefixes = Prefixes(self.text, base)
        self.start = np.cumsum(size) - size
        self.at, self.end, self.group = self.start + anchor, self.start + size, group

    def common(self, i: np.ndarray, j: np.ndarray, left: bool) -> np.ndarray:
        """Bytes on which ``i`` and ``j`` agree from their anchors on, by binary search."""
        a, b = self.at[i], self.at[j]
        high = np.minimum(a - self.start[i], b - self.start[j]) if left else np.minimum(self.end[i] - a, self.end[j] - b)
        low = np.zeros(len(a), np.int64)
        while (low < high).any():
            mid = (low + high + 1) // 2
            if left:
                same = self.prefixes.hashes(a - mid, a) == self.prefixes.hashes(b - mid, b)
            else:
                same = self.prefixes.hashes(a, a + mid) == self.prefixes.hashes(b, b + mid)
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def _symbol(self, i: np.ndarray, n: np.ndarray, left: bool) -> np.ndarray:
        """The byte after ``n`` bytes in the direction, -1 at the end."""
        place = self.at[i] - 1 - n if left else self.at[i] + n
        inside = place >= self.start[i] if left else place < self.end[i]
        return np.where(inside, self.prefixes.data[np.where(inside, place, 0)].astype(np.int64), -1)

    def order(self, left: bool) -> np.ndarray:
        """Entries by group and then by their text in the direction: a merge sort of all groups at once."""
        order = np.argsort(self.group, kind="stable")
        group = self.group[order]
        first = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        size = np.diff(np.r_[first, len(group)])
        base, size = np.repeat(first, size), np.repeat(size, size)
        place = np.arange(len(order)) - base
        width = 1
        while width < size.max():
            half = place // width
            other = (half ^ 1) * width
            low, high = np.zeros(len(order), np.int64), np.clip(size - other, 0, width)
            while (open_ := np.flatnonzero(low < high)).size:
                mid = (low[open_] + high[open_]) // 2
                i, j = order[open_], order[base[open_] + other[open_] + mid]
                n = self.common(i, j, left)
                x, y = self._symbol(i, n, left), self._symbol(j, n, left)
                # Equal ones of the left half come first.
                after = (y < x) | ((y == x) & (half[open_] % 2 == 1))
                low[open_], high[open_] = np.where(after, mid + 1, low[open_]), np.where(after, high[open_], mid)
            place = half // 2 * 2 * width + place % width + low
            merged = np.empty_like(order)
            merged[base + place] = order
            order, place = merged, np.arange(len(order)) - base
            width *= 2
        return order

    def repeated(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Entries with the bytes left and right of the anchor that some other entry shares."""
        order = self.order(left=False)
        rank = np.empty_like(order)
        rank[self.order(left=True)] = np.arange(len(order))
        same = self.group[order[1:]] == self.group[order[:-1]]
        right = np.where(same, self.common(order[1:], order[:-1], left=False), -1)
        for r in np.unique(right[right >= GRAM])[::-1]:
            # Entries that agree on r bytes to the right are neighbours; take intervals new at r.
            interval = np.r_[0, np.cumsum(right < r)]
            new = np.bincount(interval[1:], weights=right == r) > 0
            inside = np.flatnonzero(new[interval] if len(new) > interval[-1] else np.zeros(len(order), bool))
            by_left = inside[np.lexsort((rank[order[inside]], interval[inside]))]
            i, j = by_left[1:], by_left[:-1]
            together = interval[i] == interval[j]
            i, j = order[i[together]], order[j[together]]
            left = self.common(i, j, left=True)
            long_enough = left + r >= LENGTH
            i, j, left = i[long_enough], j[long_enough], left[long_enough]
            for a, b, n in zip(self.at[i], self.at[j], left):
                if self.text[a - n : a + r] != self.text[b - n : b + r]:
                    raise Collision
            yield np.r_[i, j], np.r_[left, left], np.full(2 * len(i), r)


def shared_strings(texts: list[bytes], anchor: np.ndarray, group: np.ndarray, base: int = _BASE) -> list[tuple]:
    """:meth:`Suffixes.repeated` with hashes of ``base``, or of the next one under which no two strings collide."""
    for step in count():
        try:
            return list(Suffixes(texts, anchor, group, (base + step * (_BASE - 1)) % 2**64).repeated())
        except Collision:
            continue


def _partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches at the runs of each gram, for rows sorted by gram."""

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        place = rows["anchor"].to_numpy() - rows["start"].to_numpy()
        shared = shared_strings(rows["text"].tolist(), place, rows["gram"].to_numpy())
        doc, anchor = rows["doc"].to_numpy(), rows["anchor"].to_numpy()
        found = [(doc[i], anchor[i] - left, anchor[i] + right) for i, left, right in shared]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("doc", "start", "end"), columns)), dtype="int64").drop_duplicates()

    held = None
    for rows in batches:
        held = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if len(held) < SORTED:
            continue
        last = (held["gram"] == held["gram"].iloc[-1]).to_numpy()
        if not last.all():
            yield compared(held[~last])
            held = held[last]
    if held is not None and len(held):
        yield compared(held)


def _common_windows(runs: DataFrame) -> DataFrame:
    """The windows of ``runs`` that are found twice or more, by two 64-bit hashes each."""
    at = F.explode(F.sequence(F.lit(0), F.length("text") - LENGTH)).alias("at")
    window = F.expr(f"substring(text, at + 1, {LENGTH})")
    hashes = [F.xxhash64(F.lit(seed), window).alias(f"h{seed}") for seed in (1, 2)]
    windows = runs.select("doc", "start", "text", at).select("doc", (F.col("start") + F.col("at")).alias("start"), *hashes)
    twice = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    twice = materialize(twice, "common_windows")
    # A window can be in very many runs, so its copies are spread over tasks.
    found = salted_join(windows, twice.drop("n"), ["h1", "h2"], counts=twice, rows="n", spread=["doc", "start"])
    return found.select("doc", "start", (F.col("start") + LENGTH).alias("end"))


_RUN = "doc long, start long, end long, anchor long, gram long, whole binary"


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """``doc`` and ``spans``, overlapping byte ranges to remove, for rows of ``doc`` and ``text``."""
    runs = materialize(keyed.select("doc", "text").mapInPandas(_runs, _RUN), "runs")
    kinds = materialize(
        runs.groupBy("gram", "whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "end", "anchor")).alias("one")
        ),
        "kinds",
    )
    copied = kinds.where("n > 1").select("whole", "n")
    whole = salted_join(
        runs.select("whole", "doc", "start", "end"), copied.drop("n"), "whole", counts=copied, rows="n", spread=["doc", "start"]
    ).drop("whole")

    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    several = several.select("gram", (F.col("kinds") > SORTED).alias("many"))
    cuts = (
        kinds.join(several, "gram")
        .select("one.doc", F.struct("one.start", "one.end", "one.anchor", "gram", "many").alias("cut"))
        .groupBy("doc")
        .agg(F.collect_list("cut").alias("cuts"))
    )

    def cut(doc: int, text: str, cuts: list[dict]) -> Iterator[tuple]:
        data = text.encode("utf-8", "replace")
        for c in cuts:
            yield doc, c["gram"], c["start"], c["anchor"], c["many"], data[c["start"] : c["end"]]

    once = keyed.join(cuts.hint("merge"), "doc")
    schema = "doc long, gram long, start long, anchor long, many boolean, text binary"
    around = materialize(map_rows(once, ["doc", "text", "cuts"], cut, schema), "around")
    edges = (
        around.where("NOT many")
        .drop("many")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInPandas(_partial, "doc long, start long, end long")
    )
    spans = whole.union(edges).union(_common_windows(around.where("many")))
    return spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document ``n_bytes``, the maximal removed ``spans`` and ``kept``, the bytes that remain."""
    # Rows with one id and one text are the same document twice and get the same result.
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    spans = repeated_spans(keyed)

    def each(doc_id: int | None, text: str | None, spans: list[dict] | None) -> Iterator[tuple]:
        data = (text or "").encode("utf-8", "replace")
        merged: list[list[int]] = []
        for s in sorted((s["start"], s["end"]) for s in spans or ()):
            if merged and s[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], s[1])
            else:
                merged.append([*s])
        edges = [0, *(x for s in merged for x in s), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        yield doc_id, len(data), [{"start": a, "end": b} for a, b in merged], kept

    return map_rows(
        keyed.join(spans.hint("merge"), "doc", "left"),
        ["doc_id", "text", "spans"],
        each,
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
    )
