"""Near-duplicate groups and repeated text against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.llm import jobs, near_duplicates, repeated_text
from marquee.llm.components import components


def sample_texts() -> list[str | None]:
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    texts: list[str | None] = [None, "", " \n", "one two", "ONE  two", "one two three", "é ü " * 200, "x" * 1500]
    passage = " ".join(word() for _ in range(90))
    for _ in range(25):
        own = [word() for _ in range(draw.randint(40, 200))]
        texts.append(" ".join(own))
        for _ in range(draw.randint(0, 5)):
            copy = [word() if draw.random() < draw.choice([0, 0.01, 0.05]) else w for w in own]
            texts.append(" ".join(copy))
        if draw.random() < 0.5:
            texts[-1] += " " + passage[draw.randint(0, 60) :]
    return [*texts, texts[-1], texts[-1]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0, "clash") for i, t in enumerate(sample_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_shingles int, spans string")


def test_groups_match_all_pairs(docs):
    texts = sample_texts()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for r in near_duplicates.group_duplicates(docs).collect():
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), group[i], group[i] == i)
    assert near_duplicates.group_duplicates(docs.where("false")).count() == 0


def test_every_pair_of_a_large_family_meets(spark):
    # Made-up texts from one template, alike below the threshold except for each and its partner far behind.
    draw, half = random.Random(6), 750
    words = lambda n: " ".join(f"w{draw.getrandbits(40)}" for _ in range(n))
    template = words(2400)
    own = [words(300) for _ in range(half)]
    rows = [(i, f"{template} {own[i % half]} {words(300)}") for i in range(2 * half)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_duplicates(docs).collect()}
    assert found == {i: i % half for i in range(2 * half)}


def test_every_pair_of_a_large_node_meets(spark):
    draw, half = random.Random(7), 4500
    codes = [draw.randbytes(32) for _ in range(half)]
    rows = [(1, i, 1 / near_duplicates.NODE, codes[i % half]) for i in range(2 * half)]
    placed = spark.createDataFrame(rows, "group long, doc long, load double, data binary")
    joined = near_duplicates.joined_in_groups(placed, near_duplicates.node_links).groupBy("component")
    found = {tuple(r["nodes"]) for r in joined.agg(F.sort_array(F.collect_list("node")).alias("nodes")).collect()}
    assert found == {(i, i + half) for i in range(half)}


def test_a_large_family_of_copies_is_compared_once(spark):
    # Made-up sets: copies with one shingle of their own, a pair apart from them, and sets without a partner.
    sets = [[*range(100), 1000 + i] for i in range(300)]
    sets += [[*range(50), *range(200, 260), 2000 + i] for i in range(2)]
    sets += [[*range(60), *range(5000 + 60 * i, 5060 + 60 * i)] for i in range(50)]
    rows = [(7, i, 1 / 100, np.array(s, np.int64).tobytes()) for i, s in enumerate(sets)]
    family = spark.createDataFrame(rows, "group long, doc long, load double, data binary")
    assert {r["doc"] for r in near_duplicates.linkable(family).collect()} == set(range(302))

    asked = []
    keep = lambda rows: asked.append(rows.count()) or near_duplicates.linkable(rows)
    component = lambda rows: {
        r["node"]: r["component"] for r in near_duplicates.joined_in_groups(rows, near_duplicates.family_links, keep).collect()
    }
    found = component(family)
    assert set(found) == set(range(302)) and len({found[i] for i in range(300)}) == 1
    assert found[300] == found[301] != found[0] and asked == [352]
    assert len(set(component(family.where("doc < 300")).values())) == 1 and asked == [352, 0]


def test_components_of_a_long_path(spark):
    path = spark.range(40).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components(path).collect()}
    assert len({found[i] for i in range(41)}) == 1
    assert found[100] == found[101] != found[0]


def test_repeats_around_a_very_common_passage(spark):
    # Made-up texts with one notice; some pairs also share the sentence after it.
    draw = random.Random(11)
    noise = lambda n: "".join(draw.choices("abcdefghij ", k=n))
    notice, more = noise(350), [noise(100) for _ in range(20)]
    texts = [noise(400) + notice + noise(400) for _ in range(12_000)]
    pairs = {i + far: more[i] for far in (0, 6_000) for i in range(20)}
    for i, shared in pairs.items():
        texts[i] = noise(400) + notice + shared + noise(300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in repeated_text.remove_repeats(docs).where("size(spans) > 0").collect()}
    assert set(found) == set(pairs)
    assert all(len(s) == 1 and s[0]["start"] <= 400 and s[0]["end"] >= 850 for s in found.values())


def test_colliding_hashes_are_told_apart():
    # With base 1 a hash is the sum of the bytes, so that made-up texts with swapped letters collide.
    draw = random.Random(12)
    gram, noise = "g" * 64, lambda n: "".join(draw.choices("abcdefgh", k=n))
    shared = noise(340)
    swapped = shared[1] + shared[0] + shared[2:] if shared[0] != shared[1] else shared[::-1]
    texts = [(gram + t).encode() for t in (shared + "x", swapped + "y", shared + "z", noise(341))]
    place, group = np.zeros(4, np.int64), np.zeros(4, np.int64)
    with pytest.raises(repeated_text.Collision):
        list(repeated_text.Suffixes(texts, place, group, base=1).repeated())
    found = repeated_text.shared_strings(texts, place, group, base=1)
    assert {(int(i), int(right)) for entries, _, n in found for i, right in zip(entries, n)} == {(0, 404), (2, 404)}


def test_long_texts_are_read_in_blocks(monkeypatch):
    draw = random.Random(13)
    data = "".join(draw.choices("abcdefgh", k=5000))
    monkeypatch.setattr(repeated_text, "BLOCK", 700)
    runs = pd.concat(repeated_text._runs(iter([pd.DataFrame({"doc": [1], "text": [data]})])))
    windows = [i for a, b in zip(runs["start"], runs["end"]) for i in range(a, b - 399)]
    assert windows == list(range(4601))
    whole = repeated_text.anchors(data.encode())
    assert set(whole["anchor"]) == set(runs["anchor"])


def test_repeats_match_all_windows(docs):
    texts = [(t or "").encode() for t in sample_texts()]
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i : i + 400]] = seen.get(t[i : i + 400], 0) + 1
    removed = 0
    for r in repeated_text.remove_repeats(docs).collect():
        t = texts[r["doc_id"]]
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        assert bytes(r["kept"]) == bytes(b for b, g in zip(t, gone) if not g), r["doc_id"]
        assert r["n_bytes"] == len(t) and len(r["spans"]) == len([s for s in bytes(gone).split(b"\0") if s])
        removed += sum(gone)
    assert removed > 5000
    assert repeated_text.remove_repeats(docs.where("false")).count() == 0


def test_columns_of_text_without_repeats(spark, scratch_dir):
    # Made-up texts: two share a passage of 450 bytes, one is missing.
    draw = random.Random(14)
    noise = lambda n: "".join(draw.choices("abcdefgh", k=n))
    shared, own = noise(450), [noise(100), noise(100)]
    rows = [(1, own[0] + "<" + shared + ">"), (2, "(" + shared + ")" + own[1]), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(map(tuple, jobs.text_without_repeats(spark, scratch_dir).collect())) == [
        (1, 552, 450, 1, digest(own[0] + "<>")),
        (2, 552, 450, 1, digest("()" + own[1])),
        (3, 0, 0, 0, digest("")),
    ]
