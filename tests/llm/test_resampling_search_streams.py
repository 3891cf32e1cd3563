"""Importance resampling, ranked search and concatenated packing against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import concatenation, importance_resampling, lexical_search, texts
from marquee.llm.jobs import concatenated_sequences, matching_documents, target_like_documents, tokenizer_path

FEATURE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    words = ["Alpha", "beta", "gam-ma", "ÉTÉ", "naïve", "x1", "42", "the", "the", "The", "don't", "語", "omega end", "a_b"]
    rows = [" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(n)]
    return [None, "", "...", "the " * 900, *rows, rows[0], rows[0]]


@pytest.fixture()
def folder(spark, scratch_dir):
    """Documents with clashing column names, a missing id, repeated rows and ids, and odd texts."""
    docs = [(i, t, "clash", 1) for i, t in enumerate(made_up(1, 300))]
    docs += [(None, "beta the 42 " * 9, "clash", 1), docs[5], docs[5]]
    items = [(i, t) for i, t in enumerate(made_up(2, 12))] + [(3, "omega"), (None, "alpha 語")]
    spark.createDataFrame(docs, "doc_id long, text string, term string, part int").repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def tables(spark, folder):
    read = lambda t, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()]
    return read("documents", "doc_id"), read("benchmark", "item_id")


def test_stretches_cut_between_terms():
    text = "Ab cd-EF é語 " * 50
    whole = [w.encode() for w in TERM.findall(lower(text))]
    for size in (1, 7, 100, 10_000):
        assert [w for part in texts.term_stretches(text.encode(), size) for w in part] == whole
    assert not list(texts.term_stretches(None)) and not list(texts.term_stretches(b""))


def test_features_are_the_same_in_stretches(monkeypatch):
    text = ("one two three four five " * 20).encode()
    whole = Counter(h for _, hashes in importance_resampling.feature_hashes(text) for h in hashes.tolist())
    stretches = texts.term_stretches
    monkeypatch.setattr(importance_resampling, "term_stretches", lambda t: stretches(t, 3))
    assert Counter(h for _, hashes in importance_resampling.feature_hashes(text) for h in hashes.tolist()) == whole


def plain_resampling(docs, items):
    def features(text):
        w = FEATURE_WORD.findall(lower(text))
        runs = [" ".join(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1)]
        return len(w), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    s, t = (Counter(b for _, x in rows for b in features(x)[1]) for rows in (docs, items))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out, able = [], []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(map(gain, found))
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        row = [doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        out.append(row)
        able += [row] * (n >= 20)
    able.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[: 5 * len(able) // 100]):
        row[4] = rank + 1
    return Counter(map(tuple, out))


def test_drawn_documents_match_a_plain_version(spark, folder):
    got = target_like_documents(spark, folder)
    assert got.columns[:5] == ["doc_id", "n_features", "weight", "score", "rank"]
    want = plain_resampling(*tables(spark, folder))
    assert Counter(tuple(r)[:5] for r in got.collect()) == want
    assert sum(r[4] is not None for r in want.elements()) > 3


@pytest.mark.parametrize("margin", [0.0001, 0.002, 0.9])
def test_cutoff_among_many_equal_scores(spark, margin):
    rows = [(i, float(i % 3 == 0) * 5) for i in range(1000)] + [(None, 5.0)]
    scored = spark.createDataFrame(rows, "doc_id long, score double")
    ranks = importance_resampling.draw(scored, F.lit(True), percent=20, margin=margin).where("rank IS NOT NULL").collect()
    assert {r["doc_id"]: r["rank"] for r in ranks} == {3 * k: k + 1 for k in range(200)}


def plain_search(docs, items):
    terms = [(d, Counter(TERM.findall(lower(t)))) for d, t in docs]
    terms = [(d, c) for d, c in terms if c]
    n_all, length = len(terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(TERM.findall(lower(text)))
    out = Counter()
    for item, wanted in queries.items():
        found = []
        for doc_id, c in terms:
            m = 10 + 90 * c.total() * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted & c.keys())
            found += [(-score, -1 if doc_id is None else doc_id, doc_id)] * (score > 0)
        out.update((item, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(found, key=lambda x: x[:2])[:10]))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_search_matches_a_plain_version(spark, folder, monkeypatch, small):
    docs, items = tables(spark, folder)
    if small:
        read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet")
        monkeypatch.setattr(lexical_search, "QUERY_TERMS", 20)
        got = lexical_search.search(read("documents"), read("benchmark"))
    else:
        got = matching_documents(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == plain_search(docs, items)


def test_pruned_lists_keep_every_top_document():
    """Many blocks and small shards, where most lists and blocks can be passed over."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(200)]
    docs = [(i, " ".join(draw.choices(words, weights=[1 / (k + 1) for k in range(200)], k=draw.randrange(1, 80)))) for i in range(6000)]
    terms = [Counter(t.split()) for _, t in docs]
    n_terms = sum(c.total() for c in terms)
    shard = lexical_search._Shard()
    for doc_id, text in docs:
        shard.add(doc_id, text.encode(), len(docs), n_terms)
    frame = shard.lists(7).to_pandas()
    queries = {q: [(w.encode(), draw.randrange(1, 9000)) for w in draw.sample(words, 12)] for q in range(40)}
    got = lexical_search._search(queries, 10)(frame)
    for q, weights in queries.items():
        part = lambda c, t: 10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * len(docs) // n_terms))
        scores = [(-sum(w * part(c, t.decode()) for t, w in weights if t.decode() in c), i) for i, c in enumerate(terms)]
        rows = got[got["item_id"] == q]
        assert [(-s, d) for s, d in zip(rows["score"], rows["doc_id"])] == sorted(scores)[:10]


def test_streams_restore_every_document(spark, folder):
    docs, _ = tables(spark, folder)
    assert concatenated_sequences(spark, folder).columns == concatenation.PIECE.replace(" long", "").split(", ")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = [*docs, (90_001, "a <|endoftext|> b<|startoftext|>c"), (90_002, "long " * 5000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    rows = concatenation.pack(frame, tokenizer_path(), window=64, keep_ids=True).collect()
    sequences, restored = {}, Counter()
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and zlib.crc32(r["ids"]) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
    lengths = sorted(sum(n for _, n in spans) for spans in sequences.values())
    assert set(lengths[1:]) == {64}
    # Pieces of one document follow each other in the stream, also where rows repeat.
    rows.sort(key=lambda r: (r["sequence_id"], r["offset"]))
    data = b""
    for r in rows:
        data = (data if r["start"] else b"") + r["ids"]
        if r["start"] + r["length"] == r["doc_tokens"]:
            restored[r["doc_id"], data] += 1
    encode = lambda t: b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
    assert restored == Counter((d, encode(t)) for d, t in docs)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert importance_resampling.resample(none, items).count() == 0
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(none.union(spark.createDataFrame([(1, "a")], none.schema)), items.where("false")).count() == 0
    assert concatenation.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
