"""Quality rules, packing and mixing against plain versions on small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import mixing, packing, quality_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long, failed long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: null, empty, white space only, Unicode spaces inside words, repeats, long lines.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c a b c a b",
    "x y z w \x1cq\n\nline\nline\n line\n",
    "# * $ | < > %% && plain",
    "same line here\n" * 9 + "other",
    " ".join(f"w{i}" for i in range(60)),
    " ".join(f"w{i}" for i in range(60)),
    "LOUD WORDS!! " * 40,
    "ünï çödé \U0001f600 " * 30,
    " ".join(f"t{i % 977}" for i in range(9000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b", "é"][i % 4], 0, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


def test_measurements_match_a_plain_count(docs):
    got = {r["doc_id"]: r for r in quality_rules.ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        seen = defaultdict(list)
        for k in range(len(words) - 2):
            seen[tuple(words[k : k + 3])].append(k)
        covered = {k + j for at in seen.values() if len(at) > 1 for k in at for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert got[i]["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["n_repeat_words"] == len(covered)


def test_policies_and_ablations_read_the_ledger_only(docs):
    ledger = quality_rules.ledger(docs)
    base = {r["doc_id"]: r["kept"] for r in quality_rules.apply_policy(ledger, "base").collect()}
    assert base[8] and not base[0] and not base[4]
    only = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablations(ledger, "base").collect()}
    rows = ledger.select("n_words", "n_repeat_words").collect()
    few = [r[0] < 50 for r in rows]
    repeated = [100 * r[1] > 50 * r[0] for r in rows]
    assert only["few_words"] == (sum(few), sum(a and not b for a, b in zip(few, repeated)))
    assert only["repeated_phrases"] == (sum(repeated), sum(b and not a for a, b in zip(few, repeated)))


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack(packing.pieces(docs.union(docs.limit(3)), path, capacity=512, keep_ids=True), capacity=512).collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
    for i, text in enumerate(TEXTS):
        parts = sorted(by_doc[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(dict((r["piece"], bytes(r["ids"])) for r in parts).values()), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= -(-total // 512) + 1


def test_lower_bound_never_exceeds_best_fit():
    draw = np.random.default_rng(3)
    for n in (1, 5, 40, 300):
        for top in (20, 60, 100):
            lengths = draw.integers(1, top + 1, n)
            place, offset, room = packing.best_fit(lengths.tolist(), 100)
            fill = Counter()
            for b, size in zip(place, lengths):
                fill[b] += int(size)
            assert all(fill[b] == 100 - left for b, left in enumerate(room))
            assert packing.lower_bound(lengths, 100) <= len(room)
    # Pieces of just over half a sequence need one each, which their sum does not show.
    assert packing.lower_bound(np.full(10, 51), 100) == 10


def test_packing_exchanges_between_blocks(spark):
    rows = spark.createDataFrame([(i, 30 + i % 3) for i in range(90)], "doc_id long, length long")
    packed = packing.pack(rows, capacity=100, block=10).collect()
    assert len(packed) == 90
    assert len({r["sequence_id"] for r in packed}) <= 36


def test_mix_meets_its_targets(spark):
    draw = np.random.default_rng(5)
    sizes = {None: 700, "a": 3000, "b": 60, "c": 900}
    rows = [(int(k), " ".join("w" * int(n)), s) for s, m in sizes.items() for k, n in enumerate(draw.integers(0, 90, m))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    got = mixing.mix(docs, block=500).collect()
    again = mixing.mix(docs.repartition(3), block=500).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert len(got) == len(rows)

    total = {s: 0 for s in sizes}
    for _, text, s in rows:
        total[s] += len(text.split())
    weights, budget, target = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), 1.5 * sum(total.values()), {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in target}
        left = budget - sum(target.values())
        over = [s for s, w in open_.items() if left * w / sum(open_.values()) > 2 * total[s]]
        if not over:
            target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
            break
        target |= {s: 2.0 * total[s] for s in over}
    taken = Counter()
    for r in got:
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["times"] <= 2
        taken[r["source"]] += r["size"] * r["times"]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 90


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert quality_rules.apply_policy(quality_rules.ledger(none)).count() == 0
    assert packing.pack(packing.pieces(none, path)).count() == 0
    assert mixing.mix(none).count() == 0
