"""The secret scan and preference formatting against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from marquee.llm import preferences, secret_scan

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
PLAIN = [("assign", ASSIGN, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]

# All credentials here are made up for the test.
_draw = random.Random(11)
_key = lambda symbols, n: "".join(_draw.choice(symbols) for _ in range(n))
HEX, B64 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
TEXTS = [
    None,
    "",
    f'é\U0001f600 token = "{_key(HEX, 40)}" and PassWord:short then api_key=\'{_key(B64, 24)}\'',
    "token: token = abcdefghijk secret=secret=abcdefghij",
    f"AKIA{_key(B64[:26], 16)} AKIAB {_key(HEX, 31)} {_key(HEX, 64)}{_key(HEX, 9)}",
    "password=aaaaaaaa" * 3,
    f"free {_key(B64, 44)} standing",
    "plain-words-with-dashes-and-1-number aaaaaaaaaaaaaaaaaaaaaaaaaaaa1 a/long/path/with/many/parts/v2/index",
    "plain words only " * 500,
]


def test_spans_match_a_plain_search(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] * 2
    scanned = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, start string"))
    found = secret_scan.with_spans(scanned, secret_scan.secret_bins(scanned)).withColumn("base_list", secret_scan.listed(F.col("base")))
    got = found.withColumn("all_list", secret_scan.listed(F.col("spans"))).collect()
    assert len(got) == len(rows)
    for r in got:
        want = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, pattern, group, least) in enumerate(PLAIN)
            for m in pattern.finditer(TEXTS[r["doc_id"]] or "")
            if len(m[group]) >= least
        ]
        assert r["base_list"] == ",".join(x[2] for x in sorted(want)), r["doc_id"]
        assert set(r["base_list"].split(",")) <= set(r["all_list"].split(",")) | {""}
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[6]["all_list"] == "random:5:49"
    assert by_id[7]["all_list"] == by_id[8]["all_list"] == ""
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_redaction_keeps_all_other_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    scanned = secret_scan.scan(docs)
    found = secret_scan.with_spans(scanned, {k: 0 for k in range(6)})
    for r in found.withColumn("clean", secret_scan.redact(F.col("text"), F.col("spans"))).collect():
        text, out, at = r["text"], "", 0
        for s in r["spans"]:
            if s["start"] >= at:
                out += text[at : s["start"]] + "[secret]"
            at = max(at, s["end"])
        assert r["clean"] == (text if text is None else out + text[at:])


# Names of things, as texts about software, products and science hold them.
ORDINARY = """MacBookPro16inch2021M1 sha1WithRSAEncryption2 Covid19ResponseTeam2020 getElementsByClassName2
application/vnd/ms-excel12/sheet HTTP2ServerConnectionFactory3 user_profile_image_url_https_v2 com/google/android/gms/v11/ads
2021-01-15T12-30-45Z-backup Windows10ProfessionalEdition64bit release-candidate-2023-11-rc1 x86_64-unknown-linux-gnu-gcc9
node_modules/lodash4/fp/convert AES256EncryptionServiceProvider samsung-galaxy-s21-ultra-5g-case utf8mb4_unicode_520_ci_collation
BoeingAirbusA380Aircraft747Jumbo Bundesliga2Spieltag14Ergebnisse img/products/2020/winter/jacket1 WPA2EnterprisePEAPMSCHAPv2
123e4567-e89b-12d3-a456-426614174000 aaaaaaaaaaaaaaaaaaaaaaaaaaaaa1 ABCDEFGHIJKLMNOPQRSTUVWXYZ012345""".split()


def test_keys_are_found_and_ordinary_names_are_not(spark):
    keys = [_key(B64, 28 + k % 20) for k in range(100)]
    texts = [f"é the {name} is here" for name in ORDINARY] + [f"use {key} now" for key in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.without_secrets(docs).collect()}
    assert [clean[i] for i in range(len(ORDINARY))] == texts[: len(ORDINARY)]
    assert sum(clean[len(ORDINARY) + i] == "use [secret] now" for i in range(100)) >= 95
    # Without any key in the corpus, nothing is reported either.
    alone = docs.where(F.col("doc_id") < len(ORDINARY))
    assert {r["text"] for r in secret_scan.without_secrets(alone).collect()} == set(texts[: len(ORDINARY)])


def test_many_matches_in_one_text(spark):
    text = "x AKIA" + "A" * 16 + " é\U0001f600 "
    row = spark.createDataFrame([(text * 3000,)], "text string").select(secret_scan.located(F.col("text"), "AKIA[A-Z0-9]+").alias("m")).first()
    assert [m["start"] for m in row["m"]] == [k * len(text) + 2 for k in range(3000)]


def test_preference_pairs(spark):
    # Made-up chat turns.
    shared = [(k, ("user", "assistant")[k % 2], f"turn {k}") for k in range(7)]
    chosen = {1: [*shared, (7, "assistant", "good"), (8, "user", "thanks"), (9, "assistant", "bye")], 2: shared, 3: [(0, "user", "hi")]}
    rejected = {1: [*shared, (7, "assistant", "bad")], 2: [*shared, shared[-1]], 4: [(None, None, None)]}
    frame = lambda side: spark.createDataFrame(
        [(p, *t, "x") for p, turns in side.items() for t in turns], "pair_id long, turn long, role string, text string, part string"
    )
    for chunk in (3, 64):
        rows = preferences.format_pairs(frame(chosen), frame(rejected), chunk=chunk).orderBy("chunk").collect()
        text, learnt = {}, {}
        for r in rows:
            key = (r["pair_id"], r["part"])
            text[key] = text.get(key, "") + r["text"]
            learnt[key] = learnt.get(key, "") + "".join(r["text"][m["start"] : m["end"]] for m in r["mask"])
        show = lambda turns: "".join(f"<|{role}|>\n{said}<|end|>\n" for _, role, said in turns)
        assert text[1, "prompt"] == show(shared) and learnt[1, "prompt"] == ""
        assert text[1, "chosen"] == show(chosen[1][7:])
        assert learnt[1, "chosen"] == "good<|end|>\nbye<|end|>\n"
        assert learnt[1, "rejected"] == "bad<|end|>\n"
        assert text[2, "prompt"] == show(shared) and (2, "chosen") not in text
        assert text[3, "chosen"] == show(chosen[3]) and (3, "prompt") not in text
        assert text[4, "rejected"] == "<|unknown|>\n<|end|>\n"
    assert preferences.format_pairs(frame(chosen).where("false"), frame(rejected).where("false")).count() == 0
