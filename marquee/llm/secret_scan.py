"""Find credentials in texts: fixed patterns, and strings that look randomly generated.

Three patterns give the base spans. Beside them, long unbroken strings that mix letters and digits
are put through three tests of randomness. Each measures how far a string is from *ordinary* ones,
such as identifiers, paths and product names, which are built from words:

* uniformity: generated strings use rare letters about as often as common ones;
* runs: vowels and consonants don't take turns in them as they do in words;
* serial correlation: neighbours share case and kind only by chance.

Together they give the chance that an ordinary string looks as random. False-discovery control over
all strings of a similar length then decides which are reported, so that of the strings reported
only a small share is ordinary, however many a corpus holds.

Everything is built-in DataFrame functions. Offsets are code points, ends exclusive. Defined
results: null or empty texts have no spans; repeated rows are scanned once each. UUIDs name things
and are not reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, capture group whose length counts, and its least length.
PATTERNS: list[tuple[str, str, int, int]] = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Words that an ``assign`` match must hold; a cheap test before the slow pattern.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Unbroken strings that are tested for randomness, if they mix letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

#: Letters that ordinary strings of Latin letters use most and least.
COMMON, RARE = "aeinorst", "jkqvwxz"
VOWELS = "aeiouy"
#: For a letter of an ordinary string: mean and variance of 1 if rare, -1 if common, else 0.
LETTER = (-0.54, 0.40)
#: How often neighbours in an ordinary string differ: vowels and consonants, and kinds of
#: character where a string has one case or both.
TURNS, ONE_CASE, BOTH_CASES = 0.62, 0.13, 0.33
#: Spread of the three tests' joint score over ordinary strings, whose letters are not independent.
SPREAD = 1.2
#: Upper ends of the length classes within which false discoveries are controlled.
LENGTHS = (24, 32, 48, 64, 128)
#: Share of ordinary strings among those reported.
ALPHA = 0.01
BINS_PER_E = 4
#: Matches whose places are added up at once; keeps very long texts from quadratic copying.
STRIDE = 256

SPAN = "struct<start:int,place:int,kind:string,end:int>"


def _sums_before(sizes: Column) -> Column:
    """For each number of an array the sum of those before it."""

    def add(slices: Column, each, total) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("out"))
        put = lambda acc, x: F.struct((acc["at"] + total(x)).alias("at"), F.concat(acc["out"], F.array(each(acc["at"], x))).alias("out"))
        return F.aggregate(slices, start, put)["out"]

    def within(at: Column, part: Column) -> Column:
        return F.flatten(add(F.transform(part, lambda n: F.struct(n.alias("n"), at.alias("first"))), lambda a, x: F.array(a + x["first"]), lambda x: x["n"]))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(STRIDE))
    slices = F.transform(firsts, lambda i: F.slice(sizes, i, STRIDE))
    return F.flatten(add(slices, within, lambda part: F.aggregate(part, F.lit(0), lambda a, n: a + n)))


def located(text: Column, pattern: str) -> Column:
    """All matches as structs of ``start`` and ``value``.

    Splitting at a pattern and extracting it see the same matches, so the lengths of what lies
    between them and of the matches themselves add up to each start.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("value")), lambda x: x["value"].isNotNull())
    before = _sums_before(F.transform(pairs, lambda x: x["gap"] + F.length(x["value"])))
    return F.transform(
        F.arrays_zip(pairs.alias("pair"), before.alias("before")),
        lambda x: F.struct((x["before"] + x["pair"]["gap"]).alias("start"), x["pair"]["value"].alias("value")),
    )


def _spans(matches: Column, place: int, kind: str) -> Column:
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(place).alias("place"),
            F.lit(kind).alias("kind"),
            (m["start"] + F.length(m["value"])).alias("end"),
        ),
    )


def _tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution, by a logistic approximation."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), 1.5976 * z + 0.07056 * z * z * z))))


def _randomness(value: Column) -> Column:
    """The chance that an ordinary string looks at least as random as ``value``."""
    plain = F.regexp_replace(value, "[^A-Za-z0-9]+", "")
    letters = F.lower(F.regexp_replace(plain, "[0-9]+", ""))
    n, size = F.length(letters).cast("double"), F.length(plain).cast("double")
    held = lambda group: n - F.length(F.translate(letters, group, ""))
    runs = lambda text, *groups: sum((F.regexp_count(text, F.lit(f"[{g}]+")) for g in groups), F.lit(0))
    apart = lambda seen, mean, variance: F.greatest(
        F.lit(-4.0), F.least(F.lit(4.0), F.coalesce(F.try_divide(seen - mean, F.sqrt(variance)), F.lit(0.0)))
    )

    mean, variance = LETTER
    uniformity = apart(held(RARE) - held(COMMON), mean * n, variance * n)
    pairs = F.greatest(n - 1, F.lit(0.0))
    turns = apart(TURNS * pairs, runs(letters, VOWELS, "^" + VOWELS) - 1, TURNS * (1 - TURNS) * pairs)
    share = F.when((plain == F.upper(plain)) | (plain == F.lower(plain)), ONE_CASE).otherwise(BOTH_CASES)
    serial = apart(runs(plain, "a-z", "A-Z", "0-9") - 1, share * (size - 1), share * (1 - share) * (size - 1))
    return _tail((uniformity + turns + serial) / (3**0.5 * SPREAD))


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base``, the spans of the fixed patterns, and ``tested``, the strings beside
    them with their length class and the rounded logarithm of their randomness p-value."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    small = F.lower(text)
    assigned = small.contains(ASSIGNED[0])
    for word in ASSIGNED[1:]:
        assigned = assigned | small.contains(word)
    possible = {"assign": assigned, "access": text.contains("AKIA"), "hex": text.rlike(PATTERNS[2][1])}
    none = F.array().cast(f"array<{SPAN}>")
    base = []
    for place, (kind, pattern, group, least) in enumerate(PATTERNS):
        long_enough = F.filter(
            located(text, pattern),
            lambda m: F.length(F.regexp_extract(m["value"], pattern, group)) >= least,
        )
        base.append(F.when(possible[kind], _spans(long_enough, place, kind)).otherwise(none))

    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]") & ~v.rlike(UUID)
    some = F.exists(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), mixed)

    def tested(m: Column) -> Column:
        value = m["value"]
        chance = _randomness(value)
        length = F.length(value)
        return F.struct(
            m["start"].alias("start"),
            (m["start"] + length).alias("end"),
            sum((length > end).cast("int") for end in LENGTHS).alias("length_class"),
            F.floor(BINS_PER_E * F.log(F.greatest(chance, F.lit(1e-12)))).cast("int").alias("p_bin"),
        )

    free = lambda m: ~F.exists(
        F.col("base"), lambda b: (b["start"] < m["start"] + F.length(m["value"])) & (m["start"] < b["end"])
    )
    beside = F.filter(located(text, CANDIDATE), lambda m: mixed(m["value"]) & free(m))
    nothing = F.array().cast("array<struct<start:int,end:int,length_class:int,p_bin:int>>")
    return docs.withColumn("base", F.array_sort(F.concat(*base))).withColumn(
        "tested", F.when(some, F.transform(beside, tested)).otherwise(nothing)
    )


def secret_bins(scanned: DataFrame, alpha: float = ALPHA) -> dict[int, int]:
    """Per length class the highest p-value bin whose strings are declared secrets.

    The step-up rule for false discoveries needs only how many strings lie in each bin, a table
    of bounded size: six classes of at most 112 bins.
    """
    bins = (
        scanned.select(F.explode("tested").alias("t"))
        .groupBy("t.length_class", "t.p_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    of_class = Window.partitionBy("length_class")
    ranked = bins.withColumn("upto", F.sum("n").over(of_class.orderBy("p_bin"))).withColumn(
        "all", F.sum("n").over(of_class)
    )
    found = F.exp((F.col("p_bin") + 1) / BINS_PER_E) <= alpha * F.col("upto") / F.col("all")
    return {r[0]: r[1] for r in ranked.where(found).groupBy("length_class").agg(F.max("p_bin")).collect()}


def with_spans(scanned: DataFrame, secret: dict[int, int]) -> DataFrame:
    """``scanned`` with ``spans``: the base spans and the strings declared secrets."""
    cut = F.array(*[F.lit(secret.get(k, -1_000)) for k in range(len(LENGTHS) + 1)])
    passed = F.filter("tested", lambda t: t["p_bin"] <= F.get(cut, t["length_class"]))
    random = F.transform(
        passed,
        lambda t: F.struct(
            t["start"].alias("start"), F.lit(len(PATTERNS)).alias("place"), F.lit("random").alias("kind"), t["end"].alias("end")
        ),
    )
    return scanned.withColumn("spans", F.array_sort(F.concat("base", random))).drop("tested")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span, or union of overlapping ones, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cover(acc: Column, s: Column) -> Column:
        new = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], new).otherwise(acc["out"]).alias("out")
        )

    done = F.aggregate(spans, start, cover)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every found secret masked in ``text``; all other columns stay.

    The texts are scanned twice, once to set the limits and once to mask, and never shuffled.
    """
    held = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = with_spans(scan(held), secret_bins(scan(held)))
    return found.select(
        *[redact(F.col("text"), F.col("spans")).alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    )
