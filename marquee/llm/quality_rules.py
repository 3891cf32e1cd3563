"""Rule-based quality filter with a ledger of failures.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so that a policy -- a named, versioned set of rules -- is a bit mask, and a change of
policy or an ablation is an aggregation over the ledger that never reads the texts again.

Defined results: a null or empty text has no words, measures 0 everywhere and fails
``few_words``. Repeated rows get a ledger row each. Columns other than the id and the text are
ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import SPACES, map_rows

SYMBOLS = "#*$%&|<>"

LEDGER = (
    "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_lines long, n_capital_words long"
)

#: Each rule is a condition on the measurements that a document fails; its place is its bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND n_dup_lines >= 3",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "capitals": "100 * n_capital_words > 40 * n_words",
}

#: Policies by version. A verdict can be recomputed from a ledger for any of them.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def measure(doc_id: int | None, text: str | None) -> Iterator[tuple]:
    """One row of measurements of a whole text; see ``LEDGER``."""
    text = text or ""
    found = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(found, found[1:], found[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    yield (
        doc_id,
        len(found),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(bytes.isupper, found)),
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every document and ``failed``, the bits of the rules it fails."""
    measured = map_rows(docs, [id_col, text_col], measure, LEDGER)
    bits = [
        F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())
    ]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumnRenamed("id", id_col).withColumn("failed", failed.cast("long"))


def mask(rules: Sequence[str]) -> int:
    """The bits of ``rules``."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in set(rules))


def apply_policy(
    kept: DataFrame, policy: str = "v1", policies: Mapping[str, Sequence[str]] = POLICIES
) -> DataFrame:
    """The ledger with ``kept``: whether a document passes every rule of ``policy``."""
    return kept.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(policies[policy]))) == 0)


def ablations(
    kept: DataFrame, policy: str = "v1", policies: Mapping[str, Sequence[str]] = POLICIES
) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it removes."""
    within = F.col("failed").bitwiseAND(F.lit(mask(policies[policy])))
    per_set = kept.groupBy(within.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in policies[policy]])
    )
    return (
        per_set.select("bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.expr("bits & r.bit != 0"), F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.expr("bits = r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )
