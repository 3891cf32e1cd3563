"""Format preference data: pairs of a chosen and a rejected conversation.

The turns that both conversations share from the start are the prompt and are rendered once.
What follows is rendered as two completions, in which only the assistant's words, with their end
mark, are trained on; the mask is a list of character ranges.

Conversations are compared and rendered in chunks of neighbouring turn numbers, so one that is
extremely long is spread over tasks instead of meeting in one. Nearly all fit one chunk per part;
the text of a part is the concatenation of its chunks in order. Everything is built-in DataFrame
functions.

Defined results: turns go by turn number, then role and text; exact repeats of a turn count once;
a null turn comes last; a null role is ``unknown`` and a null text is empty. A pair that agrees
throughout has a prompt and no completions. A side that is missing is an empty conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 64
_LAST = 2**62


def _chunks(turns: DataFrame, side: str, chunk: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST))
    said = F.struct(
        turn.alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return turns.groupBy("pair_id", F.floor(turn / chunk).alias("chunk")).agg(
        F.array_sort(F.collect_set(said)).alias(side)
    )


def _rendered(turns: Column, trained: bool) -> Column:
    """``text`` of the turns, and ``mask``: the ranges of it that are trained on."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(acc: Column, t: Column) -> Column:
        head = F.concat(F.lit("<|"), t["role"], F.lit("|>\n"))
        body = F.concat(t["text"], F.lit("<|end|>\n"))
        start = F.length(acc["text"]) + F.length(head)
        range_ = F.struct(start.alias("start"), (start + F.length(body)).alias("end"))
        learn = F.lit(trained) & (t["role"] == "assistant")
        return F.struct(
            F.concat(acc["text"], head, body).alias("text"),
            F.when(learn, F.concat(acc["mask"], F.array(range_))).otherwise(acc["mask"]).alias("mask"),
        )

    return F.aggregate(turns, F.struct(F.lit("").alias("text"), none.alias("mask")), add)


def format_pairs(chosen: DataFrame, rejected: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Rows of pair_id, part (prompt, chosen or rejected), chunk, n_turns, text and mask.

    Both inputs have pair_id, turn, role and text; other columns are ignored.
    """
    none = F.array().cast("array<struct<turn:bigint,role:string,text:string>>")
    both = (
        _chunks(chosen, "chosen", chunk)
        .join(_chunks(rejected, "rejected", chunk), ["pair_id", "chunk"], "full")
        .withColumns({side: F.coalesce(side, none) for side in ("chosen", "rejected")})
    )
    longest = F.greatest(F.size("chosen"), F.size("rejected"))
    differs = F.filter(
        F.sequence(F.lit(0), longest), lambda i: ~F.get("chosen", i).eqNullSafe(F.get("rejected", i)) | (i == longest)
    )
    both = both.withColumn("shared", F.get(differs, F.lit(0)))
    # The prompt ends in the first chunk in which the sides differ.
    ends = both.groupBy("pair_id").agg(F.min(F.when(F.col("shared") < longest, F.col("chunk"))).alias("last"))
    cut = both.join(ends, "pair_id").withColumn(
        "shared",
        F.when(F.col("last").isNull() | (F.col("chunk") < F.col("last")), longest)
        .when(F.col("chunk") == F.col("last"), F.col("shared"))
        .otherwise(0),
    )

    def part(name: str, turns: Column) -> Column:
        shown = _rendered(turns, name != "prompt")
        return F.struct(
            F.lit(name).alias("part"),
            F.size(turns).alias("n_turns"),
            shown["text"].alias("text"),
            shown["mask"].alias("mask"),
        )

    rest = lambda side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0)))
    parts = F.array(
        part("prompt", F.slice("chosen", F.lit(1), F.col("shared"))),
        part("chosen", rest("chosen")),
        part("rejected", rest("rejected")),
    )
    return cut.select("pair_id", "chunk", F.explode(F.filter(parts, lambda p: p["n_turns"] > 0)).alias("p")).select(
        "pair_id", "p.part", "chunk", "p.n_turns", "p.text", "p.mask"
    )
