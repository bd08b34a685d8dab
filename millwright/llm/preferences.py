"""Training rows from pairs of conversations of which one is preferred.

Both conversations of a pair begin alike.  The turns they share are rendered once, as
the prompt; what follows is rendered for each as a completion in segments, of which
only the assistant's own words are to be learned.  Everything is a DataFrame
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn begins and ends in rendered text.
HEAD, TAIL = "<|{}|>\n", "<|end|>\n"


def _turns(table: DataFrame, name: str) -> DataFrame:
    """Conversations as arrays of (role, text) in the order of their turns; a row sent twice counts once."""
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.array_sort(F.collect_set(turn))
    return (
        table.filter("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))
    )


def _segments(turns: Column) -> Column:
    """Rendered pieces of turns, each with whether it is to be learned."""

    def rendered(turn: Column) -> Column:
        before, after = HEAD.split("{}")
        head = F.concat(F.lit(before), turn["role"], F.lit(after))
        body = F.concat(turn["text"], F.lit(TAIL))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("learn")),
            F.struct(body.alias("text"), (turn["role"] == "assistant").alias("learn")),
        )

    return F.flatten(F.transform(turns, rendered))


def preference_rows(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation in both tables: ``conv_id, prompt, shared_turns, chosen, rejected``.

    Both tables have ``conv_id, turn, role, text``.  ``prompt`` is the rendered text of
    the longest run of first turns that are equal in role and text.  ``chosen`` and
    ``rejected`` are arrays of (text, learn): joined, the texts are the completion.
    Equal conversations have empty completions.  A null role is ``unknown``, a null text is
    empty, a null turn comes first; conversations in one table only, or without an id,
    have no row.
    """
    both = _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id")
    differs = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    both = both.withColumn("shared_turns", F.when(differs == 0, F.size("a")).otherwise(differs - 1).cast("int"))
    rest = F.col("shared_turns") + 1
    return both.select(
        "conv_id",
        F.array_join(F.transform(_segments(F.slice("a", 1, F.col("shared_turns"))), lambda s: s["text"]), "").alias("prompt"),
        "shared_turns",
        _segments(F.slice("a", rest, F.size("a"))).alias("chosen"),
        _segments(F.slice("b", rest, F.size("b"))).alias("rejected"),
    )
