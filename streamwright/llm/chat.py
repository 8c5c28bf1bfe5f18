"""Preference pairs: one shared prompt and two masked completions.

Two conversations that begin alike are written as one prompt, their longest
common prefix of turns, and what follows in each.  Only what the assistant
says in a completion is trained on; everything else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwright.llm.text import let

START, END = "<|im_start|>", "<|im_end|>"


def conversations(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation with its turns in order; a repeated row is one turn."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return (turns.where(F.col(conv_col).isNotNull()).groupBy(F.col(conv_col).alias("conv_id"))
            .agg(F.sort_array(F.collect_set(turn)).alias("turns")))


def header(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def body(turn: Column) -> Column:
    """The turn's text and end mark; marks within the text are taken out, so that no text can forge a turn."""
    text = F.regexp_replace(turn["text"], r"(?:<\|im_start\|>|<\|im_end\|>)", "")
    return F.concat(text, F.lit(END))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), body(t), F.lit("\n"))), "")


def trained_spans(turns: Column, role: str) -> Column:
    """Places in the rendered ``turns`` (code points, end exclusive) of what ``role`` says, end marks included."""

    def add(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.length(header(t))
        end = start + F.length(body(t))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(t["role"] == role, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, zero, add, lambda acc: acc["spans"])


def common_turns(a: Column, b: Column) -> Column:
    """Number of leading turns with equal role and text."""
    shorter = F.least(F.size(a), F.size(b))
    differs = F.transform(F.slice(a, 1, shorter), lambda t, i: (t["role"] != F.get(b, i)["role"]) | (t["text"] != F.get(b, i)["text"]))
    return let(F.array_position(differs, True).cast("int"), lambda at: F.when(at > 0, at - 1).otherwise(shorter))


def preference_examples(chosen: DataFrame, rejected: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Format the conversations that both turn tables hold.

    Returns per conversation id: ``conv_id``, ``shared_turns``, ``prompt``,
    ``chosen``, ``rejected`` (rendered texts) and ``chosen_trained`` and
    ``rejected_trained`` (the unmasked spans of the completions).  Two equal
    conversations give empty completions.  Null roles and texts count as
    empty; turns sort by number, then role and text.  Rows with a null
    conversation id, and conversations in one table only, make no pair.
    """
    names = (conv_col, turn_col, role_col, text_col)
    both = (conversations(chosen, *names).withColumnRenamed("turns", "yes")
            .join(conversations(rejected, *names).withColumnRenamed("turns", "no"), "conv_id")
            .withColumn("shared", common_turns(F.col("yes"), F.col("no"))))
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.size(side))
    return both.select("conv_id", F.col("shared").alias("shared_turns"), render(F.slice("yes", 1, F.col("shared"))).alias("prompt"),
                       render(rest(F.col("yes"))).alias("chosen"), render(rest(F.col("no"))).alias("rejected"),
                       trained_spans(rest(F.col("yes")), trained_role).alias("chosen_trained"),
                       trained_spans(rest(F.col("no")), trained_role).alias("rejected_trained"))
