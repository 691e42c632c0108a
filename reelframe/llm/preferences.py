"""Format preference pairs: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), t["role"], F.lit(ROLE_END), t["text"], F.lit(TURN_END))), "")


def _learned(turns: Column) -> Column:
    """Character spans, end exclusive, of the assistant's text and the mark
    that ends it; what lies outside is masked."""
    def step(state: Column, t: Column) -> Column:
        begin = state["at"] + F.lit(len(TURN_START + ROLE_END)) + F.char_length(t["role"])
        end = begin + F.char_length(t["text"]) + F.lit(len(TURN_END))
        span = F.struct(begin.cast("int").alias("start"), end.cast("int").alias("end"))
        spans = F.when(t["role"] == "assistant", F.concat(state["spans"], F.array(span)))
        return F.struct(end.cast("int").alias("at"), F.coalesce(spans, state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, begin, step, lambda state: state["spans"])


def format_pairs(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """One row per pair from rows of (pair, chosen, turn, role, text).

    The longest run of turns with which both conversations begin is rendered
    once as `prompt`; `chosen` and `rejected` hold the turns after it, and
    chosen_learned and rejected_learned the spans to learn from.
    n_shared counts the shared turns; `differs` is false where nothing is
    left to prefer, as for equal conversations or a missing side.

    Turns are ordered by turn, then role and text; equal rows count once.
    Null roles count as "user", null texts as empty, and null turns come
    first.  Rows without pair or chosen are left out.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    side = lambda chosen: F.array_sort(F.collect_set(F.when(F.col("chosen") == F.lit(chosen), turn)))
    said = lambda c: F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    both = (turns.filter(F.col(pair).isNotNull() & F.col("chosen").isNotNull()).groupBy(pair)
            .agg(side(True).alias("_c"), side(False).alias("_r"))
            .select(pair, said(F.col("_c")).alias("_c"), said(F.col("_r")).alias("_r")))
    # The first place at which the two differ; a shorter side differs at its end.
    same = F.zip_with("_c", "_r", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differ = F.array_position(same, F.lit(False))
    shared = F.when(differ == 0, F.size("_c")).otherwise(differ - 1).cast("int")
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.greatest(F.size(c) - F.col("n_shared"), F.lit(0)))
    cut = (both.withColumn("n_shared", shared)
           .select(pair, "n_shared", F.slice("_c", F.lit(1), F.col("n_shared")).alias("_p"),
                   rest("_c").alias("_c"), rest("_r").alias("_r")))
    return cut.select(pair, "n_shared", _rendered(F.col("_p")).alias("prompt"),
                      _rendered(F.col("_c")).alias("chosen"), _rendered(F.col("_r")).alias("rejected"),
                      _learned(F.col("_c")).alias("chosen_learned"),
                      _learned(F.col("_r")).alias("rejected_learned"),
                      ((F.size("_c") > 0) & (F.size("_r") > 0)).alias("differs"))
