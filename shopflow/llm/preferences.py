"""Chat formatting of preference pairs.

A chosen and a rejected conversation usually begin alike. Their longest common
beginning is rendered once, as the prompt; what follows becomes two completions in
which only the assistant's words are marked for learning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn in the ChatML layout: opening with the role, text, end mark.
OPENING, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"


def conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its ``turns`` in order, from one row per turn.

    Rows need ``turn``, ``role`` and ``text``. A turn stored twice counts once;
    different texts for one turn follow each other by role and text. Each row
    without an id is a conversation of its own.
    """
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    known = turns.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    return known.union(turns.where(F.col(id_col).isNull()).select(id_col, F.array(F.struct("role", "text")).alias("turns")))


def _turns(column: str) -> Column:
    known = F.filter(F.coalesce(F.col(column).cast(TURNS), F.array().cast(TURNS)), lambda t: t.isNotNull())
    return F.transform(known, lambda t: F.struct(F.coalesce(t["role"], F.lit("user")).alias("role"),
                                                 F.coalesce(t["text"], F.lit("")).alias("text")))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPENING), turn["role"], F.lit(ROLE_END), turn["text"], F.lit(TURN_END))


def _segments(turns: Column) -> Column:
    """Texts with a ``learn`` mark: an assistant's words and end mark, not its opening."""
    return F.flatten(F.transform(turns, lambda t: F.when(t["role"] == "assistant", F.array(
        F.struct(F.concat(F.lit(OPENING), t["role"], F.lit(ROLE_END)).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), F.lit(True).alias("learn")),
    )).otherwise(F.array(F.struct(_rendered(t).alias("text"), F.lit(False).alias("learn"))))))


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected") -> DataFrame:
    """Per row its id, ``prompt_turns``, ``prompt``, ``chosen`` and ``rejected``.

    Both conversations are lists of turns with ``role`` and ``text``. ``prompt``
    renders the turns they share from the start. ``chosen`` and ``rejected`` are
    lists of ``text`` and ``learn``; joined, the texts continue the prompt.

    A null conversation has no turns, null turns are left out, a turn without role
    is the user's and one without text is empty. If one conversation ends where
    they part, its completion is empty; equal ones leave both empty. Every row is
    kept, repeated ones too, and other columns are not read.
    """
    both = pairs.select(F.col(id_col).alias("id"), _turns(chosen_col).alias("a"), _turns(rejected_col).alias("b"))
    parting = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    shared = F.when(parting > 0, parting - 1).otherwise(F.size("a")).cast("int")
    both = both.withColumn("shared", shared)

    def rest(column: str) -> Column:
        return F.filter(column, lambda t, k: k >= F.col("shared"))

    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("shared")), _rendered), "")
    return both.select(F.col("id").alias(id_col), F.col("shared").alias("prompt_turns"), prompt.alias("prompt"),
                       _segments(rest("a")).alias("chosen"), _segments(rest("b")).alias("rejected"))
