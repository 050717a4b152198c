"""Chat conversations rendered as training text, without logged snapshots.

Chat logs often store a conversation anew after every turn. Such snapshots are
prefixes of the last one. Every turn gets a hash of its position, role and text;
running these together gives each conversation a hash for each of its prefixes.
A conversation whose whole hash is a prefix hash of a longer one is dropped by an
anti-join, and of equal conversations the one with the smallest conv_id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.llm.tables import read, stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def ordered_turns(messages: DataFrame) -> DataFrame:
    """``messages(conv_id, turn, role, text)`` to ``(conv_id, turns)``, the turns
    in order and repeated rows once."""
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        messages.filter("conv_id is not null")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    )


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """One row for each prefix of each conversation: its number of turns
    ``length``, the 128-bit hash ``(h1, h2)`` and the conversation's ``n_turns``."""
    turns = conversations.select("conv_id", F.size("turns").alias("n_turns"), F.posexplode("turns").alias("at", "said"))
    hashed = turns.select(
        "conv_id",
        "n_turns",
        (F.col("at") + 1).alias("length"),
        *[F.xxhash64(F.lit(n), "at", "said.role", "said.text").alias(f"h{n}") for n in (1, 2)],
    )
    so_far = Window.partitionBy("conv_id").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.select(
        "conv_id", "n_turns", "length", *[F.bit_xor(h).over(so_far).alias(h) for h in ("h1", "h2")]
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one continues or repeats."""
    prefixes = stored(prefix_hashes(conversations))
    whole = (
        prefixes.filter("length = n_turns").groupBy("length", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    )
    continued = prefixes.filter("length < n_turns").select("length", "h1", "h2").distinct()
    return whole.join(continued, ["length", "h1", "h2"], "left_anti").select("conv_id")


def chat_texts(messages: DataFrame) -> DataFrame:
    """``messages(conv_id, turn, role, text)`` to ``(conv_id, n_turns, text)``, one
    row for each maximal conversation.

    Turns come in order of ``turn``; several texts of one turn come in order of
    role and text, repeated rows count once, and a missing turn number comes
    first. A missing role or text is empty. Rows without conv_id belong to no
    conversation. Markers inside a text are broken up by a space, so that nobody
    can fake a turn. Other columns are ignored."""
    conversations = stored(ordered_turns(messages))
    def clean(text: Column) -> Column:
        return F.replace(text, F.lit("<|"), F.lit("< |"))

    lines = F.transform(
        "turns", lambda t: F.concat(F.lit(TURN_START), clean(t.role), F.lit("\n"), clean(t.text), F.lit(TURN_END))
    )
    kept = conversations.join(maximal_conversations(conversations), "conv_id", "left_semi")
    return kept.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(lines, "\n").alias("text"))


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every maximal logged conversation as one chat text."""
    return chat_texts(read(spark, source_dir, "conversations"))
