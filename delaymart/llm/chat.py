"""Collapse cumulative chat logs to their longest conversations and render them.

Chat services often log the whole conversation so far at every turn, so one
conversation appears many times, each time a little longer.  A rolling hash of
the turns identifies every prefix of every conversation: a conversation whose
full hash is a proper prefix of another one is a snapshot and is dropped.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns with their place and the hash of all turns so far.

    Turns are ordered by turn number, then role and text.  Rows repeated as a
    whole count once.  The rolling hash joins the hashes of (place, role, text)
    by exclusive or, twice with different seeds, so it needs no row-by-row code.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "place", "role", "text",
        F.lead("place").over(order).isNull().alias("last"),
        F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("hash_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), "text", "role", "place")).over(so_far).alias("hash_b"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one starts with: conv_id, n_turns, n_copies.

    Of equal conversations the one with the smallest conv_id stays, and
    ``n_copies`` says how many there were.
    """
    key = ["place", "hash_a", "hash_b"]
    placed = numbered_turns(turns).select("conv_id", "last", *key)
    # Both sides are reduced to distinct hashes before they meet, so that a
    # first turn or a conversation shared by very many logs is one row.
    complete = placed.where("last").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")
    )
    prefixes = placed.where("not last").select(*key).distinct()
    return complete.join(prefixes, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation as one training text: conv_id, n_turns, n_copies, text.

    Each turn becomes ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>``.  Markers inside a role or text are broken up by a space, so
    logged text cannot pose as another turn.  A NULL role reads ``unknown``, a
    NULL text is empty, and turns without a number come last.  Rows without
    conv_id belong to no conversation and are left out.  Other columns are
    ignored; an empty table gives an empty result.
    """
    turns = turns.where("conv_id is not null")
    safe = lambda c: F.replace(F.col(c), F.lit("<|"), F.lit("< |"))
    rendered = F.concat(F.lit(START), safe("role"), F.lit("\n"), safe("text"), F.lit(END), F.lit("\n"))
    kept = numbered_turns(turns).select("conv_id", "place", rendered.alias("part")).join(maximal_conversations(turns), "conv_id")
    parts = F.array_sort(F.collect_list(F.struct("place", "part")))
    return kept.groupBy("conv_id", "n_turns", "n_copies").agg(
        F.array_join(F.transform(parts, lambda x: x["part"]), "").alias("text")
    )


def conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of all logged conversations."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))
