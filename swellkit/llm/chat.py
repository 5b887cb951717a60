"""Collapsing logged snapshots of growing conversations, and rendering what remains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def render(turns: Column) -> Column:
    """One text of an ordered array of (role, text): each turn after a line with its role."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n"))), "")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation that no longer one begins with: ``conv_id``,
    ``n_turns``, ``snapshots`` (how many logged conversations are equal to it) and ``text``.

    ``turns`` has conv_id, turn, role and text. A chat service often logs a conversation
    again after every turn, so most logged ones are a prefix of a longer one. Each turn's
    role and text are hashed with their place; the exclusive or of these hashes from the
    start up to a turn stands for the prefix that ends there. Two 64-bit hashes make a
    chance match negligible. A conversation goes when its last hash is the hash of an
    earlier turn elsewhere; of equal conversations the one with the smallest id stays.
    Only hashes are compared and each distinct one once, so a first turn that very many
    conversations share costs no more than a rare one.

    Repeated rows count once. Turns that share a number are ordered by role and text.
    A null role reads "user" and a null text is empty; rows without conv_id are one
    conversation, and a null turn comes first.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    prefix = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.withColumn("place", F.row_number().over(order))
    hashed = placed.select(
        "conv_id", "place", "turn", "role", "text",
        *[F.xxhash64("place", "role", "text", F.lit(s)).alias(s) for s in ("a", "b")],
    )
    rolled = hashed.select(
        "conv_id", "place", F.lead("place").over(order).isNull().alias("last"),
        *[F.bit_xor(s).over(prefix).alias(s) for s in ("a", "b")],
    )
    key = ["place", "a", "b"]
    whole = rolled.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("snapshots"))
    begun = rolled.where(~F.col("last")).select(*key).distinct()
    kept = whole.join(begun, key, "left_anti").select(F.col("conv_id").alias("kept_id"), "snapshots")
    lines = said.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    talk = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return (
        lines.groupBy("conv_id").agg(talk.alias("talk"), F.first("snapshots").alias("snapshots"))
        .select("conv_id", F.size("talk").cast("long").alias("n_turns"), "snapshots", render(F.col("talk")).alias("text"))
    )
