"""Collapse logged snapshots of growing conversations and render the rest.

A chat service that logs the whole conversation after every turn leaves many
records that are beginnings of longer ones.  Each turn gets a hash of all
turns up to it; a conversation whose last hash occurs inside a longer one is
dropped, and of equal conversations the lowest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.llm.tables import save


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """`conv_id` and `num_copies` of the conversations that no longer one begins with.

    `turns` has conv_id, turn, role and text.  Turns count in the order of
    `turn`, whatever its first number; null role or text counts as empty.
    Only hashes are shuffled.  `num_copies` counts equal conversations.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(5), text, role).alias("b"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = hashed.withColumn("position", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = placed.select(
        "conv_id",
        F.bit_xor(F.xxhash64("position", "a")).over(so_far).alias("prefix_a"),
        F.bit_xor(F.xxhash64("position", "b")).over(so_far).alias("prefix_b"),
        (F.lead("position").over(order.orderBy("position")).isNull()).alias("is_last"),
    )
    prefixes = save(prefixes, "chat-prefixes")
    key = ["prefix_a", "prefix_b"]
    whole = prefixes.where("is_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("num_copies"))
    begun = prefixes.where("not is_last").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id", "num_copies")


def render_conversations(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """One row per maximal conversation: conv_id, num_turns, num_copies, chat.

    `chat` holds every turn as opening tag, role, line break, text, closing
    tag, line break.  Where a role or text holds the first two characters of a
    tag, a space comes between them, so nobody can forge a turn and no text is
    lost; line breaks in a role become spaces.  Turns without conv_id are one
    conversation, and repeated turns stay.  An empty table gives no rows.
    """
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "_kept")
    role, text = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  "), F.coalesce("text", F.lit(""))
    for start in sorted({opening[:2], closing[:2]}):
        role, text = (F.replace(c, F.lit(start), F.lit(" ".join(start))) for c in (role, text))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    whole = (
        turns.select("conv_id", turn.alias("turn"))
        .join(kept, F.col("conv_id").eqNullSafe(F.col("_kept")))
        .groupBy("conv_id", "num_copies")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    rendered = F.transform("turns", lambda t: F.concat(F.lit(opening), t.role, F.lit("\n"), t.text, F.lit(closing + "\n")))
    return whole.select("conv_id", F.size("turns").alias("num_turns"), "num_copies", F.array_join(rendered, "").alias("chat"))
