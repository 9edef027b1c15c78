"""Conversations as training text, with a mask over what the model learns to say.

Turns are sorted, and turns of one role in a row share one header. The template is

    <|role|>user<|text|>first message<|and|>second message<|end|>

Inside roles and texts every backslash is doubled and ``<|`` becomes ``<\\|``, so no text can close a turn and the
original turns can be read back. All steps are Spark expressions over the sorted array of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, AND, END = "<|role|>", "<|text|>", "<|and|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """A single backslash between ``<`` and ``|`` was put there; every other run of them was doubled."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, segments) from rows of conv_id, turn, role and text.

    ``segments`` cuts ``formatted`` into (text, loss) pieces in order; loss is true exactly for the texts of
    ``learned_role``. Null roles and texts count as empty; rows without a conv_id form one conversation. Turns with
    the same number are ordered by role and text, and repeated rows are repeated turns. A conversation is one output
    row, so its turns come together in one task; only its own length bounds that row.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turn = F.struct("turn", empty("role").alias("role"), empty("text").alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        goes_on = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        followed = F.coalesce(F.get("turns", i + 1)["role"] == t["role"], F.lit(False))
        head = F.when(goes_on, F.lit(AND)).otherwise(F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT)))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(head, F.lit(False)), piece(escape(t["text"]), t["role"] == learned_role),
            piece(F.when(followed, F.lit("")).otherwise(F.lit(END)), F.lit(False)))

    parts = sorted_turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    parts = parts.withColumn("segments", F.filter("segments", lambda s: (s["text"] != "") | s["loss"]))
    return parts.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def turns_in(formatted: Column) -> Column:
    """The (role, text) structs of the original turns, read from a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>")
        role = unescape(F.replace(halves[0], F.lit(ROLE), F.lit("")))
        return F.transform(F.split(halves[1], r"<\|and\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of the turns and of the learned text, both read back from the formatted output."""
    read_back = formatted.select(
        "conv_id", "formatted", turns_in(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
