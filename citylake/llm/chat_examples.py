"""Training examples from conversations, one per assistant turn.

Every assistant turn becomes the target of its own example. All turns before
it are context; only the reply is trainable. Turns are marked up as
``<|turn|>role<|text|>text<|end|>``; inside roles and texts a backslash is
doubled and ``<|`` becomes ``<\\|``, so no text can forge a mark and every
example can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text", target_role: str = "assistant") -> DataFrame:
    """Rows ``conv_id, example, formatted, loss_start, loss_chars``.

    ``formatted`` holds the turns up to the target; the loss mask covers
    ``loss_chars`` code points from ``loss_start`` (counted from 0) on, the
    escaped reply. Turns after the last reply have no target: they end a last
    example with an empty mask, so no turn is lost. Null roles and texts count
    as empty. Turns of equal number follow each other by role and text, those
    without number come first. Rows without ``conv_id`` are one conversation.
    """
    turns = conversations.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    marked = talks.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(
        F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))).alias("marked"))
    last = F.size("turns") - 1
    targets = marked.select("conv_id", "marked", "turns", F.explode(F.filter(
        F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == target_role) | (i == last))).alias("at"))
    is_reply = F.get("turns", F.col("at"))["role"] == target_role
    reply = F.when(is_reply, F.char_length(escape(F.get("turns", F.col("at"))["text"]))).otherwise(0)
    formatted = targets.select(
        "conv_id", F.col("at").alias("example"),
        F.array_join(F.slice("marked", F.lit(1), F.col("at") + 1), "").alias("formatted"), reply.alias("loss_chars"))
    return formatted.select("conv_id", "example", "formatted", (
        F.char_length("formatted") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of ``role, text``."""
    # Each piece after a turn mark is "role<|text|>text<|end|>".
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def read_reply(formatted: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The unescaped text under the loss mask."""
    return unescape(F.substring(formatted, loss_start + 1, loss_chars))
