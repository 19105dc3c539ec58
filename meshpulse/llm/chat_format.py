"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns are its
context and only that reply is trainable. A turn is written as
``<|turn|>role<|text|>text<|end|>``. All control strings begin with ``<|``, so
inside roles and texts ``<|`` is written with a backslash between its two
characters (one more than were there), which ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, position, formatted, loss_start, loss_chars, closes``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Turns follow ``turn`` (NULL first), then role and text; repeated rows are
    repeated turns. NULL roles and texts count as empty; turns with NULL
    ``conv_id`` form one conversation. ``position`` counts turns from 0. The
    trainable reply is ``loss_chars`` characters from ``loss_start``, in its
    escaped form. Turns after the last reply come in one more example without
    trainable text, so ``closes`` marks one example that holds the whole
    conversation. An empty table gives no examples.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    written = conversations.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            t["role"].alias("role"),
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            escape(t["text"]).alias("body"),
        )).alias("turns"),
    ).select(
        "conv_id", "turns", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))).alias("parts")
    )
    each = written.select("conv_id", "parts", F.posexplode("turns").alias("position", "target"))
    closes = F.col("position") == F.size("parts") - 1
    replies = F.col("target.role") == "assistant"
    context = F.array_join(F.slice("parts", F.lit(1), F.col("position")), "")
    body_chars = F.length("target.body")
    return (
        each.where(replies | closes)
        .select(
            "conv_id", "position", closes.alias("closes"), replies.alias("replies"), body_chars.alias("body_chars"),
            F.concat(context, "target.head", "target.body", F.lit(END)).alias("formatted"),
        )
        .select(
            "conv_id", "position", "formatted",
            (F.length("formatted") - len(END) - F.when(F.col("replies"), F.col("body_chars")).otherwise(0)).alias("loss_start"),
            F.when(F.col("replies"), F.col("body_chars")).otherwise(0).alias("loss_chars"),
            "closes",
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns written in an example, as an array of ``role, text``."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.regexp_extract(piece, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_extract(piece, r"(?s)<\|text\|>(.*)$", 1)).alias("text"),
    ))


def format_digest(turns: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from the examples themselves."""
    line_by_line = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = training_examples(turns).select(
        "conv_id", "position", F.length("formatted").alias("chars"),
        F.when(F.col("loss_chars") > 0, unescape(F.expr("substring(formatted, loss_start + 1, loss_chars)"))).alias("reply"),
        F.when(F.col("closes"), read_turns(F.col("formatted"))).alias("read"),
    ).select(
        "conv_id", "position", "chars", "reply",
        F.size("read").cast("long").alias("n_turns"), F.sha2(line_by_line, 256).alias("turns_sha256"),
    )
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(
        F.when(F.col("reply").isNotNull(), F.struct("position", "reply")))), lambda r: r["reply"]), "")
    return read.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        replies.alias("loss"), F.sum("chars").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
