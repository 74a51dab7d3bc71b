"""Conversations as training text, with typed content parts, a loss mask and a way back.

Each turn is a list of parts.  A visitor flattens them in order: text is escaped, and an image,
audio clip or document becomes a placeholder whose attachment is recorded with the number of
tokens it expands to.  Only marks contain the character ``|``: inside texts and roles it is written
``\\p``, and ``\\`` is written ``\\b``, so no text can imitate a mark and everything can be read back.

    <|user|>
    How does this look? <|image|><|end|>
    <|assistant|>
    Like a cat.<|end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"
PARTS = "array<struct<type:string,text:string,reference:string,tokens:long>>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """Plain text as the only part of a turn; null counts as empty."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), none.alias("reference"), none.alias("tokens"))).cast(PARTS)


def _visit(part: Column) -> Column:
    mark = F.concat(F.lit("<|"), escaped(F.coalesce(part["type"], F.lit("unknown"))), F.lit("|>"))
    return F.when(part["type"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(mark)


def formatted_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of ``turns(conv_id, turn, role, parts)``.

    ``formatted`` is the text; ``loss_mask`` has the ranges of characters (end exclusive) that
    ``trained_role`` said; ``attachments`` has type, reference and tokens in order of appearance;
    ``expanded_tokens`` is their sum, an attachment without a count being one token.
    Turns are ordered by number, then role and content (nulls first); repeated rows are repeated turns.
    A null role is empty, null parts are no content, and rows without a conv_id form one conversation.
    """
    content = F.array_join(F.transform(F.coalesce("parts", F.array().cast(PARTS)), _visit), "")
    role = F.coalesce("role", F.lit(""))
    pieces = turns.select(
        "conv_id", "turn", role.alias("role"), F.concat(F.lit("<|"), escaped(role), F.lit("|>\n")).alias("head"), content.alias("body"),
        F.transform(F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: ~p["type"].eqNullSafe("text")),
                    lambda p: F.struct(p["type"].alias("type"), p["reference"].alias("reference"), F.coalesce(p["tokens"], F.lit(1)).alias("tokens"))).alias("attached"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    length = F.length("head") + F.length("body") + len(END)
    placed = pieces.withColumn("n", F.row_number().over(order)).withColumn(
        "start", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.length("body") - len(END)
    )
    said = F.sort_array(F.collect_list(F.struct("n", F.concat("head", "body", F.lit(END)).alias("text"), "attached", "role", "start", F.length("body").alias("chars"))))
    whole = placed.groupBy("conv_id").agg(said.alias("said"))
    attachments = F.flatten(F.transform("said", lambda t: t["attached"]))
    trained = F.filter("said", lambda t: t["role"] == trained_role)
    return whole.select(
        "conv_id", F.array_join(F.transform("said", lambda t: t["text"]), "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(t["start"].alias("start"), (t["start"] + t["chars"]).alias("end"))).alias("loss_mask"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``, unescaped; placeholders stay marks."""
    turns = F.slice(F.split(formatted, r"<\|end\|>\n", -1), F.lit(1), F.size(F.split(formatted, r"<\|end\|>\n", -1)) - 1)

    def read(turn: Column) -> Column:
        head = F.locate("|>\n", turn)
        return F.struct(
            unescaped(F.substring(turn, F.lit(3), head - 3)).alias("role"), unescaped(F.substring(turn, head + 3, F.length(turn))).alias("text")
        )

    return F.transform(turns, read)


def read_loss(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its ranges."""
    part = lambda m: unescaped(F.substring(formatted, (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int")))
    return F.array_join(F.transform(loss_mask, part), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns(conv_id, turn, role, text)`` and digests what can be read back from the result."""
    parts = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    chats = formatted_chats(parts).withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", read_loss(F.col("formatted"), F.col("loss_mask")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
