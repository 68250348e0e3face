"""Chat formatting: conversations of typed content parts as one training text each.

A message is a list of parts. The visitor turns each into text: text parts are escaped, and
images, audio and documents become placeholders. Their references are recorded in order with the
tokens that each will take in place of its placeholder. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, reference: string, size: double>"
#: Tokens for each unit of size: pixels of an image, seconds of audio, characters of a document.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 1 / 4}

TURN, SAID, END = "<|turn|>", "<|said|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash after every ``<`` and ``[``.

    All control strings, those of other templates included, begin with one of these. Each character
    is escaped by itself, so texts can be joined before or after.
    """
    return F.regexp_replace(text, r"([<\[])", r"$1\\")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\", "$1")


def text_part(text: Column) -> Column:
    """A plain text as a list of one part."""
    nothing = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.alias("reference"), nothing.alias("size"))
    return F.array(part).cast(f"array<{PART}>")


def _visit(part: Column) -> Column:
    """The text of a part. Unknown types get a placeholder as well."""
    plain = F.coalesce(part["type"], F.lit("text")) == "text"
    placeholder = F.concat(F.lit("<|"), F.regexp_replace(part["type"], r"[^A-Za-z0-9_]", ""), F.lit("|>"))
    return F.when(plain, escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def _tokens(part: Column) -> Column:
    rate = F.lit(0.0)
    for kind, per_unit in TOKENS_PER_UNIT.items():
        rate = F.when(part["type"] == kind, F.lit(per_unit)).otherwise(rate)
    return F.ceil(F.coalesce(part["size"], F.lit(0.0)) * rate).cast("long")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts"
) -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted`` and ``attachments``.

    ``parts`` is a list of ``PART``. Turns are in order of ``turn``, ties in order of role and text;
    repeated rows stay. ``segments`` are the pieces of ``formatted`` (``text``, ``loss``); those under
    the loss mask are what assistants said, without the marks around it. ``attachments`` have
    ``type``, ``reference`` and ``tokens``, in order of their placeholders. Null roles, texts and
    lists count as empty; a null id is a conversation of its own.

    A conversation is one training text, so its turns meet in one task; different ones don't.
    """
    pieces = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    spoken = F.array_join(F.transform(pieces, _visit), "")
    attached = F.transform(
        F.filter(pieces, lambda p: F.coalesce(p["type"], F.lit("text")) != "text"),
        lambda p: F.struct(p["type"].alias("type"), p["reference"].alias("reference"), _tokens(p).alias("tokens")),
    )
    said = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), spoken.alias("text"), attached.alias("attached")
        ).alias("said"),
    )

    def segments(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAID)), F.lit(False)),
            piece(turn["text"], turn["role"] == "assistant"),
            piece(F.lit(END), F.lit(False)),
        )

    whole = said.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    whole = whole.select("conversation", F.flatten(F.transform("turns", segments)).alias("segments"), F.flatten("turns.attached").alias("attachments"))
    return whole.select(
        F.col("conversation").alias(conversation), "segments", F.array_join("segments.text", "").alias("formatted"), "attachments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: ``role`` and ``text``, unescaped. Placeholders stay."""
    marked = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    said = lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|said\|>")
    return F.transform(marked, lambda t: F.struct(unescape(said(t)[0]).alias("role"), unescape(said(t)[1]).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, one piece after another."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
