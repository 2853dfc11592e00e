"""Formats conversations as training text with a loss mask, and reads them back.

A message is a list of typed parts.  One visit over the parts turns text into
escaped text and every image, audio or document part into a placeholder, and
records the part's reference and how many tokens the placeholder expands to.
Control strings inside texts are broken up by a mark that reading removes, so
no text can pass for a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Placeholder of a part type, and the tokens that one unit of its ``size`` expands to (tile, second, page).
PLACEHOLDERS = {"image": ("<|image|>", 256), "audio": ("<|audio|>", 25), "document": ("<|document|>", 1024)}
#: Openings of control strings of this and other templates; the first character is kept, then comes the mark.
_CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\]))"
PART_TYPE = "array<struct<type: string, text: string, reference: string, size: bigint>>"


def escape(text: Column) -> Column:
    r"""Text in which no control string is left: ``\`` is doubled and ``\-`` breaks each opening."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\-")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\)|\\-", "$1")


def text_parts(text: Column) -> Column:
    """The parts of a message that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("bigint").alias("size"))).cast(PART_TYPE)


def visit_parts(parts: Column) -> Column:
    """``content`` of a message and its ``attachments`` in order.

    Parts of an unknown type become their escaped text; null parts, texts and
    sizes count as empty, empty and one.
    """
    parts = F.filter(F.coalesce(parts, F.array().cast(PART_TYPE)), lambda p: p.isNotNull())

    def add(seen: Column, p: Column) -> Column:
        # Texts are escaped once all neighbours are joined, or a control string could be split over them.
        mark = F.coalesce(*[F.when(p["type"] == kind, mark) for kind, (mark, _) in PLACEHOLDERS.items()])
        return F.when(mark.isNull(), F.struct(seen["done"].alias("done"), F.concat(seen["text"], F.coalesce(p["text"], F.lit(""))).alias("text"))).otherwise(
            F.struct(F.concat(seen["done"], escape(seen["text"]), mark).alias("done"), F.lit("").alias("text")))

    none = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    content = F.aggregate(parts, none, add, lambda seen: F.concat(seen["done"], escape(seen["text"])))

    def attached(p: Column) -> Column:
        tokens = F.lit(0).cast("bigint")
        for kind, (_, each) in PLACEHOLDERS.items():
            tokens = F.when(p["type"] == kind, F.coalesce(p["size"], F.lit(1)) * each).otherwise(tokens)
        return F.struct(p["type"].alias("type"), p["reference"].alias("reference"), tokens.alias("tokens"))

    return F.struct(content.alias("content"),
                    F.transform(F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS)), attached).alias("attachments"))


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``attachments``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``
    (``PART_TYPE``).  Messages go by turn, null first, ties by role and
    content; repeated rows are repeated turns; a null role is empty.
    ``loss_spans`` holds start (from 0) and length of each content of
    ``trained_role`` in ``formatted``.  A null ``conv_id`` is one conversation.
    """
    visited = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), visit_parts(F.col("parts")).alias("v"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    order = ["turn", "role", "v.content", "v.attachments"]
    upto = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    placed = (visited.withColumn("piece", F.concat(head, "v.content", F.lit(END))).withColumn("no", number)
              .withColumn("end", F.sum(F.length("piece").cast("long")).over(upto)))
    size = F.length("v.content").cast("long")
    turn = F.struct("no", "piece", F.when(F.col("role") == trained_role, F.struct(
        (F.col("end") - len(END) - size).alias("start"), size.alias("length"))).alias("span"), "v.attachments")
    return (placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
                    F.flatten("turns.attachments").alias("attachments")))


def parse_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of each turn of a formatted conversation; placeholders stay in the text."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def round_trip_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss mask.
    """
    turns = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))

    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), turns.alias("turns"), masked.alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))


def text_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations of plain texts (``conv_id``, ``turn``, ``role``, ``text``) and reads them back."""
    messages = conversations.select("conv_id", "turn", "role", text_parts(F.coalesce("text", F.lit(""))).alias("parts"))
    return round_trip_digests(format_conversations(messages))
