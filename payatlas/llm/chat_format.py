"""Chat templates over typed content, with a loss mask and exact read-back.

A turn's content is a list of parts of type text, image, audio or document.  A
visitor (one rule per type) flattens them in order: texts are escaped, every
other part becomes a placeholder, and its reference and the number of tokens
the placeholder expands to are recorded.  Turns are then framed by the
template's markers and joined per conversation.

Texts may hold the markers of this or of other chat templates, such as ``</s>``
or ``[INST]``.  Each such control string gets a backslash after its first
character (one more where it has some), which is undone on reading.

Everything is a column expression; no Python runs.  One conversation is one row
of the result, so it has to fit in a row.

Null content and null texts are empty, a null role is an empty role.  A part of
an unknown type becomes an ``<|attachment|>`` of no tokens.  Turns are ordered by
``turn``, null first, then by role and content.  Rows without a conv_id form one
conversation.  An empty table has no conversations.  Further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
PLACEHOLDERS = r"<\|(?:text|image|audio|document|attachment)\|>"

# What may follow the first character of a control string.  It holds no further
# first character, so control strings never overlap and markers stay whole.
CONTROL_REST = r"(?=\|[^<\[|>]*\|>|/?s>|/?SYS>>|/?[A-Z_]+\])"
LEARNED_ROLE = "assistant"

# The fields of a content part; each type uses those that apply to it.
PART = {"type": "string", "text": "string", "reference": "string", "width": "int", "height": "int",
        "seconds": "double", "pages": "int"}

# Tokens that a model spends on an attachment.
IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 600


def text_content(text: Column) -> Column:
    """A content column holding one text part."""
    given = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*(given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PART.items())))


def escape(text: Column) -> Column:
    """``text`` with every control string in it disarmed."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){CONTROL_REST}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){CONTROL_REST}", "$1$2")


def _image_tokens(part: Column) -> Column:
    sides = (F.ceil(part[side] / IMAGE_PATCH_PIXELS) for side in ("width", "height"))
    return next(sides) * next(sides)


def _audio_tokens(part: Column) -> Column:
    return F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND)


def _document_tokens(part: Column) -> Column:
    return part["pages"].cast("long") * DOCUMENT_TOKENS_PER_PAGE


ATTACHMENTS = {"image": _image_tokens, "audio": _audio_tokens, "document": _document_tokens}


def _placeholder(part: Column) -> Column:
    known = F.when(part["type"].isin(*ATTACHMENTS), part["type"]).otherwise("attachment")
    return F.concat(F.lit("<|"), known, F.lit("|>"))


def _flat_text(content: Column) -> Column:
    """The parts in order: escaped texts and placeholders.

    A second text in a row gets a placeholder before it, lest the two join into
    a control string.
    """
    def visit(part: Column, at: Column) -> Column:
        after_text = (at > 0) & (F.try_element_at(content, F.greatest(at, F.lit(1)))["type"] == "text")
        text = F.concat(F.when(after_text, F.lit("<|text|>")).otherwise(""),
                        escape(F.coalesce(part["text"], F.lit(""))))
        return F.when(part["type"] == "text", text).otherwise(_placeholder(part))

    return F.coalesce(F.array_join(F.transform(content, visit), ""), F.lit(""))


def _attachments(content: Column) -> Column:
    """Type, reference and token count of every part that is not text."""
    def record(part: Column) -> Column:
        tokens = F.lit(0).cast("long")
        for kind, count in ATTACHMENTS.items():
            tokens = F.when(part["type"] == kind, F.coalesce(count(part), F.lit(0))).otherwise(tokens)
        return F.struct(part["type"].alias("type"), part["reference"].alias("reference"), tokens.alias("tokens"))

    others = F.filter(content, lambda part: ~part["type"].eqNullSafe("text"))
    return F.coalesce(F.transform(others, record), F.array())


def format_chats(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation from rows of ``conv_id, turn, role, content``.

    ``content`` is an array of structs with the fields of ``PART``.  Returns
    ``conv_id, formatted``, the ``loss`` mask (start and length in bytes of UTF-8 of
    every text that ``learned_role`` said), the ``attachments`` in order and
    ``attachment_tokens``, the number of tokens they expand to.
    """
    role = F.coalesce("role", F.lit(""))
    parts = turns.select("conv_id", "turn", role.alias("role"), "content")
    parts = parts.select(
        "conv_id", "turn", "role", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(CONTENT)).alias("head"),
        _flat_text(F.col("content")).alias("body"), _attachments(F.col("content")).alias("attached"))
    length = F.octet_length("head") + F.octet_length("body") + len(END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = parts.select("*", F.row_number().over(order).alias("place"), F.sum(length).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("stop"))
    start = F.col("stop") - len(END) - F.octet_length("body")
    mask = F.when(F.col("role") == learned_role,
                  F.struct(start.cast("int").alias("start"), F.octet_length("body").alias("length")))
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit(END)).alias("text"), mask.alias("loss"), "attached"))).alias("turns"))
    attached = F.flatten("turns.attached")
    return chats.select("conv_id", F.array_join("turns.text", "").alias("formatted"),
                        F.array_compact("turns.loss").alias("loss"), attached.alias("attachments"),
                        F.aggregate(attached, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def _body_text(body: Column) -> Column:
    """The texts of a turn's body as they were, without placeholders."""
    return F.array_join(F.transform(F.split(body, PLACEHOLDERS), unescape), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    framed = F.split(formatted, END.replace("|", r"\|"))
    return F.transform(F.slice(framed, 1, F.size(framed) - 1), lambda turn: F.struct(
        unescape(F.substring_index(F.substring_index(turn, CONTENT, 1), TURN, -1)).alias("role"),
        _body_text(F.substring_index(turn, CONTENT, -1)).alias("text")))


def read_learned_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask as they were, one after the other."""
    data = formatted.cast("binary")
    return F.array_join(F.transform(loss, lambda span: _body_text(
        F.substring(data, span["start"] + 1, span["length"]).cast("string"))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of ``conv_id, turn, role, text`` and digest what is read back."""
    chats = format_chats(turns.select("conv_id", "turn", "role", text_content(F.col("text")).alias("content")))
    back = chats.select("*", read_turns(F.col("formatted")).alias("turns"),
                        read_learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens")
