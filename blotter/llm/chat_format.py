"""Format conversations for training, with typed content parts and a loss mask.

A turn's content is an ordered list of parts.  One rule per type flattens them:
text is written out, and an image, a sound or a document becomes a placeholder
that stands for as many tokens as the model spends on it.  What a placeholder
refers to is kept beside the text, in order.

Control strings inside texts, this template's or another's, get a backslash
after their first character, so that none is read as control; ``unescape`` takes
it away again.  Only text that assistants say is under the loss mask.

A long conversation spans several rows (segments), so that no row grows with the
number of its turns.  Null roles and texts count as empty, and turns with the
same number are ordered by role and content.  Everything here is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
SEGMENT_TURNS = 64
#: What follows the < or [ of a control string, in the templates in common use.
_CONTROL = r"(?=\|[A-Za-z0-9_]+\|>|/?s>|/?SYS>|/?INST\])"
#: Tokens per unit of an attachment: tile of an image, second of sound, page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}


def escape(text: Column) -> Column:
    """The text with a backslash inside each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def text_part(text: Column) -> Column:
    """A plain text as a list of one content part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("double").alias("units")))


def _content(parts: Column) -> Column:
    """All content parts as text; a part of unknown type is its text.

    Texts that stand side by side are joined before they are escaped, as a
    control string may be spread over them.
    """
    def visit(seen: Column, part: Column) -> Column:
        attached = F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        return F.struct(
            F.when(attached, F.concat(seen["done"], escape(seen["text"]), placeholder)).otherwise(seen["done"]).alias("done"),
            F.when(attached, F.lit("")).otherwise(F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))).alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def _attachment(part: Column) -> Column:
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    tokens = F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate[part["type"]]).cast("long")
    return F.struct(part["type"].alias("type"), part["reference"].alias("reference"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``role``, ``parts``) as formatted text.

    Returns ``conv_id``, ``segment``, ``formatted``, ``loss`` (start and length,
    in characters, of what assistants say) and ``attachments`` in the order of
    their placeholders, each with the tokens that it expands to.
    """
    parts = F.coalesce("parts", F.array())
    role = F.coalesce("role", F.lit(""))
    before = F.concat(F.lit(TURN), escape(role), F.lit(CONTENT))
    shown = turns.select(
        "conv_id", F.floor(F.col("turn") / segment_turns).alias("segment"),
        F.struct("turn", role.alias("role"), before.alias("before"),
                 _content(parts).alias("content"),
                 F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)), _attachment)
                 .alias("attachments")).alias("turn"))
    segments = shown.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def length(turn: Column) -> Column:
        return F.length(turn["before"]) + F.length(turn["content"]) + F.lit(len(END))

    def place(turn: Column, i: Column) -> Column:
        start = F.aggregate(F.slice("turns", 1, i), F.lit(0), lambda sum_, t: sum_ + length(t))
        return F.struct((start + F.length(turn["before"])).alias("start"), F.length(turn["content"]).alias("length"),
                        turn["role"].alias("role"))

    said = F.filter(F.transform("turns", place), lambda p: p["role"] == "assistant")
    return segments.select(
        "conv_id", "segment",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(t["before"], t["content"], F.lit(END)))).alias("formatted"),
        F.transform(said, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: one row per conversation.

    Counts and digests of all turns (role, newline, text, newline) and of the
    text under the loss mask, taken from the formatted text alone.
    """
    written = F.split("formatted", r"<\|end\|>")
    turns = F.transform(F.slice(written, 1, F.size(written) - 1), lambda t: F.split(t, r"<\|turn\|>|<\|content\|>"))
    said = F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    segments = formatted.select(
        "conv_id", F.size(turns).alias("n_turns"), F.length("formatted").alias("chars"),
        F.struct("segment",
                 F.concat_ws("", F.transform(turns, lambda t: F.concat(unescape(t[1]), F.lit("\n"), unescape(t[2]), F.lit("\n")))).alias("turns"),
                 F.concat_ws("", said).alias("said")).alias("text"))
    whole = segments.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("text")).alias("text"))
    all_turns, all_said = F.concat_ws("", "text.turns"), F.concat_ws("", "text.said")
    return whole.select("conv_id", "n_turns", F.sha2(all_turns, 256).alias("turns_sha256"),
                        F.length(all_said).cast("long").alias("loss_chars"), F.sha2(all_said, 256).alias("loss_sha256"),
                        "formatted_chars")
