"""Format conversations of typed content parts into training texts with a loss mask, and read them back.

Only DataFrame expressions are used.  Every turn becomes

    <turn ROLE>
    BODY
    </turn>

In texts ``\\`` is written ``\\b`` and ``<`` is written ``\\l``, so no text can
imitate a mark of the template, and the original text is restored exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Type of one content part; ``kind`` is text, image, audio or document.
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TURN_END = "\n</turn>\n"


@dataclass(frozen=True)
class AttachmentTokens:
    """How many tokens an attachment expands to in the model's input."""

    image_patch: int = 14
    audio_per_second: float = 25.0
    document_per_page: int = 256

    def of(self, part: Column) -> Column:
        patches = F.ceil(part["width"] / self.image_patch) * F.ceil(part["height"] / self.image_patch)
        count = (F.when(part["kind"] == "image", patches)
                 .when(part["kind"] == "audio", F.ceil(part["seconds"] * self.audio_per_second))
                 .when(part["kind"] == "document", part["pages"] * self.document_per_page))
        return F.coalesce(count, F.lit(0)).cast("long")


def text_part(text: str | Column) -> Column:
    """A column of one text part, for tables that hold plain texts."""
    return F.array(F.struct(F.lit("text").alias("kind"), (F.col(text) if isinstance(text, str) else text).alias("text"),
                            *(F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages"))).cast(PART))


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _visit(part: Column) -> Column:
    """A text part's escaped text, or the placeholder that stands for the next attachment."""
    return F.when(part["kind"] == "text", escaped(part["text"])).otherwise(
        F.concat(F.lit("<"), F.coalesce(part["kind"], F.lit("unknown")), F.lit("/>")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", learn_from: str = "assistant",
                         tokens: AttachmentTokens = AttachmentTokens()) -> DataFrame:
    """``(conversation, formatted, loss_spans, attachments, attachment_tokens)``, one row per conversation.

    ``parts`` is an array of ``PART``.  Turns are ordered by ``turn`` (nulls
    first), ties by role and body; repeated rows are repeated turns.  A null
    role, text or parts array is empty.  Each part that is not text becomes a
    placeholder such as ``<image/>``; the n-th placeholder stands for the n-th
    entry of ``attachments`` (``kind``, ``ref``, ``n_tokens``).  ``loss_spans``
    holds start and length, in UTF-8 bytes of ``formatted``, of each body that
    ``learn_from`` says.  Other columns are ignored; an empty table gives none.
    """
    some_parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    attachments = F.transform(F.filter(some_parts, lambda p: ~F.equal_null(p["kind"], F.lit("text"))),
                              lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), tokens.of(p).alias("n_tokens")))
    named_role = F.replace(F.replace(escaped(F.col(role)), F.lit(">"), F.lit("\\g")), F.lit("\n"), F.lit("\\n"))
    bodies = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("at"), F.concat(F.lit("<turn "), named_role, F.lit(">\n")).alias("head"),
        F.array_join(F.transform(some_parts, _visit), "").alias("body"),
        F.equal_null(role, F.lit(learn_from)).alias("learned"), attachments.alias("attached"))
    in_order = Window.partitionBy("conv").orderBy("at", "head", "body")
    size = F.octet_length("head") + F.octet_length("body") + len(TURN_END)
    placed = bodies.withColumns({
        "number": F.row_number().over(in_order),
        "start": F.coalesce(F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.octet_length("head")})
    rows = F.array_sort(F.collect_list(F.struct("number", "head", "body", "start", "learned", "attached")))
    grouped = placed.groupBy("conv").agg(rows.alias("rows"))
    return grouped.select(
        F.col("conv").alias(conversation),
        F.array_join(F.transform("rows", lambda r: F.concat(r["head"], r["body"], F.lit(TURN_END))), "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["learned"]),
                    lambda r: F.struct(r["start"].alias("start"), F.octet_length(r["body"]).alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("rows", lambda r: r["attached"])).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"]))


def read_conversations(formatted: DataFrame, conversation: str = "conv_id", carry: Sequence[str] = ()) -> DataFrame:
    """``(conversation, *carry, turns, loss_text)`` read from the output of ``format_conversations``.

    ``turns`` is an array of ``role`` and ``text``, unescaped, with placeholders
    left in place; ``loss_text`` is all text under the loss spans, unescaped.
    """
    blocks = F.filter(F.split("formatted", TURN_END), lambda block: block != "")
    head = lambda block: F.instr(block, ">\n")
    role = lambda block: F.replace(F.replace(block.substr(F.lit(7), head(block) - 7), F.lit("\\g"), F.lit(">")),
                                   F.lit("\\n"), F.lit("\n"))
    turns = F.transform(blocks, lambda block: F.struct(
        unescaped(role(block)).alias("role"),
        unescaped(block.substr(head(block) + 2, F.length(block))).alias("text")))
    under_mask = F.transform("loss_spans", lambda span: F.substring(
        F.col("formatted").cast("binary"), span["start"].cast("int") + 1, span["length"]).cast("string"))
    return formatted.select(conversation, *carry, turns.alias("turns"), unescaped(F.array_join(under_mask, "")).alias("loss_text"))
