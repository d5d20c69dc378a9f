"""Chat formatting: typed content parts to one training string per conversation.

A turn's content is an ordered list of parts: text, image, audio or document.
Text parts are written out; every other part becomes a placeholder at its
place, and its reference and expanded token count are recorded beside the
string. Everything is a Spark expression.

Template, per turn: ``<|im_start|>ROLE\\nCONTENT<|im_end|>\\n``. Control strings
are ``<``, exactly one ``|``, a name and ``|>``. Inside roles and texts every
``<|`` is written ``<||``, so no text can form one, and undoing that gives the
text back. A line break in a role is written ``<|nl|>``.

The loss mask lists spans of trainable text. A span is addressed by its turn's
segment (the part between two end marks) and a character range inside it, so
applying it stays linear in long conversations.

Defined results: null roles and texts are empty; equal turn numbers are put
in order by role and content; repeated rows stay, as turns of their own; a
null conversation id is a conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
#: Tokens that one unit of an attachment takes in the model's input: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
PARTS = "array<struct<type:string,text:string,reference:string,units:int>>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def text_part(text: Column) -> Column:
    """Plain text as a list of one part."""
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"),
        F.lit(None).cast("string").alias("reference"), F.lit(0).alias("units"))).cast(PARTS)


def written_part(part: Column) -> Column:
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    return F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), part["type"], F.lit("|>")))


def written_parts(parts: Column) -> Column:
    """All parts in a row. A ``<`` and a ``|`` that only meet where two parts do are escaped as well."""
    def append(done: Column, part: Column) -> Column:
        written = written_part(part)
        meets = done.endswith("<") & written.startswith("|")
        return F.concat(done, F.when(meets, "|").otherwise(""), written)

    return F.aggregate(parts, F.lit(""), append)


def attachments(parts: Column) -> Column:
    """Type, reference and expanded token count of the parts that are not text, in order."""
    def tokens(part: Column) -> Column:
        per_unit = F.lit(0)
        for kind, count in UNIT_TOKENS.items():
            per_unit = F.when(part["type"] == kind, count).otherwise(per_unit)
        return per_unit * F.coalesce(part["units"], F.lit(1))

    return F.transform(
        F.filter(parts, lambda part: part["type"] != "text"),
        lambda part: F.struct(part["type"].alias("type"), part["reference"].alias("reference"),
                              tokens(part).alias("n_tokens")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss (segment, start, length; from 0) and
    attachments (segment, type, reference, n_tokens).
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    content = written_parts(F.coalesce("parts", F.array().cast(PARTS)))
    rows = turns.select(
        "conv_id",
        F.struct("turn", role.alias("role"), content.alias("content"),
                 F.coalesce(attachments(F.col("parts")), F.array().cast(
                     "array<struct<type:string,reference:string,n_tokens:int>>")).alias("attached")).alias("row"))
    joined = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def header(row: Column) -> Column:
        return F.concat(F.lit(START), F.replace(escape(row["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))

    spans = F.transform("rows", lambda row, i: F.struct(
        i.alias("segment"), F.length(header(row)).alias("start"), F.length(row["content"]).alias("length"),
        (row["role"] == trained_role).alias("trained")))
    return joined.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda row: F.concat(header(row), row["content"], F.lit(END))), "")
        .alias("formatted"),
        F.transform(F.filter(spans, lambda span: span["trained"]),
                    lambda span: F.struct(span["segment"], span["start"], span["length"])).alias("loss"),
        F.flatten(F.transform("rows", lambda row, i: F.transform(row["attached"], lambda part: F.struct(
            i.alias("segment"), part["type"], part["reference"], part["n_tokens"])))).alias("attachments"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and trained text, parsed back from formatted strings and their masks.

    Returns conv_id, formatted, turns (role, text) and loss_text.
    """
    def turn(segment: Column) -> Column:
        head = F.substring_index(segment, "\n", 1)
        role = F.substring(head, F.lit(len(START) + 1), F.length(head))
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substring(segment, F.length(head) + 2, F.length(segment))).alias("text"))

    cut = formatted.withColumn("segments", F.split("formatted", END.replace("|", r"\|")))
    return cut.select(
        "conv_id", "formatted",
        F.transform(F.slice("segments", F.lit(1), F.size("segments") - 1), turn).alias("turns"),
        F.array_join(F.transform("loss", lambda span: unescape(F.substring(
            F.get("segments", span["segment"]), span["start"] + 1, span["length"]))), "").alias("loss_text"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, read them back, and digest what was read."""
    parts = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    back = read_conversations(format_conversations(parts))
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
