"""Chat formatting: conversations as training text with a loss mask.

The turns of a conversation are sorted, neighbouring turns of one role share a
block, and the blocks are joined into one text:

    <|turn user|>
    first message<|next|>second message<|end|>
    <|turn assistant|>
    reply<|end|>

``<|`` starts a control string and ``|>`` ends it. Inside texts and roles a
backslash is put into every such pair and before every backslash, so any text
can be read back unchanged. Null texts and roles count as empty. Turns with the
same number are ordered by role, then text; repeated rows stay repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeylake.llm.common import bind

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Hide control strings: ``\\`` -> ``\\\\``, ``<|`` -> ``<\\|``, ``|>`` -> ``|\\>``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("<|"), F.lit("<\\|"))
    return F.replace(text, F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted`` text and its ``loss_spans``.

    A span (start, length) in characters covers one assistant text as it stands
    in the output. Turns with a null conv_id form one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))

    def pieces(all_turns: Column) -> Column:
        def piece(t: Column, i: Column) -> Column:
            same_before = F.coalesce(F.get(all_turns, i - 1)["role"] == t["role"], F.lit(False))
            same_after = F.coalesce(F.get(all_turns, i + 1)["role"] == t["role"], F.lit(False))
            opened = F.concat(F.lit("<|turn "), escape(t["role"]), F.lit("|>\n"))
            return F.struct(
                F.when(same_before, F.lit("<|next|>")).otherwise(opened).alias("head"),
                escape(t["text"]).alias("body"),
                F.when(same_after, F.lit("")).otherwise(F.lit("<|end|>\n")).alias("tail"),
                (t["role"] == LEARNED_ROLE).alias("learned"))
        return F.transform(all_turns, piece)

    def laid_out(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"),
                         F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

        def add(done: Column, p: Column) -> Column:
            begin = done["at"] + F.length(p["head"])
            span = F.struct(begin.alias("start"), F.length(p["body"]).alias("length"))
            return F.struct(
                (begin + F.length(p["body"]) + F.length(p["tail"])).alias("at"),
                F.when(p["learned"], F.concat(done["spans"], F.array(span)))
                .otherwise(done["spans"]).alias("spans"))

        return F.struct(
            F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], p["tail"])), "")
            .alias("formatted"),
            F.aggregate(parts, start, add)["spans"].alias("loss_spans"))

    grouped = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    return (grouped.select("conv_id", bind(bind(F.col("turns"), pieces), laid_out).alias("chat"))
            .select("conv_id", "chat.*"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array<struct<role, text>>."""
    blocks = F.filter(F.split(formatted, r"<\|turn "), lambda b: b != "")

    def of_block(block: Column) -> Column:
        ends = F.instr(block, "|>\n")
        body = F.regexp_replace(F.substr(block, ends + 3), r"<\|end\|>\n\z", "")
        return F.transform(F.split(body, r"<\|next\|>"), lambda t: F.struct(
            unescape(F.substr(block, F.lit(1), ends - 1)).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, of_block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the output.

    n_turns and turns_sha256 come from the parsed text, loss_chars and
    loss_sha256 from the text under the loss mask.
    """
    chats = format_conversations(turns)
    masked = unescape(F.array_join(F.transform(
        "loss_spans", lambda s: F.substr(F.col("formatted"), s["start"] + 1, s["length"])), ""))
    parsed = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                          read_turns(F.col("formatted")).alias("turns"), masked.alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                         F.sha2(listed, 256).alias("turns_sha256"),
                         F.length("loss").cast("long").alias("loss_chars"),
                         F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
