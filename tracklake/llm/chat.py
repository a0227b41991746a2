"""Training examples from conversations: one for every assistant turn.

Each example holds all turns before the reply as context, and the reply is
its only trainable part. Turns are marked with control strings. Where a text
itself holds such a string, a backslash is put into it, which reading back
takes out again, so that no text can imitate a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"


def escaped(text: Column) -> Column:
    """Put one more backslash between every '<' and '|' that would open a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(conversations: DataFrame, keep_rest: bool = False) -> DataFrame:
    """One row for every assistant turn, with the turns before it as context.

    Needs columns conv_id, turn, role and text. Returns conv_id, example (from
    0), text, loss_start and loss_chars: the part of text, in characters, that
    counts for the loss. With keep_rest, a conversation that does not end with
    a reply gets one more example, of all its turns and without a trainable
    part.

    Turns are ordered by turn, then role and text; repeated rows are turns of
    their own. A null role or text counts as empty, a null turn comes first,
    and rows with a null conv_id form one conversation. Examples repeat their
    context, so a conversation has to fit into a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct(
        "turn", role.alias("role"),
        F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n")).alias("head"),
        escaped(text).alias("body")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    numbers = F.sequence(F.lit(0), F.size("turns") - 1)
    replies = F.filter(numbers, lambda i: F.col("turns")[i]["role"] == "assistant")
    last = F.size("turns") - 1
    if keep_rest:
        replies = F.when(F.col("turns")[last]["role"] == "assistant", replies).otherwise(F.concat(replies, F.array(last)))
    examples = grouped.select("conv_id", "turns", F.posexplode(replies).alias("example", "at"))
    reply = F.col("turns")[F.col("at")]
    context = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("at")), lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    before = F.concat(context, reply["head"])
    return examples.select(
        "conv_id", "example",
        F.concat(before, reply["body"], F.lit(END + "\n")).alias("text"),
        F.char_length(before).alias("loss_start"),
        F.when(reply["role"] == "assistant", F.char_length(reply["body"])).otherwise(0).alias("loss_chars"),
    )


def turns_of(text: Column) -> Column:
    """The turns (role, text) that an example's text was made of."""
    parts = F.split(text, r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = unescaped(F.replace(F.substring(head, F.lit(len(START) + 1), F.char_length(head)), F.lit(NEWLINE), F.lit("\n")))
        body = F.substring(part, F.char_length(head) + 2, F.char_length(part))
        return F.struct(role.alias("role"), unescaped(body).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    n_turns and turns_sha256 cover all turns (role, newline, text, newline
    each); loss_chars and loss_sha256 the trainable parts in order.
    """
    examples = reply_examples(conversations, keep_rest=True)
    loss = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.groupBy("conv_id").agg(
        turns_of(F.max_by("text", "example")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))), lambda x: x["loss"]), "").alias("loss"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples",
    )
