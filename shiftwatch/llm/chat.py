"""Chat transcripts for training, rebuilt from the event log of the chat service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The template's control strings: turn start, role, end of role, turn end.
TURN, ROLE, TEXT, END = "<s>", "[INST]", "[/INST]", "</s>"
# A control string with any number of tildes after its first character. Escaping adds one.
CONTROL = r"([<\[])(~*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])~(~*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """`text` without any control string, so that it can't end or begin a turn."""
    return F.regexp_replace(text, CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def rebuild_messages(events: DataFrame) -> DataFrame:
    """Final messages of each conversation, from a log of (conv_id, message_id, seq, event, role, text).

    Events of a message in order of seq: `open` names its role, `delta` adds streamed text,
    `regenerate` discards what was streamed so far, and `edit` replaces it by its own text. Each
    message is folded by itself, so a long conversation is spread over many tasks. Returns conv_id,
    position (the seq of the message's first event), role and text; null text or role counts as
    empty, and a message without text stays. Events without a seq come before all others.
    """
    events = events.withColumn("seq", F.coalesce("seq", F.lit(-(1 << 63)).cast("long")))
    restart = F.max(F.when(F.col("event").isin("edit", "regenerate"), F.col("seq")))
    written = F.when(F.col("event").isin("edit", "delta"), F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("position"),
        F.coalesce(F.max(F.when(F.col("event") == "open", F.col("role"))), F.lit("")).alias("role"),
        restart.alias("restart"),
        F.sort_array(F.collect_list(written)).alias("written"),
    )
    final = F.filter("written", lambda x: F.col("restart").isNull() | (x["seq"] >= F.col("restart")))
    return folded.select("conv_id", "position", "role", F.array_join(F.transform(final, lambda x: x["text"]), "").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and its segments, whose texts in order are the formatted chat.

    A segment is (text, loss); loss is true for what the model learns to write, the texts of
    `trained_role`. Messages are ordered by position, ties by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("position", "role", "text")))

    def segments(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(TURN + ROLE), escape(turn["role"]), F.lit(TEXT))
        return F.array(
            part(head, F.lit(False)), part(escape(turn["text"]), turn["role"] == trained_role), part(F.lit(END), F.lit(False))
        )

    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments")
    )


def formatted(segments: Column | str) -> Column:
    """The formatted chat as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(chat: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    turns = F.split(chat, END)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def turn(part: Column) -> Column:
        at = F.instr(part, TEXT)
        role = F.substr(part, F.lit(len(TURN + ROLE) + 1), at - len(TURN + ROLE) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, at + len(TEXT))).alias("text"))

    return F.transform(turns, turn)


def chat_digests(events: DataFrame) -> DataFrame:
    """Per conversation, lengths and digests of its turns and of its trained text, read back from the formatted chat."""
    chats = render(rebuild_messages(events)).select("conv_id", "segments", formatted("segments").alias("chat"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return chats.select(
        "conv_id", parse_turns(F.col("chat")).alias("turns"), F.array_join(trained, "").alias("trained"), F.char_length("chat").alias("chars")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
