"""Chat formatting by prefix-target expansion, with DataFrame functions only.

Every assistant turn becomes an example of its own: all turns before it are context, and only the
reply is trained on. Turns behind the last reply close the conversation in an example without one.

A formatted turn is ``<|turn|>role<|text|>text</s>``. A control string inside a role or text gets a
backslash behind its first character (one more, if it has some already), which reading takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
# Ends of all strings that no text may contain unescaped: this template's, and those of a common other one.
CONTROL = r"(\|turn\|>|\|text\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def training_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, context, reply`` from rows of ``conv_id, turn, role, text``.

    ``context`` ends where the reply starts; ``reply`` is the trainable text, escaped, and null in an
    example that only closes a conversation. Null texts and roles are empty. Turns with equal
    numbers are ordered by role and text; repeated rows are turns of their own; rows without a
    conv_id are one conversation. A conversation has to fit into a row, with each context in turn."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
    parts = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("trained")))
    talks = talks.select("conv_id", parts.alias("parts"))
    talks = talks.withColumn("whole", F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))))
    # One row per turn first, so that a task holds one context at a time, not all of a conversation.
    turns = talks.select("conv_id", "whole", F.posexplode("parts").alias("example", "p"))
    before = lambda i: F.array_join(F.slice("whole", F.lit(1), i), "")
    trained = F.col("p.trained")
    return turns.filter(trained | (F.col("example") == F.size("whole") - 1)).select(
        "conv_id",
        "example",
        F.when(trained, F.concat(before(F.col("example")), "p.head")).otherwise(before(F.col("example") + 1)).alias("context"),
        F.when(trained, F.col("p.body")).alias("reply"),
    )


def example_digests(examples: DataFrame) -> DataFrame:
    """Read ``examples`` back: per conversation its turns, what is trained on, and the characters written."""
    text = F.concat("context", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    replies = F.filter(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda x: x["reply"].isNotNull())
    talks = examples.withColumn("formatted", text).groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("last"), F.sum(F.length("formatted")).alias("formatted_chars"), replies.alias("replies"))

    def turn(x: Column) -> Column:
        role = F.substring_index(x, TEXT, 1)
        body = F.substr(x, F.length(role) + len(TEXT) + 1, F.length(x) - F.length(role) - len(TEXT) - len(END))
        return F.concat(unescape(role), F.lit("\n"), unescape(body), F.lit("\n"))

    read = F.transform(F.slice(F.split("last", r"\Q" + TURN + r"\E"), 2, 1_000_000_000), turn)
    trained = F.array_join(F.transform("replies", lambda x: unescape(x["reply"])), "")
    talks = talks.select("conv_id", "formatted_chars", read.alias("turns"), trained.alias("trained"))
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
