"""Chat conversations as training examples, one for each assistant reply.

An example holds all turns before a reply as context and the reply as its
target; only the target is trained on.  Turns after the last reply go into a last
example without a target, so nothing of a conversation is lost.

A turn is written as ``[INST]role[/INST]text</s>``.  Where a text or role itself
holds such a control string, a backslash goes in after its first character; one
that already has backslashes there gets one more.  Taking one away again
restores the text exactly.

Defined cases: turns are ordered by number, role and text, NULL first, and
repeated turns stay; a NULL text or role is empty; an empty table gives no
examples.  Other columns are ignored.  The examples of one conversation repeat its
earlier turns, so their size grows with the square of its number of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CONTROL = r"/?INST\]|/?s>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)({_CONTROL})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({_CONTROL})", "$1$2$3")


def training_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``example`` (from 0), ``formatted``, ``loss_start`` and ``loss_end``.

    The loss range counts characters from 0; it is empty where nothing is trained on.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    written = F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), escape(t["role"]), F.lit(CLOSE), escape(t["text"]), F.lit(END)))
    replies = F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == TRAINED_ROLE, i + 1)),
                       lambda i: i.isNotNull())
    rest = F.when(F.coalesce(F.element_at("turns", -1)["role"], F.lit("")) != TRAINED_ROLE,
                  F.array(F.size("turns"))).otherwise(F.array().cast("array<int>"))
    reply = F.element_at("turns", F.col("upto"))
    trained = F.when(reply["role"] == TRAINED_ROLE, F.length(escape(reply["text"]))).otherwise(0)
    return (turns.select(F.col(conv_id).alias("conv_id"), said.alias("said"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
            .select("conv_id", "turns", written.alias("written"),
                    F.posexplode(F.concat(replies, rest)).alias("example", "upto"))
            .select("conv_id", "example",
                    F.array_join(F.slice("written", 1, F.col("upto")), "").alias("formatted"),
                    trained.alias("trained"))
            .withColumn("loss_end", F.length("formatted") - len(END))
            .select("conv_id", "example", "formatted",
                    (F.col("loss_end") - F.col("trained")).alias("loss_start"), "loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of ``role`` and ``text``."""
    turns = F.array_remove(F.split(formatted, END, -1), "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), CLOSE, 1)).alias("role"),
        unescape(F.substr(t, F.locate(CLOSE, t) + len(CLOSE))).alias("text")))


def read_target(formatted: Column, start: Column, end: Column) -> Column:
    """The text that an example trains on."""
    return unescape(F.substr(formatted, start + 1, end - start))


def summarize(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples.

    The last example holds all turns; the targets of all examples, in order, are the
    trained text.
    """
    target = read_target(F.col("formatted"), F.col("loss_start"), F.col("loss_end"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (examples.select("conv_id", "example", F.length("formatted").alias("chars"), "formatted",
                            target.alias("target"))
            .groupBy("conv_id").agg(
                F.max_by("formatted", "example").alias("whole"),
                F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "target"))),
                                         lambda x: x["target"]), "").alias("trained"),
                F.sum("chars").alias("formatted_chars"))
            .withColumn("turns", read_turns(F.col("whole")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(spoken, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))
