"""Format conversations as training examples, one for each assistant reply.

Each example holds all turns before the reply as context, and the loss covers
that reply only. A turn is written as ``<|turn|>role<|text|>text<|end|>``.

Control strings inside a role or text, of this template or of common others
(``<s>``, ``</s>``, ``[INST]``, ``[/INST]``), get a backslash after their first
character. One that already has backslashes there gets one more, so taking one
away restores every text exactly.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
REPLY_ROLE = "assistant"
_REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def _quoted(mark: str) -> str:
    return mark.replace("|", r"\|")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Explode conversations (conv_id, turn, role, text) into one example per assistant reply.

    Returns conv_id, example (from 1), n_examples, text, loss_start and loss_end:
    the loss covers the code points from loss_start up to loss_end of ``text``.
    Turns after the last reply, or of a conversation without any reply, come in
    a last example with an empty loss span, so no turn is lost.

    Turns are ordered by ``turn`` (nulls first); equal ones by role, then text.
    Null roles and texts count as empty. Rows with a null conv_id form one
    conversation.
    """
    blank = F.lit("")
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    written = whole.select("conv_id", "rows", F.transform("rows", lambda r: F.concat(
        F.lit(TURN), escape(r["role"]), F.lit(TEXT), escape(r["text"]), F.lit(END))).alias("written"))
    replies = F.filter(F.sequence(F.lit(1), F.size("rows")),
                       lambda k: F.element_at("rows", k)["role"] == REPLY_ROLE)
    last = F.size("rows")
    ends = F.when(F.element_at("rows", -1)["role"] == REPLY_ROLE, replies) \
            .otherwise(F.concat(replies, F.array(last)))
    placed = written.withColumn("n_examples", F.size(ends)) \
                    .select("*", F.posexplode(ends).alias("_k", "_end"))
    own = F.element_at("rows", F.col("_end"))
    # The loss ends before the end mark, and is as long as the escaped reply.
    made = placed.select("conv_id", (F.col("_k") + 1).alias("example"), "n_examples",
                         F.array_join(F.slice("written", F.lit(1), F.col("_end")), "").alias("text"),
                         F.when(own["role"] == REPLY_ROLE, F.length(escape(own["text"])))
                          .otherwise(0).alias("_loss"))
    stop = F.length("text") - len(END)
    return made.select("conv_id", "example", "n_examples", "text",
                       (stop - F.col("_loss")).alias("loss_start"), stop.alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, parsed from their text alone.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of
    every turn), loss_chars and loss_sha256 (all text under the loss, in order)
    and formatted_chars (length of all examples).
    """
    loss = unescape(F.substring("text", F.col("loss_start") + 1,
                                F.col("loss_end") - F.col("loss_start")))
    # The last example holds every turn of its conversation.
    parts = examples.select("conv_id", F.length("text").cast("long").alias("chars"), F.struct(
        "example", loss.alias("loss"),
        F.when(F.col("example") == F.col("n_examples"), F.col("text")).alias("all")).alias("part"))
    joined = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"),
                                          F.sum("chars").alias("formatted_chars"))
    turns = F.split(F.element_at("parts", -1)["all"], _quoted(TURN))
    said = joined.select(
        "conv_id", "formatted_chars", F.array_join(F.col("parts.loss"), "").alias("loss"),
        F.slice(turns, F.lit(2), F.size(turns)).alias("turns"))
    plain = F.transform("turns", lambda t: F.concat(
        unescape(F.substring_index(t, TEXT, 1)), F.lit("\n"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)), F.lit("\n")))
    return said.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
