"""Conversations as one training text each, with a mask of what to learn.

The grammar is a sequence of turns, each `<|im_start|>role`, a line feed, the text,
`<|im_end|>` and a line feed. No other `<|` may occur. A turn is first written as it is
and parsed back; if the parser does not return the same turn, its content is escaped: one
backslash goes between `<` and `|`, also where backslashes stand there already, so that
taking one out again restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line feed in a role, which ends at the first real one.
_ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text); an element is
    null where the text breaks the grammar."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.substr(part, F.length(role) + 2)
        text = F.substr(rest, F.lit(1), F.length(rest) - F.lit(len(END) + 1))
        right = part.contains("\n") & rest.endswith(END + "\n") & ~text.contains("<|")
        name = F.replace(role, F.lit(_ROLE_BREAK), F.lit("\n"))
        return F.when(right & ~F.replace(role, F.lit(_ROLE_BREAK), F.lit("")).contains("<|"), F.struct(unescape(name).alias("role"), unescape(text).alias("text")))

    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def _write(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _content(role: Column, text: Column) -> Column:
    """(role, text) as they go into the output: unchanged if that parses back to the same
    turn, escaped otherwise."""
    safe_role = F.replace(escape(role), F.lit("\n"), F.lit(_ROLE_BREAK))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))

    def reads_back(r: Column, t: Column) -> Column:
        return parse_chat(_write(r, t)).eqNullSafe(source)

    return (
        F.when(reads_back(role, text), F.struct(role.alias("role"), text.alias("text")))
        .when(reads_back(safe_role, escape(text)), F.struct(safe_role.alias("role"), escape(text).alias("text")))
        .otherwise(F.raise_error(F.lit("a turn does not survive formatting")).cast("struct<role:string,text:string>"))
    )


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", learn_role: str = "assistant",
) -> DataFrame:
    """One row for each conversation: `id_col`, `formatted` and `segments`.

    `segments` cuts `formatted` into pieces (text, learn); `learn` marks the texts of
    `learn_role`, which are what a model is trained to say. The pieces joined are
    `formatted`.

    Turns go by `turn_col`, nulls first; ties go by role, then text. Null roles and texts
    count as empty. Repeated rows are turns of their own. Rows without a conversation id
    form one conversation. Other columns are ignored.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ).alias("said"),
    ).withColumn("content", _content(F.col("said.role"), F.col("said.text")))

    def pieces(row: Column) -> Column:
        learn = row["said"]["role"] == learn_role
        return F.array(
            F.struct(F.concat(F.lit(START), row["content"]["role"], F.lit("\n")).alias("text"), F.lit(False).alias("learn")),
            F.struct(row["content"]["text"].alias("text"), learn.alias("learn")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("learn")),
        )

    chats = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("said", "content"))).alias("rows"))
    chats = chats.select("id", F.flatten(F.transform("rows", pieces)).alias("segments"))
    return chats.select(F.col("id").alias(id_col), F.array_join("segments.text", "").alias("formatted"), "segments")
