"""Chat transcripts as one marked-up text per conversation, which reads back exactly.

Grammar: a turn is ``<s>[INST]role[/INST]text</s>``; a conversation is its turns, one after another.  A
draft of each turn is read back first; where that doesn't give the turn's own role and text, whatever
could pass for a marker gets a backslash after its first character, and reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, HEAD_END, CLOSE = "<s>[INST]", "[/INST]", "</s>"
_MARKER = r"(?=/?(?:s>|INST\]))"
_MARKED = r"[<\[]\\*" + _MARKER


def escape(text: Column) -> Column:
    """One more backslash within everything that looks like a marker, escaped or not."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARKER, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARKER, "$1$2")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(HEAD_END), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation as an array of (role, text).

    Text outside the grammar gives a turn with a null role.
    """
    pieces = F.split(formatted, CLOSE, -1)
    pieces = F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        end = F.locate(HEAD_END, piece)
        role = F.substring(piece, F.lit(len(OPEN) + 1), end - len(OPEN) - 1)
        text = F.substring(piece, end + len(HEAD_END), F.length(piece))
        return F.struct(F.when(piece.startswith(OPEN) & (end > 0), unescape(role)).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def format_chats(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row for each conversation: ``formatted``, and ``loss_spans``, the texts of role ``learn`` in it.

    Spans are (start, length) in code points, from 0, of the escaped text.  Turns go in order of ``turn``,
    null first, ties by role and text; repeated rows are repeated turns.  A null role or text is empty.
    """
    turns = df.select(F.col(conversation).alias("_id"), F.col(turn).alias("_turn"),
                      F.coalesce(F.col(role), F.lit("")).alias("_role"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    back = parse(render(F.col("_role"), F.col("_text")))
    same = (F.size(back) == 1) & (F.get(back, F.lit(0))["role"] == F.col("_role")) & (F.get(back, F.lit(0))["text"] == F.col("_text"))
    safe = same & ~F.col("_role").rlike(_MARKED) & ~F.col("_text").rlike(_MARKED)
    turns = (turns.withColumn("_safe", safe)
             .withColumn("_head", F.when(F.col("_safe"), F.col("_role")).otherwise(escape(F.col("_role"))))
             .withColumn("_body", F.when(F.col("_safe"), F.col("_text")).otherwise(escape(F.col("_text")))))
    size = F.length("_head") + F.length("_body") + len(OPEN + HEAD_END + CLOSE)
    order = Window.partitionBy("_id").orderBy("_turn", "_role", "_text")
    placed = turns.select(
        "_id", F.row_number().over(order).alias("_place"), render(F.col("_head"), F.col("_body")).alias("_out"),
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE) - F.length("_body")).alias("start"),
        F.length("_body").cast("long").alias("length"), (F.col("_role") == learn).alias("_learn"))
    rows = F.array_sort(F.collect_list(F.struct("_place", "_out", "start", "length", "_learn")))
    whole = placed.groupBy("_id").agg(rows.alias("_rows"))
    return whole.select(F.col("_id").alias(conversation), F.array_join(F.col("_rows._out"), "").alias("formatted"),
                        F.transform(F.filter("_rows", lambda r: r["_learn"]), lambda r: F.struct(r["start"], r["length"])).alias("loss_spans"))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss spans, put together."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and digests of what formatted conversations give when they are read back."""
    turns = F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(conversation, "formatted", turns.alias("_turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("_loss"))
    return read.select(conversation, F.size("_turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
                       F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
