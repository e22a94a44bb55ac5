"""Chat formatting: conversations to one training string each, with a loss mask, in Spark expressions only.

A formatted conversation is a row of turns ``<|role|>ROLE\\nTEXT<|end|>``.
Adjacent messages of the same role form one turn, with ``<|next|>`` between
them. Control strings inside roles and texts get a backslash after their first
character (one more, if they have some), which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
# After [ or <, what makes a control string of this template or of other common ones: <| <s> </s> [INST] [/INST]
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text before :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_chats(messages: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) as one row for each conv_id.

    Returns conv_id, ``formatted`` and ``pieces``: the formatted string cut into
    structs of ``piece`` and ``loss``, which is true exactly for the texts of
    ``loss_roles``. Messages go by turn, null first, ties by role and text;
    repeated rows stay repeated. A null role or text is empty. Other columns
    are ignored. One conversation is one string, so it must fit a task.
    """
    empty = F.lit("")
    sorted_turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    # heads: where a run of messages of one role begins
    heads = sorted_turns.withColumn("heads", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
    merged = heads.select("conv_id", F.transform("heads", lambda head, k: F.struct(
        F.get("turns", head)["role"].alias("role"),
        F.transform(F.slice("turns", head + 1, F.coalesce(F.get("heads", k + 1), F.size("turns")) - head),
                    lambda t: escape(t["text"])).alias("texts"))).alias("merged"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("piece"), loss.alias("loss"))

    def turn_pieces(turn: Column) -> Column:
        opening = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        texts = F.transform(turn["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, opening).otherwise(F.lit(NEXT)), F.lit(False)),
            piece(text, turn["role"].isin(*loss_roles))))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    cut = merged.select("conv_id", F.flatten(F.transform("merged", turn_pieces)).alias("pieces"))
    return cut.select("conv_id", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "pieces")


def read_chats(chats: DataFrame) -> DataFrame:
    """The messages back from ``formatted``: conv_id and ``turns``, an array of role and text in order."""
    body = F.expr(f"substring(formatted, {len(TURN) + 1}, length(formatted) - {len(TURN) + len(END)})")
    blocks = F.split(body, r"<\|end\|><\|role\|>", -1)

    def messages(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>", 2)
        role, texts = unescape(parts[0]), F.split(parts[1], r"<\|next\|>", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return chats.select("conv_id", F.flatten(F.transform(blocks, messages)).alias("turns"))
