"""Training texts from reply trees: each path from a first message to a last reply is one conversation.

Paths are found by joins that double how far each message sees towards the
root, so a tree takes as many joins as the logarithm of its depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.stored import stored

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates and tokenizers give a meaning; inside a message they are only text.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
TURNS = "array<struct<role:string,text:string>>"


def _control_tails() -> str:
    tails = "|".join("".join(c if c.isalnum() else f"\\{c}" for c in control[1:]) for control in CONTROL)
    return f"({tails})"


def escaped(text: Column) -> Column:
    """Text in which a backslash parts the first character of each control string from the rest.

    One that already has backslashes there gets one more, so it can be undone.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*){_control_tails()}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_control_tails()}", "$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """``leaf``, ``node`` and ``distance`` (steps from leaf to node) of every root-to-leaf path.

    ``messages`` is a stored table with unique ``node`` and with ``parent``,
    which is null or unknown for a first message. Messages under a circle of
    parents have no root and no path.
    """
    nodes = messages.select("node")
    up = stored(messages.select("node", F.col("parent").alias("above")).join(
        nodes.select(F.col("node").alias("above")), "above").select("node", "above"), "replies")
    leaves = nodes.join(up.select(F.col("above").alias("node")), "node", "left_anti")
    count, reach, levels = messages.count(), 1, []
    while reach <= count and not up.isEmpty():
        levels.append(up)
        further = up.select(F.col("node").alias("above"), F.col("above").alias("further"))
        up = stored(up.join(further, "above").select("node", F.col("further").alias("above")), "replies")
        reach *= 2
    paths = leaves.join(up, "node", "left_anti").select(F.col("node").alias("leaf"), "node", F.lit(0).alias("distance"))
    for level in range(len(levels) - 1, -1, -1):
        beyond = paths.join(levels[level], "node").select("leaf", F.col("above").alias("node"), F.col("distance") + 2 ** level)
        paths = stored(paths.union(beyond), "reply-paths")
    return paths


def best_paths(paths: DataFrame, messages: DataFrame, per_tree: int) -> DataFrame:
    """``leaf`` of the ``per_tree`` paths with the highest mean score in each tree; the lesser leaf wins a tie.

    Messages without a score count as zero.
    """
    scores = paths.join(messages.select("node", "score"), "node").groupBy("leaf").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    trees = messages.select(F.col("node").alias("leaf"), "tree")
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    return scores.join(trees, "leaf").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_tree).select("leaf")


def format_turns(turns: str) -> tuple[Column, Column]:
    """The training text of an array of turns, and the spans of it that the loss covers: the assistant's words."""
    written = F.transform(turns, lambda t: F.concat(
        F.lit(TURN), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(so_far, turn):
        begin = so_far["at"] + F.length(escaped(turn["role"])) + len(TURN + TEXT)
        size = F.length(escaped(turn["text"]))
        spans = F.when(turn["role"] == "assistant", F.array_append(so_far["spans"], F.struct(
            begin.alias("start"), size.alias("length")))).otherwise(so_far["spans"])
        return F.struct((begin + size + len(END)).alias("at"), spans.alias("spans"))

    return F.array_join(written, ""), F.aggregate(turns, start, add)["spans"]


def read_turns(formatted: str) -> Column:
    """The turns of a training text, as they were before formatting."""
    def turn(part):
        return F.struct(unescaped(F.substring_index(F.substring(part, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
                        unescaped(F.substring_index(part, TEXT, -1)).alias("text"))

    parts = F.split(formatted, END.replace("|", r"\|"), -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``tree``, ``leaf``, ``formatted`` and ``loss_spans`` of the best-scored paths of every reply tree.

    ``messages`` has ``tree``, a unique ``node``, ``parent``, ``score``,
    ``role`` and ``text``. Null roles and texts are empty. ``loss_spans``
    counts code points from 0.
    """
    paths = reply_paths(messages)
    chosen = paths.join(best_paths(paths, messages, per_tree), "leaf")
    said = messages.select("node", "tree", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct((-F.col("distance")).alias("place"), "role", "text")
    turns = chosen.join(said, "node").groupBy("leaf").agg(F.first("tree").alias("tree"), F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted, spans = format_turns("turns")
    return turns.select("tree", "leaf", formatted.alias("formatted"), spans.alias("loss_spans"))


def linear_replies(turns: DataFrame, tree_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Conversations given as numbered turns, as trees in which each turn replies to the one before.

    Turns with equal numbers follow each other by role and text; all stay.
    """
    named = stored(turns.select(F.col(tree_col).alias("tree"), F.col(turn_col).alias("turn"), "role", "text")
                   .withColumn("node", F.monotonically_increasing_id()), "turns")
    before = Window.partitionBy("tree").orderBy("turn", "role", "text", "node")
    return stored(named.withColumns({"parent": F.lag("node").over(before), "score": F.lit(0.0)}), "messages")
