"""Format the best branches of reply trees as training conversations.

Messages form trees by their parents. Self-joins double the distance each
message looks up, so a tree of any depth needs few of them: they give every
leaf the score of its whole path, and then list the messages of chosen paths.

A turn reads ``<|turn|>role``, a new line, the text and ``<|end|>``. Inside
roles and texts the opening ``<|`` is written ``\\l`` and a backslash ``\\b``, so
no message can imitate a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.frames import stored

TURN, END = "<|turn|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def lifted(messages: DataFrame) -> list[DataFrame]:
    """Jumps: the k-th table has the message 2^k above each one that has so many, and the scores on the way there.

    Raises a ValueError if messages are above themselves.
    """
    jumps, most = [], messages.count().bit_length()
    jump = stored(messages.where("parent IS NOT NULL").select(
        "tree", "node", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("passed")))
    while not jump.isEmpty():
        if len(jumps) > most:
            raise ValueError("some messages reply to one of their own replies")
        jumps.append(jump)
        above = jump.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("passed").alias("more"))
        jump = stored(jump.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("passed") + F.col("more")).alias("passed")))
    return jumps


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, above, node) for each message of the ``branches`` best-scored paths of each tree.

    ``above`` counts from 0 at the leaf. Equal scores go to the smaller leaf.
    """
    jumps = lifted(messages)
    parents = messages.where("parent IS NOT NULL").select("tree", F.col("parent").alias("node")).distinct()
    leaves = messages.select("tree", "node").join(parents, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0.0).alias("total"))
    for jump in reversed(jumps):  # up to the root, a leaf takes each jump once at most
        leaves = leaves.join(jump, ["tree", "node"], "left").select(
            "tree", "leaf", F.coalesce("up", "node").alias("node"), (F.col("total") + F.coalesce("passed", F.lit(0.0))).alias("total"))
    roots = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("own"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") + F.col("own")), "leaf"))
    chosen = leaves.join(roots, ["tree", "node"]).withColumn("rank", rank).where(F.col("rank") <= branches)
    paths = stored(chosen.select("tree", "leaf", F.lit(0).alias("above"), F.col("leaf").alias("node")))
    for k in reversed(range(len(jumps))):
        here = F.struct("above", "node")
        there = F.struct((F.col("above") + 2 ** k).alias("above"), F.col("up").alias("node"))
        steps = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = (paths.join(jumps[k], ["tree", "node"], "left")
                 .select("tree", "leaf", F.explode(steps).alias("step")).select("tree", "leaf", "step.*"))
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """(tree, leaf, conversation, loss_spans) for the best paths of each tree.

    ``messages`` has ``tree`` and ``node`` (not null, unique together), ``parent``
    (null for roots), ``score``, ``role`` and ``text``; a null role or text is
    empty. ``loss_spans`` has the start (from 0) and length, in characters of
    the conversation, of each text whose role is ``learn_from``.

    A message whose parent is missing is a root. Messages that reply to their own replies raise a ValueError.
    """
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("is_known"))
    messages = messages.select("tree", "node", "parent", "score", "role", "text").join(known, ["tree", "parent"], "left").withColumn(
        "parent", F.when(F.col("is_known"), F.col("parent")))
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), F.replace(escaped(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    turns = messages.select("tree", "node", F.concat(head, text, F.lit(END)).alias("turn"), F.length(head).alias("head"),
                            F.length(text).alias("chars"), (role == learn_from).alias("learn"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    placed = best_paths(messages, branches).join(turns, ["tree", "node"]).withColumn(
        "start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head"))
    span = F.when(F.col("learn"), F.struct("start", F.col("chars").cast("long").alias("length")))
    whole = placed.groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))
    return whole.select("tree", "leaf", F.array_join("turns.turn", "").alias("conversation"), "loss_spans")


def read_turns(conversation: Column) -> Column:
    """Array of (role, text) that a formatted conversation holds."""
    turns = F.split(conversation, END.replace("|", "\\|"))
    head = len(TURN)

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        text = F.substring(x, F.length(role) + 2, F.length(x))
        return F.struct(unescaped(F.replace(F.substring(role, F.lit(head + 1), F.length(role)), F.lit("\\n"), F.lit("\n"))).alias("role"),
                        unescaped(text).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def read_spans(conversation: Column, spans: Column) -> Column:
    """The texts under ``spans``, unescaped."""
    return F.transform(spans, lambda s: unescaped(F.substring(conversation, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
