"""Reply trees formatted as conversations for training.

Every path from a root to a leaf is one conversation.  Paths are found by
joining replies with their ancestors at distance 1, 2, 4 and so on, which takes
few joins even for long threads.  A tree's best paths are each written as one
text, with the places on which a model is to be trained.

A turn is written as ``<turn role>``, a new line, the text, ``</turn>`` and a
new line.  Where a text has a ``<`` before ``turn`` or ``/turn``, a backslash
is put between them (one more, if some are there), so that texts can't be
taken for marks and can be read back exactly.

Defined cases: a null text or role is an empty one; a message whose parent is
missing is a root; a circle of parents raises an error; an empty table gives
no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hanprep.session import materialize

END = "</turn>\n"
TRAINED_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def _header(role: Column) -> Column:
    safe = F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit(">"), F.lit("&gt;"))
    return F.concat(F.lit("<turn "), safe, F.lit(">\n"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """All paths from a leaf to its root.

    ``messages`` has ``tree_id``, ``message_id`` and ``parent_id`` (null for a
    root).  Returns ``leaf`` and ``node``, both structs of tree and message id,
    and ``above``, the distance between them.
    """
    nodes = messages.select(F.struct("tree_id", "message_id").alias("node"),
                            F.when(F.col("parent_id").isNotNull(),
                                   F.struct("tree_id", F.col("parent_id").alias("message_id"))).alias("up"))
    up = materialize(nodes.join(nodes.select(F.col("node").alias("up")), "up").select("node", "up"))
    paths = (nodes.join(up.select(F.col("up").alias("node")).distinct(), "node", "left_anti")
             .select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above")))
    # No path is longer than the table, so a rest after that many steps is a circle.
    for bit in range(messages.count().bit_length() + 1):
        if up.isEmpty():
            return paths
        further = (paths.join(up, "node")
                   .select("leaf", F.col("up").alias("node"), (F.col("above") + (1 << bit)).alias("above")))
        paths = materialize(paths.unionByName(further))
        up = materialize(up.join(up.select(F.col("node").alias("up"), F.col("up").alias("top")), "up")
                         .select("node", F.col("top").alias("up")))
    raise ValueError("some messages are their own ancestors")


def format_conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Write the ``best`` paths of each tree (all, if None) as one text each.

    ``messages`` also has ``role``, ``text`` and ``score``; a path ranks by the
    mean score of its messages, ties by the leaf's id.  Returns ``tree_id``,
    ``leaf_id``, ``rank``, ``formatted`` and ``trained``, an array of the
    ``start`` (from 0) and ``length`` in characters of each text to train on.
    """
    paths = reply_paths(messages)
    turns = messages.select(F.struct("tree_id", "message_id").alias("node"), "score",
                            F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    if best is not None:
        ranks = paths.join(turns.select("node", "score"), "node").groupBy("leaf").agg(F.avg("score").alias("mean"))
    else:
        ranks = paths.select("leaf").distinct().withColumn("mean", F.lit(0.0))
    order = Window.partitionBy("leaf.tree_id").orderBy(F.col("mean").desc_nulls_last(), "leaf.message_id")
    chosen = ranks.select("leaf", F.row_number().over(order).alias("rank"))
    if best is not None:
        chosen = chosen.filter(F.col("rank") <= best)
    header, text = _header(F.col("role")), escape_text(F.col("text"))
    pieces = (paths.join(chosen, "leaf").join(turns, "node")
              .select("leaf", "rank", "above", header.alias("header"), text.alias("body"),
                      (F.col("role") == TRAINED_ROLE).alias("train"))
              .withColumn("all", F.length("header") + F.length("body") + len(END)))
    before = Window.partitionBy("leaf").orderBy(F.col("above").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("start", F.coalesce(F.sum("all").over(before), F.lit(0)) + F.length("header"))
    turn = F.struct("start", F.length("body").cast("long").alias("length"), "train",
                    F.concat("header", "body", F.lit(END)).alias("piece"))
    joined = placed.groupBy("leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return joined.select(
        F.col("leaf.tree_id").alias("tree_id"), F.col("leaf.message_id").alias("leaf_id"), "rank",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["train"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("trained"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation."""
    def turn(piece: Column) -> Column:
        mark = F.substring_index(piece, ">\n", 1)
        role = F.replace(F.replace(F.substr(mark, F.lit(len("<turn ") + 1)), F.lit("&gt;"), F.lit(">")),
                         F.lit("&amp;"), F.lit("&"))
        return F.struct(role.alias("role"),
                        unescape_text(F.substr(piece, F.length(mark) + 3)).alias("text"))
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_text(formatted: Column, trained: Column) -> Column:
    """The texts under the training mask, unescaped and joined."""
    return F.array_join(F.transform(trained, lambda t: unescape_text(
        F.substr(formatted, (t["start"] + 1).cast("int"), t["length"].cast("int")))), "")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as trees: every turn replies to the one before.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows of
    one turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.withColumn("message_id", F.row_number().over(order).cast("long"))
            .select(F.col("conv_id").alias("tree_id"), "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, and digest what can be read back from the result."""
    done = format_conversations(materialize(thread_messages(conversations)))
    turns = read_turns(F.col("formatted"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (done.withColumn("turns", turns)
            .withColumn("learned", trained_text(F.col("formatted"), F.col("trained")))
            .select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(told, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
