"""Conversations from reply trees: the best branches, each formatted as one training text.

Messages answer one another, so a conversation is a tree and every path from
its root to a leaf is one way it went.  Self-joins find the paths: in each round
every message looks up the ancestor of its ancestor, so the distance doubles and
a branch of any length takes a number of rounds that is the logarithm of its
length.  The rounds carry ids and scores only; texts are joined to the chosen
branches at the end.  All steps are built-in SQL functions.

The template writes a message as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Inside texts ``<|`` becomes ``<\\|``, and each
``<\\|`` gets one more backslash, so no text can imitate a control string and
:func:`unescaped` restores it exactly.  Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachwatch.sources.tables import materialize

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column | str) -> Column:
    """The text without anything that could be read as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column | str) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def linear_replies(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages and replies of conversations without branches, where every turn answers the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows go by
    ``turn``, NULL first; different rows of one turn follow each other in a
    fixed order.  Equal rows are one message that is said as often as it occurs.
    """
    messages = turns.select("conv_id", "turn", F.xxhash64("turn", "role", "text").alias("message_id"), "role", "text")
    before = F.lag("message_id").over(Window.partitionBy("conv_id").orderBy("turn", "message_id"))
    replies = (messages.select("conv_id", "turn", "message_id").distinct()
               .select("conv_id", "message_id", before.alias("parent_id"), F.lit(0.0).alias("score")))
    return messages.drop("turn"), replies


def branch_messages(replies: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best branches of every conversation, one row for each message on them.

    ``replies`` has one row per message: ``conv_id``, ``message_id``,
    ``parent_id`` and ``score``.  A message whose parent is NULL or missing
    starts a tree; messages that answer each other in a circle, and those that
    answer them, belong to none.  A branch's score is the mean of its messages'
    (NULL counts as 0); of equally good branches the longer one goes first, then
    the one with the smaller last message.  The result has ``conv_id``,
    ``branch`` (1 is the best), ``message_id`` and ``depth`` (1 is the root).
    """
    replies = replies.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
    parents = replies.select("conv_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("ancestor"))
    reach = materialize(replies.join(parents, ["conv_id", "parent_id"], "left").select(
        "conv_id", "message_id", "ancestor", F.lit(1).cast("long").alias("depth"), "total"), "replies")
    longest = reach.count()
    # Only messages that have not met their root yet take part in a round.
    rooted, climbing = reach.where("ancestor is null"), reach.where("ancestor is not null")
    jumps = []  # where messages get by 1, 2, 4, ... steps towards their root
    while 2 ** len(jumps) <= longest and not climbing.isEmpty():
        jumps.append(climbing)
        above = rooted.unionByName(climbing).select(
            "conv_id", F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"),
            F.col("depth").alias("more"), F.col("total").alias("plus"))
        reach = materialize(climbing.join(above, ["conv_id", "ancestor"]).select(
            "conv_id", "message_id", F.col("next").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("plus")).alias("total")), "replies")
        rooted, climbing = rooted.unionByName(reach.where("ancestor is null")), reach.where("ancestor is not null")

    leaves = rooted
    if jumps:
        answered = jumps[0].select("conv_id", F.col("ancestor").alias("message_id"))
        leaves = leaves.join(answered, ["conv_id", "message_id"], "left_anti")
    best = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id")
    found = (leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= per_tree)
             .select("conv_id", "branch", "message_id", "depth"))
    # Every distance is a sum of different powers of two, so each message is met once.
    for power in reversed(range(len(jumps))):
        up = jumps[power].select("conv_id", "message_id", "ancestor")
        pair = F.array(F.struct("message_id", "depth"),
                       F.struct(F.col("ancestor").alias("message_id"), (F.col("depth") - 2 ** power).alias("depth")))
        found = (found.join(up, ["conv_id", "message_id"], "left").select("conv_id", "branch", F.inline(pair))
                 .where("message_id is not null"))
    return found


def formatted_branches(messages: DataFrame, replies: DataFrame, per_tree: int = 1, learned: str = "assistant") -> DataFrame:
    """Each chosen branch as one conversation: ``conv_id``, ``branch``, ``text`` and its ``segments``.

    ``messages`` has ``conv_id``, ``message_id``, ``role`` and ``text`` (NULL
    counts as empty, for both); for ``replies`` see :func:`branch_messages`.
    The segments put end to end are the text; ``loss`` marks those a model
    should learn to write, which are the escaped texts of the role ``learned``.
    Rows without a conversation id are left out, an empty table gives no rows.
    """
    said = messages.select("conv_id", "message_id", F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    # Texts and places are dealt by conversation together, so each text is shuffled once.
    rows = said.unionByName(branch_messages(replies, per_tree), allowMissingColumns=True).repartition("conv_id")
    same = Window.partitionBy("conv_id", "message_id")
    placed = (rows.withColumn("said", F.first("said", ignorenulls=True).over(same))
              .withColumn("times", F.count_if(F.col("branch").isNull()).over(same).cast("int")).where("branch is not null"))
    turns = F.sort_array(F.collect_list(F.struct("depth", "times", "said")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.flatten(F.array_repeat(F.array(
        segment(F.concat(F.lit(START), F.url_encode(t["said"]["role"]), F.lit("\n")), F.lit(False)),
        segment(escaped(t["said"]["text"]), t["said"]["role"] == learned), segment(F.lit(END), F.lit(False))), t["times"]))))
    return (placed.groupBy("conv_id", "branch").agg(turns.alias("turns"))
            .select("conv_id", "branch", segments.alias("segments"))
            .select("conv_id", "branch", F.array_join("segments.text", "").alias("text"), "segments"))


def turns_of(text: Column | str) -> Column:
    """The turns (``role`` and ``text``) written in a formatted conversation."""
    parts = F.split(text, r"<\|im_end\|>\n")
    header = lambda part: F.substring_index(part, "\n", 1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring(header(part), F.lit(len(START) + 1), F.length(part))).alias("role"),
        unescaped(F.substring(part, F.length(header(part)) + 2, F.length(part))).alias("text")))


def learned_text(segments: Column | str) -> Column:
    """What a model learns to write in a conversation: the texts under the loss mask, end to end."""
    chosen = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(chosen, lambda s: unescaped(s["text"])), "")
