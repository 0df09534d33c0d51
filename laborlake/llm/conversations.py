"""Reply trees written out as training conversations.

Iterative self-joins follow the replies from every leaf to its root: in round k
each path is extended by the ancestors 2^k steps away, so a thread of a
thousand replies takes ten rounds. Branches are ranked by the mean score of
their messages, and each chosen one becomes one conversation:

    <turn user>
    text
    </turn>

A control string inside a text gets a backslash, which reading takes away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm.storage import stored

_END = "\n</turn>\n"


def escape(text: Column | str) -> Column:
    """One more backslash before every control string."""
    return F.regexp_replace(text, r"(\\*</?turn)", r"\\$1")


def unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn)", "$1")


def _role_mark(role: Column) -> Column:
    return F.concat(F.lit("<turn "), F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")), F.lit(">\n"))


def read_turns(conversation: Column | str) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""
    parts = F.split(conversation, _END)

    def turn(part: Column) -> Column:
        mark = F.substring_index(part, "\n", 1)
        role = F.substring(mark, F.lit(7), F.length(mark) - 7)
        role = F.replace(F.replace(role, F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))
        return F.struct(role.alias("role"), unescape(F.substring(part, F.length(mark) + 2, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_trained(conversation: str, spans: str) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(F.col(conversation), s["start"] + 1, s["size"]))), "")


def _paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf, message_id, above) for every message on the way from a
    leaf to its root; above counts the replies between them."""
    replies = messages.where("parent_id is not null and parent_id != message_id")
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = stored(replies.join(known, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("to")), "jumps")
    answered = jumps.select("tree_id", F.col("to").alias("message_id")).distinct()
    leaves = messages.join(answered, ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("bigint").alias("above"))
    longest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest and not jumps.isEmpty():
        further = paths.join(jumps, ["tree_id", "message_id"]).select("tree_id", "leaf", F.col("to").alias("message_id"), (F.col("above") + step).alias("above"))
        paths = stored(paths.unionAll(further), "paths")
        next_jumps = jumps.select("tree_id", F.col("message_id").alias("from"), F.col("to").alias("message_id")).join(jumps, ["tree_id", "message_id"])
        jumps = stored(next_jumps.select("tree_id", F.col("from").alias("message_id"), "to"), "jumps")
        step *= 2
    # a message comes once, also where replies go round in a loop
    return paths.groupBy("tree_id", "leaf", "message_id").agg(F.min("above").alias("above"))


def _best(branches: DataFrame, count: int) -> DataFrame:
    """The ``count`` best branches of each tree, first of each share of a tree's
    branches, then of those."""
    order = (F.desc_nulls_last("branch_score"), F.asc("leaf"))
    shares = branches.withColumn("share", F.pmod(F.xxhash64("leaf"), F.lit(64)))
    for keys in (("tree_id", "share"), ("tree_id",)):
        shares = shares.withColumn("branch", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("branch") <= count)
    return shares.drop("share")


def format_reply_trees(messages: DataFrame, branches: int | None = None, trained_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per chosen root-to-leaf path of each tree.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree; of repeats one row
    counts), ``parent_id``, ``role``, ``text`` and ``score``; further columns are
    not read. NULL roles and texts are empty, and a message whose parent is
    missing is a root. Messages that only answer each other in a loop have no leaf
    and yield no path. ``branches`` keeps that many best paths of a tree, by mean
    score of their messages; None keeps all.

    Returns ``tree_id``, ``leaf``, ``branch_score``, ``turns`` (their number),
    ``conversation`` and ``loss_spans``: start and size in characters of each
    text of ``trained_roles`` within the conversation.
    """
    empty = F.lit("")
    rows = messages.where("tree_id is not null and message_id is not null").select(
        "tree_id",
        "message_id",
        "parent_id",
        F.coalesce(F.col("role").cast("string"), empty).alias("role"),
        F.coalesce(F.col("text").cast("string"), empty).alias("text"),
        F.col("score").cast("double").alias("score"),
    )
    rows = stored(rows.dropDuplicates(["tree_id", "message_id"]), "messages")
    paths = _paths(rows.select("tree_id", "message_id", "parent_id"))
    if branches is not None:
        scored = paths.join(rows.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
        chosen = _best(scored.groupBy("tree_id", "leaf").agg(F.avg("score").alias("branch_score")), branches)
        paths = paths.join(chosen.select("tree_id", "leaf"), ["tree_id", "leaf"], "left_semi")

    turns = paths.join(rows, ["tree_id", "message_id"]).select("*", _role_mark(F.col("role")).alias("mark"), escape("text").alias("escaped"))
    path = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("above"))
    size = F.length("mark") + F.length("escaped") + len(_END)
    start = F.sum(size).over(path) - size + F.length("mark")
    turns = turns.withColumn("span", F.struct(start.cast("int").alias("start"), F.length("escaped").alias("size")))
    turn = F.struct(-F.col("above"), F.concat("mark", "escaped", F.lit(_END)).alias("written"), "span", F.col("role").isin(*trained_roles).alias("trained"))
    whole = turns.groupBy("tree_id", "leaf").agg(F.avg("score").alias("branch_score"), F.sort_array(F.collect_list(turn)).alias("path"))
    return whole.select(
        "tree_id",
        "leaf",
        "branch_score",
        F.size("path").cast("bigint").alias("turns"),
        F.array_join("path.written", "").alias("conversation"),
        F.filter("path", lambda t: t["trained"])["span"].alias("loss_spans"),
    )
