"""Turn reply trees into training conversations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash more in every ``<|``, so that it can't hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, node_id, steps)``: the messages on the best paths of each tree.

    ``messages`` has tree_id, node_id (unique in its tree), parent_id and score. A
    path runs from a root to a message without replies. The best has the highest
    mean score, then the most messages, then the smallest leaf_id. ``steps`` counts
    from the leaf up.

    Each self-join doubles the distance that a message looks up its tree, so the
    number of joins grows with the logarithm of the depth. The same joins, largest
    distance first, then list the ancestors of the chosen leaves only. A parent
    that isn't there makes a root; messages on or below a loop are on no path.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    ids = messages.select("tree_id", "node_id", "parent_id", score.alias("total"))
    known = ids.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    joined = ids.join(known, ["tree_id", "parent_id"], "left")
    up = F.when(F.col("known"), F.col("parent_id"))
    messages_up = stored(joined.select("tree_id", "node_id", up.alias("up"), F.lit(1).cast("long").alias("depth"), "total"), "paths")
    # Messages that have reached their root are done: only the others are joined again.
    done, climbing, climbs = [messages_up.where("up is null")], messages_up.where("up is not null"), []
    rounds = messages_up.count().bit_length() + 1
    while len(climbs) < rounds and not climbing.isEmpty():
        climbs.append(climbing)
        high = reduce(DataFrame.union, done, climbing).select(
            "tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("gain")
        )
        step = climbing.join(high, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("total") + F.col("gain")).alias("total")
        )
        step = stored(step, "paths")
        done.append(step.where("up is null"))
        climbing = step.where("up is not null")
    parents = messages_up.select("tree_id", F.col("up").alias("node_id")).where("node_id is not null")
    leaves = reduce(DataFrame.union, done).join(parents, ["tree_id", "node_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node_id")
    members = (
        leaves.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= paths_per_tree)
        .select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("steps"))
    )
    members = stored(members, "paths")
    for k in reversed(range(len(climbs))):
        higher = climbs[k].select("tree_id", "node_id", "up")
        above = members.join(higher, ["tree_id", "node_id"]).select("tree_id", "leaf_id", F.col("up").alias("node_id"), F.col("steps") + 2**k)
        # Stored, as each step reads the one before it twice.
        members = stored(members.union(above), "paths")
    return members


def format_conversations(messages: DataFrame, paths_per_tree: int = 1, train_on: str = "assistant") -> DataFrame:
    """One row per chosen path: ``(tree_id, leaf_id, n_turns, formatted, loss_spans)``.

    Each message becomes ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>``. Control strings inside texts are escaped reversibly, and roles are
    URL-encoded, which leaves ordinary names as they are. ``loss_spans`` are the code
    points of the ``train_on`` role's texts, ends exclusive. NULL texts and roles
    count as empty; other columns of ``messages`` are ignored. Messages without a
    tree_id form one tree.
    """
    # Joins match a struct that holds NULL, but not NULL itself.
    messages = messages.withColumn("tree_id", F.struct(F.col("tree_id").alias("id")))
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    turns = messages.select(
        "tree_id", "node_id", (role == train_on).alias("train"), F.length(head).alias("lead"), F.length(text).alias("chars"),
        F.concat(head, text, F.lit(END)).alias("turn"),
    )
    by_path = (
        best_paths(messages, paths_per_tree)
        .join(turns, ["tree_id", "node_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("order"), "train", "lead", "chars", "turn"))).alias("turns"))
    )
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")),
        lambda so_far, t: F.struct(
            (so_far["at"] + t["lead"] + t["chars"] + len(END)).alias("at"),
            F.when(
                t["train"],
                F.array_append(so_far["spans"], F.struct((so_far["at"] + t["lead"]).alias("start"), (so_far["at"] + t["lead"] + t["chars"]).alias("end"))),
            ).otherwise(so_far["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return by_path.select(
        F.col("tree_id.id").alias("tree_id"),
        "leaf_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The roles and original texts in a formatted conversation, as an array of structs."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescaped(F.substr(p, F.instr(p, "\n") + 1)).alias("text"),
        ),
    )


def trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Messages of conversations stored as ``(conv_id, turn, role, text)``: each replies to the one before it.

    Rows of one turn follow each other in order of role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("node_id"), F.nullif(place - 1, F.lit(0)).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text"
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: counts and digests of what the output holds."""
    chats = format_conversations(linear_threads(conversations))
    read = chats.withColumns({"turns": parse_turns(F.col("formatted")), "trained": F.array_join(trained_texts(F.col("formatted"), F.col("loss_spans")), "")})
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
