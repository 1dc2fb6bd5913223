"""Chat transcripts from reply trees: choose branches by score and format each as one text."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.llm.scratch import saved

START, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

#: Beginning and rest of control strings, of this template and of other common ones.
_CONTROL = r"(<|\[){}(\\*)(\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(_CONTROL.format("")), re.compile(_CONTROL.format(r"\\"))
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Adds a backslash inside every control string, also inside those that have some already."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """One text for ``(role, text)`` turns, and the spans of it that count for the loss: the assistant's texts."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role or "") + BODY, escape(text or "")
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a rendered text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def replies_from_turns(conversations: DataFrame) -> DataFrame:
    """Linear conversations ``(conv_id, turn, role, text)`` as reply trees with one branch each.

    Every row answers the one before it by turn; rows with the same turn follow by role and text,
    rows without a turn come first.
    """
    rows = saved(conversations.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("message_id")), "turns")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "message_id")
    return rows.select(F.col("conv_id").alias("tree_id"), "message_id", F.lag("message_id").over(order).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables ``(node, above)`` of ancestors 1, 2, 4, ... steps up, and each node's path to its root.

    Every round joins the last table with itself, so a path of n messages takes log2(n) rounds; only
    messages whose root is not reached yet take part. The
    path table ``(node, depth, total)`` lacks messages whose replies run in a circle.
    """
    most = nodes.count()
    step = saved(nodes.select("node", F.col("parent").alias("above"), F.lit(1).cast("long").alias("depth"), F.coalesce("score", F.lit(0.0)).alias("total")), "reply-steps")
    steps = [step]
    while 2 ** (len(steps) - 1) <= most and not step.where("above IS NOT NULL").isEmpty():
        upper = step.select(F.col("node").alias("via"), F.col("above").alias("next"), F.col("depth").alias("more"), F.col("total").alias("rest"))
        step = saved(
            step.where("above IS NOT NULL").join(upper, F.col("above") == F.col("via")).select(
                "node", F.col("next").alias("above"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("total") + F.col("rest")).alias("total")
            ).unionByName(step.where("above IS NULL")),
            "reply-steps",
        )
        steps.append(step)
    return steps, step.where("above IS NULL").select("node", "depth", "total")


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``(tree_id, leaf, turns)``: the branches of each reply tree with the best mean score.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. A branch runs from a root
    to a message without replies; ``turns`` holds its ``(role, text)`` in order. Of equal scores the
    longer branch counts more, then the one whose leaf has the least id. A parent that is missing
    makes a root; a NULL score counts as 0; a message without an id can have no replies. Messages
    that answer each other in a circle have no root and belong to no branch.
    """
    named = messages.select("tree_id", "message_id", "parent_id", "role", "text", "score", F.monotonically_increasing_id().alias("node"))
    named = saved(named, "messages")
    ids = named.where("message_id IS NOT NULL").groupBy(F.col("message_id").alias("named")).agg(F.min("node").alias("parent"))
    replies = named.where("parent_id IS NOT NULL").join(ids, F.col("parent_id") == F.col("named"), "left")
    roots = named.where("parent_id IS NULL").withColumn("parent", F.lit(None).cast("long"))  # in a join they would all meet in one task
    columns = ["node", "parent", "tree_id", "message_id", "score"]
    nodes = saved(replies.select(columns).unionByName(roots.select(columns)), "replies")
    steps, paths = _ancestors(nodes)
    answered = nodes.select(F.col("parent").alias("node")).where("node IS NOT NULL").distinct()
    leaves = nodes.join(answered, "node", "left_anti").join(paths, "node")
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id", "node")
    chosen = saved(leaves.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_tree).select("tree_id", F.col("node").alias("leaf")), "branches")

    reached = chosen.select("leaf", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("up"))
    for i, step in enumerate(steps):
        higher = reached.join(step.where("above IS NOT NULL").select("node", "above"), "node")
        reached = saved(reached.unionByName(higher.select("leaf", F.col("above").alias("node"), (F.col("up") + 2**i).alias("up"))), "branch-messages")
    turn = F.struct((-F.col("up")).alias("place"), "role", "text")
    turns = reached.join(named.select("node", "role", "text"), "node").groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chosen.join(turns, "leaf").select("tree_id", "leaf", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def format_branches(branches: DataFrame) -> DataFrame:
    """``branches`` with ``formatted`` and ``loss_spans`` (start and end in code points) instead of ``turns``."""

    def batch(column: pa.Array) -> pa.Array:
        done = [render((t["role"], t["text"]) for t in turns) for turns in column.to_pylist()]
        return pa.array([{"formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in mask]} for text, mask in done], _FORMATTED)

    text = F.arrow_udf(batch, "struct<formatted: string, loss_spans: array<struct<start: long, end: long>>>")("turns")
    return branches.withColumn("done", text).select("tree_id", "leaf", "done.*")


_FORMATTED = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
