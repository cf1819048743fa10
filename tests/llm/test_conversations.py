"""The prefix tree against one that is built turn by turn. All chat turns are made up."""

import hashlib
import random

from shoplake.llm.conversations import tree_report


def tree_of(conversations):
    """(smallest member, depth) -> the other columns, by walking every prefix."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        below = [out[c] for c in children.get(node, [])]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out[node] = (min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     len(below), sum(b[5] for b in below) or 1,
                     sum(b[6] for b in below) + (len(node[-1][1]) * (len(own) - 1) if node else 0),
                     hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


def rows_of(spark, conversations):
    rows = [(c, i, *turn, 0) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(c, None, None, None, 0) for c in conversations]
    return spark.createDataFrame(rows, "conv_id long, position long, role string, text string, "
                                       "level int")


def test_tree_of_random_conversations(spark):
    rng = random.Random(2)
    turns = [(r, t) for r in ("user", "") for t in ("hi", "", "how are you", "ünï")]
    conversations = {c: [turns[min(int(rng.expovariate(1)), 7)] for _ in range(rng.choice(
        [0, 1, 2, 3, 7, 8, 9]))] for c in range(1, 160)}
    long = [turns[i % 3] for i in range(30)]
    conversations |= {200: long, 201: long, 202: [*long[:20], turns[7]], 203: long[:16], -5: long}
    found = tree_report(rows_of(spark, conversations).repartition(5)).collect()
    assert sorted(map(tuple, found), key=str) == tree_of(conversations)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    rows = rows_of(spark, {1: [("user", "hi"), ("bot", "yes")], 2: []})
    odd = rows.union(rows).union(rows.selectExpr("NULL", "position", "role", "text", "level"))
    assert sorted(map(tuple, tree_report(odd).collect()), key=str) == tree_of(
        {1: [("user", "hi"), ("bot", "yes")], 2: []})
    assert tree_report(rows.where("false")).collect() == []
