"""The prefix tree of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct sequence of first turns; the root has none. The turns of a conversation lie
in columns, ``WIDTH`` of them in a row, and one ROLLUP over these columns aggregates all prefixes
together. A longer conversation goes on in further rows, which also carry the key of the node
where the row before ended, so that they are rolled up in the same pass, whatever their number.

Every node belongs to the member with the smallest id, its owner. Once a conversation owns a node
it owns all deeper ones on its way, so one number for each conversation, the depth from which it
owns its nodes, turns sums over subtrees into sums over members: a second ROLLUP computes them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import saved

WIDTH = 8
_TURNS = [f"t{i}" for i in range(WIDTH)]
_SIZES = [f"s{i}" for i in range(WIDTH)]
# Columns kept by a grouping set of the ROLLUP: the turns that a node has in its own row.
_LEVEL = f"{WIDTH} - bit_count(grouping_id())"
_NODES = f"""
SELECT row, before, {', '.join(_TURNS)}, {_LEVEL} AS level, {{values}}
FROM {{{{rows}}}} GROUP BY row, before, ROLLUP({', '.join(_TURNS)})
"""


def _turn_hashes(position: Column, turn: Column) -> list[Column]:
    """Two numbers for a turn at its place. A node's key is their sums over its turns, so that
    it takes no walk along the conversation; NULL adds nothing."""
    return [F.when(turn.isNull(), 0).otherwise(h).cast("decimal(38,0)")
            for h in (F.xxhash64(position, turn), F.xxhash64(turn, position))]


def _moved(key: Column, row: Column, turns: list[Column]) -> Column:
    """The key of the node that ``turns`` lead to from ``key``, at the start of ``row``."""
    sums = [key["a"], key["b"]]
    for i, turn in enumerate(turns):
        sums = [s + h for s, h in zip(sums, _turn_hashes(row * WIDTH + i, turn))]
    return F.struct(*[s.cast("decimal(38,0)").alias(n) for s, n in zip(sums, "ab")])


def _in_columns(turns: DataFrame) -> DataFrame:
    """Rows of ``WIDTH`` turns (ids t0.. and sizes s0..), with the key of the node before."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.when(F.col("position").isNotNull(), F.unhex(F.md5(
        F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))))
    place = F.coalesce(F.col("position"), F.lit(0))
    rows = (turns.where("conv_id IS NOT NULL")
            .select("conv_id", F.floor(place / WIDTH).alias("row"), (place % WIDTH).alias("at"),
                    F.when(turn.isNotNull(), F.struct(turn.alias("id"), F.length(text).alias("size")))
                    .alias("turn"))
            .groupBy("conv_id", "row").agg(*[F.max(F.when(F.col("at") == i, F.col("turn"))).alias(t)
                                             for i, t in enumerate(_TURNS)])
            .select("conv_id", "row", *[F.col(f"{t}.id").alias(t) for t in _TURNS],
                    *[F.col(f"{t}.size").alias(s) for t, s in zip(_TURNS, _SIZES)]))
    zero = F.struct(*[F.lit(0).cast("decimal(38,0)").alias(n) for n in "ab"])
    own = _moved(zero, F.col("row"), [F.col(t) for t in _TURNS])
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    filled = sum(F.col(t).isNotNull().cast("long") for t in _TURNS)
    return rows.withColumn("own", own).select(
        "*", F.struct(*[F.coalesce(F.sum(f"own.{n}").over(earlier), F.lit(0)).cast("decimal(38,0)")
                        .alias(n) for n in "ab"]).alias("before"),
        F.sum(filled).over(whole).alias("turns")).drop("own")


def _rolled(rows: DataFrame, values: str) -> DataFrame:
    """``values`` aggregated for every node, by its row of columns and its level there."""
    nodes = rows.sparkSession.sql(_NODES.format(values=values), rows=rows)
    last = F.when(F.col("level") > 0, F.get(F.array(*_TURNS), F.col("level") - 1))
    return (nodes.where(last.isNotNull() | ((F.col("level") == 0) & (F.col("row") == 0)))
            .withColumn("depth", F.col("row") * WIDTH + F.col("level")))


def prefix_tree(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the conversations' prefix tree.

    ``turns`` has conv_id (a whole number), position (0, 1, ... within the conversation), role
    and text. A row with a NULL position is no turn; it only says that its conversation exists.
    A NULL role or text counts as empty, rows that repeat a position count once (of different
    ones, one is taken for all runs alike), and rows without a conv_id are left out. No rows give
    no nodes. Other columns are ignored.

    ``nodes``: key, parent (its key), conv_id (the smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves, and saved (characters of the subtree's turns that need not be
    read again when members share their nodes). ``ends``: conv_id, and the key of its last node.
    """
    rows = saved(_in_columns(turns), "conversations")
    owners = (_rolled(rows, "min(conv_id) AS owner, max(turns) AS longest")
              .groupBy(F.col("owner").alias("conv_id"))
              .agg(F.min("depth").alias("owned_from"),
                   F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf")))
    # Turns on nodes that a conversation shares with its owner are the ones saved.
    shared = [F.when(F.col("row") * WIDTH + i + 1 < F.coalesce("owned_from", F.lit(1 << 62)),
                     F.col(s)) for i, s in enumerate(_SIZES)]
    later = Window.partitionBy("conv_id").orderBy(F.desc("row")).rowsBetween(
        Window.unboundedPreceding, -1)
    weighed = rows.join(owners, "conv_id", "left").withColumns(
        {s: F.coalesce(w, F.lit(0)).cast("long") for s, w in zip(_SIZES, shared)}).withColumns({
            "later": F.coalesce(F.sum(sum(F.col(s) for s in _SIZES)).over(later), F.lit(0)),
            "leaf": F.coalesce("leaf", F.lit(0))})
    sums = ", ".join(f"sum({s}) AS {s}" for s in [*_SIZES, "later"])
    tree = _rolled(weighed, f"min(conv_id) AS conv_id, count(*) AS n_convs, "
                            f"sum(leaf) AS n_leaves, {sums}")
    turn = [F.when(F.col("level") > i, F.col(t)) for i, t in enumerate(_TURNS)]
    above = [F.when(F.col("level") > i + 1, F.col(t)) for i, t in enumerate(_TURNS)]
    kept = [F.when(F.col("level") <= i + 1, F.col(s)).otherwise(0) for i, s in enumerate(_SIZES)]
    nodes = saved(tree.select(
        _moved(F.col("before"), F.col("row"), turn).alias("key"),
        F.when(F.col("depth") > 0, _moved(F.col("before"), F.col("row"), above)).alias("parent"),
        "conv_id", "depth", "n_convs", "n_leaves", (sum(kept) + F.col("later")).alias("saved")),
        "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy("parent").agg(
        F.count("*").alias("n_children")).withColumnRenamed("parent", "key")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "key", "left").join(parents, "parent", "left").select(
        "key", "parent", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved")
    last = F.col("turns") <= (F.col("row") + 1) * WIDTH
    ends = rows.where(last).select("conv_id", _moved(
        F.col("before"), F.col("row"), [F.col(t) for t in _TURNS]).alias("key"))
    return nodes, ends


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in order, of the conversations that end at each node.

    The ids of a node stream through one hash; they are sorted on disk and never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def digest(keys, states):
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.decimal128(38, 0)),
                 pa.array([k[1] for k in keys], pa.decimal128(38, 0)),
                 pa.array([s.hexdigest() for s in states])], ["a", "b", "ends_sha256"])

        for batch in batches:
            a, b, ids = (c.to_pylist() for c in batch.columns)
            keys, states = [], []
            starts = [0, *[i for i in range(1, len(a)) if (a[i], b[i]) != (a[i - 1], b[i - 1])]]
            for start, end in zip(starts, [*starts[1:], len(a)]) if a else ():
                text = ",".join(map(str, ids[start:end])).encode()
                if (a[start], b[start]) == current:
                    state.update(b"," + text)
                    continue
                if current is not None:
                    keys.append(current)
                    states.append(state)
                current, state = (a[start], b[start]), hashlib.sha256(text)
            yield digest(keys, states)
        if current is not None:
            yield digest([current], [state])
    found = (ends.select("key.a", "key.b", "conv_id").repartition("a", "b")
             .sortWithinPartitions("a", "b", "conv_id")
             .mapInArrow(run, "a decimal(38,0), b decimal(38,0), ends_sha256 string"))
    return found.select(F.struct("a", "b").alias("key"), "ends_sha256")


def tree_report(turns: DataFrame) -> DataFrame:
    """One row for each node of ``prefix_tree``, with the digest of the conversations ending there."""
    nodes, ends = prefix_tree(turns)
    return nodes.join(member_digests(ends), "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
