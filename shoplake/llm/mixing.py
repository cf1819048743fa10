"""Mix overlapping sources to target sizes with as few repeated documents as possible.

Documents that belong to the same sources form one pattern. A minimum-cost flow sends the words
of the patterns to the sources' quotas: a pattern's first pass over its documents is free, and
each further pass costs more than the one before. The flow works on one row per pattern, however
many documents there are. Then documents are taken in a seeded order until their pattern's share
is reached; the last one is taken in part, so each source gets its quota to the word.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import saved

WORDS = r"[^\x20\x09-\x0D]+"
MOST_PATTERNS = 100_000
PLAN = "members array<string>, total long, passes long, rest long, source_size long, target double"


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float],
              max_passes: int, words: int) -> dict[str | None, float]:
    """Targets by weight that add up to ``words``. None is over ``max_passes`` times its source's
    size: what is over goes to the others by weight."""
    targets: dict[str | None, float] = {}
    left, total = dict(sizes), float(words)
    while left:
        weight = sum(weights[s] for s in left)
        over = [s for s in left if total * weights[s] / weight > max_passes * sizes[s]]
        if not over:
            return targets | {s: total * weights[s] / weight for s in left}
        for s in over:
            targets[s] = float(max_passes * sizes[s])
            total -= left.pop(s) * max_passes
    return targets


def assign(patterns: dict[tuple, int], quotas: dict[str | None, int],
           max_passes: int) -> dict[tuple, int]:
    """Words to take from each pattern, repeats counted, at the least cost of repetition.

    A pass's cost lies on the way into its pattern alone, so the cheapest path always starts with
    the lowest pass that still has words: each pass is filled by shortest augmenting paths.
    """
    taken: dict[tuple, int] = defaultdict(int)
    sent: dict[tuple, dict] = {p: defaultdict(int) for p in patterns}
    givers: dict[str | None, set] = defaultdict(set)
    need = dict(quotas)
    for _ in range(max_passes):
        room = dict(patterns)
        for start in patterns:
            while room[start]:
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, at = queue.popleft()
                    for other in (at if kind == "p" else givers[at]):
                        step = ("s" if kind == "p" else "p", other)
                        if step not in came:
                            came[step] = (kind, at)
                            queue.append(step)
                            if kind == "p" and need.get(other):
                                end = step
                                break
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                back = [sent[a[1]][b[1]] for a, b in zip(path, path[1:]) if a[0] == "p"]
                amount = min([room[start], need[end[1]], *back])
                for to, at in zip(path, path[1:]):
                    pattern, source, sign = ((at[1], to[1], 1) if at[0] == "p"
                                             else (to[1], at[1], -1))
                    sent[pattern][source] += sign * amount
                    (givers[source].add if sent[pattern][source]
                     else givers[source].discard)(pattern)
                room[start] -= amount
                need[end[1]] -= amount
                taken[start] += amount
    return taken


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]],
        members: str = "array(source)", max_passes: int = 3, seed: int = 0) -> DataFrame:
    """(doc_id, members, size, source_size, target, taken) for every document.

    ``members`` is an SQL expression for the array of sources a document belongs to (a NULL in it
    is a source too, and a NULL array is that source); ``weigh`` gives each source a weight. ``taken`` is the number of the
    document's words in the mix: its size times the passes over it. ``source_size`` and
    ``target`` are those of its first source. Blank and NULL texts have size 0, and none of
    them is taken. Runs with the same ``seed`` agree. At most ``MOST_PATTERNS`` patterns.
    """
    sizes = saved(docs.select(
        "doc_id", F.array_distinct(F.array_sort(F.expr(f"coalesce({members}, array(null))")))
        .alias("members"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw")), "sizes")
    found = sizes.groupBy("members").agg(F.sum("size")).take(MOST_PATTERNS + 1)
    if len(found) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources")
    patterns = {tuple(m): n for m, n in sorted(found, key=lambda r: str(r[0]))}
    by_source: dict[str | None, int] = defaultdict(int)
    for pattern, n in patterns.items():
        for s in pattern:
            by_source[s] += n
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    targets = share_out(by_source, weigh(order), max_passes, sum(patterns.values()))
    taken = assign(patterns, {s: round(t) for s, t in targets.items()}, max_passes)
    plan = docs.sparkSession.createDataFrame(
        [(list(p), n, *(divmod(taken[p], n) if n else (0, 0)),
          by_source[p[0]] if p else 0, targets[p[0]] if p else 0.0)
         for p, n in patterns.items()], PLAN)

    # The rest of a pattern's share: whole buckets of the seeded order, then the last bucket's
    # documents one by one. A bucket holds 1/65,536 of the pattern.
    sizes = sizes.withColumn("bucket", F.shiftrightunsigned("draw", 48).cast("int"))
    totals = sizes.groupBy("members", "bucket").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("members").orderBy("bucket")) - F.col("words")
    last = (totals.withColumn("before", before).join(F.broadcast(plan), "members")
            .where("rest >= before and rest < before + words")
            .select("members", F.col("bucket").alias("last"), (F.col("rest") - F.col("before"))
                    .alias("left"), "passes", "source_size", "target"))
    empty = plan.where("total = 0").select(
        "members", F.lit(-1).alias("last"), F.lit(0).cast("long").alias("left"), "passes",
        "source_size", "target")
    rows = sizes.join(F.broadcast(last.union(empty)), "members")
    sure = rows.where("bucket != last").withColumn(
        "more", F.when(F.col("bucket") < F.col("last"), F.col("size")).otherwise(0))
    so_far = F.sum("size").over(Window.partitionBy("members").orderBy("draw", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    edge = rows.where("bucket = last").withColumn(
        "more", F.greatest(F.lit(0), F.least("size", F.col("left") - so_far)))
    return sure.union(edge).select("doc_id", "members", "size", "source_size", "target",
                                   (F.col("passes") * F.col("size") + F.col("more")).alias("taken"))
