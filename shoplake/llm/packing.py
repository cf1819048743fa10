"""Documents as token ids, and their packing into as few training sequences as possible.

``cut_documents`` tokenizes whole texts and cuts what is longer than a sequence. ``pack`` places
rows of given lengths into sequences by a grouping genetic algorithm.

Rows of one length can take each other's place, so a packing is a list of *patterns*, each the
lengths in a sequence, with the number of sequences filled that way. Its size depends on the
sequence length, not on the number of rows. Islands, one Spark task each, evolve packings of the
whole table; their best ones migrate to the next island between epochs. The rows are then
numbered within their length and look up their place in the best packing.
"""

from __future__ import annotations

import pickle
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.llm.text import few_rows, text_slices
from shoplake.operators.ordered import with_row_number

# A Python worker keeps the token ids of strings it has seen, up to about so many strings and ids.
CACHED_STRINGS, CACHED_IDS = 1 << 19, 1 << 22
LOOKUP_BYTES = 2 << 20  # of text whose strings are looked up at once

Pattern = tuple[tuple[int, int], ...]  # ((length, rows of it), ...), longest first
Packing = dict[Pattern, int]  # how many sequences are filled that way


# ---- documents to pieces -------------------------------------------------------------------

class _Known:
    """Token ids of strings seen before, one after the other in one array."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.forget()

    def forget(self) -> None:
        self.strings = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def places(self, strings: pa.Array) -> np.ndarray:
        """Positions of the distinct strings' entries; string i has ids[ends[i]:ends[i + 1]]."""
        if len(self.strings) > CACHED_STRINGS or len(self.ids) > CACHED_IDS:
            self.forget()
        places = pc.fill_null(pc.index_in(strings, value_set=self.strings), -1).to_numpy().copy()
        unseen = places < 0
        new = strings.filter(pa.array(unseen))
        places[unseen] = np.arange(len(self.strings), len(self.strings) + len(new))
        # One by one: a batch would run on threads of its own, each with memory that it keeps.
        ids, sizes = array("I"), array("q")
        for string in new.to_pylist():
            codes = self.tokenizer.encode(string, add_special_tokens=False).ids
            ids.extend(codes)
            sizes.append(len(codes))
        self.strings = pa.concat_arrays([self.strings, new])
        self.ids = np.concatenate([self.ids, np.array(ids, "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.array(sizes, np.int64))])
        return places


_known = lru_cache(maxsize=2)(_Known)


def _strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be parted without changing their tokens.

    Byte-level vocabularies keep a blank with the word or mark after it, so no token reaches
    over the start of a blank that a visible ASCII character follows. Words end where a letter
    is followed by another ASCII character.
    """
    visible = (data > 0x20) & (data < 0x7F)
    letter = ((data | 0x20) > 0x60) & ((data | 0x20) < 0x7B)
    parts = np.zeros(len(data) + 1, bool)
    parts[:-2] = (data[:-1] == 0x20) & visible[1:]
    parts[1:-1] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    ends = offsets[1:-1]
    last = ends[ends > 1] - 1  # followed by another document's character, so judged by the one before
    parts[last] = letter[last - 1] & ~letter[last] & (data[last] < 0x80)
    parts[offsets] = True
    return np.flatnonzero(parts)


def token_ids(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all documents one after the other, where each document's begin and end).

    Each string between two blanks is tokenized once and then looked up.
    """
    known = _known(path)
    cuts = _strings(data, offsets) if len(data) else np.zeros(1, np.int64)
    strings = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
    which = known.places(strings.dictionary)[strings.indices.to_numpy()]
    sizes = np.diff(known.ends)[which]
    after = np.concatenate([[0], np.cumsum(sizes)])
    ids = known.ids[np.repeat(known.ends[which] - after[:-1], sizes) + np.arange(after[-1])]
    return ids, after[np.searchsorted(cuts, offsets)]


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end: int = 0) -> DataFrame:
    """Token ids of every document, in pieces of at most ``size``.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a byte-level vocabulary
    file, the same on all executors. A document is the ids of its text and then ``end``. The
    first piece may be shorter than ``size``, the others aren't. Returns doc_id, piece (from 0),
    start (the document's ids before the piece), length, and ids as unsigned 32-bit numbers,
    little-endian. A NULL or empty text gives one piece that only holds ``end``; rows with a
    NULL or repeated doc_id are cut like any other. Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 4000):
            for rows, data, offsets in text_slices(batch.column(1), LOOKUP_BYTES):
                ids, bounds = token_ids(data, offsets, tokenizer)
                ids = np.insert(ids, bounds[1:], end)
                bounds = bounds + np.arange(len(bounds))
                lengths = np.diff(bounds)
                pieces = -(-lengths // size)
                doc = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = lengths - (pieces - 1) * size
                start = np.where(piece > 0, first[doc] + (piece - 1) * size, 0)
                edges = np.append(bounds[doc] + start, bounds[-1])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(rows.start, rows.stop - rows.start).take(pa.array(doc)),
                    pa.array(piece, pa.int32()), pa.array(start), pa.array(np.diff(edges)),
                    pa.Array.from_buffers(pa.large_binary(), len(doc), [
                        None, pa.py_buffer(edges * 4), pa.py_buffer(ids.astype("<u4"))]
                        ).cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


# ---- packings ------------------------------------------------------------------------------

def _fill(pattern: Pattern) -> int:
    return sum(length * n for length, n in pattern)


def _better(packing: Packing) -> tuple[int, int]:
    """Sorts packings: fewer sequences first, then fuller ones beside emptier ones."""
    return (sum(packing.values()), -sum(_fill(p) ** 2 * n for p, n in packing.items()))


def best_fit(rows: Counter, opened: Packing, size: int) -> Packing:
    """Put rows, longest first, into the fullest sequence with room; open new ones at need.

    Sequences filled alike are handled together, so the work depends on the number of lengths.
    """
    by_room: dict[int, Packing] = {}
    for pattern, n in sorted(opened.items()):
        by_room.setdefault(size - _fill(pattern), {})[pattern] = n
    rooms = sorted(by_room)

    def put(room: int, pattern: Pattern, n: int) -> None:
        if room not in by_room:
            by_room[room] = {}
            insort(rooms, room)
        by_room[room][pattern] = by_room[room].get(pattern, 0) + n

    for length in sorted(rows, reverse=True):
        left = rows[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, pattern, n = size, (), -(-left // (size // length))
            else:
                room = rooms[at]
                pattern, n = by_room[room].popitem()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            each = min(room // length, left)
            full = min(n, left // each)
            grown = Counter(dict(pattern))
            grown[length] += each
            put(room - each * length, tuple(sorted(grown.items(), reverse=True)), full)
            left -= full * each
            if n > full and pattern:
                put(room, pattern, n - full)
    return {p: n for same in by_room.values() for p, n in same.items()}


def swap(rows: Counter, opened: Packing, size: int) -> tuple[Counter, Packing]:
    """Exchange rows in sequences with room for longer displaced ones that fill it better."""
    rows, out = Counter(rows), Counter()
    waiting = sorted(rows)
    for pattern, n in opened.items():
        room = size - _fill(pattern)
        while room and waiting:
            fits = [(waiting[at - 1] - length, length) for length, _ in pattern
                    if (at := bisect_right(waiting, length + room))]
            gain, length = max(fits, default=(0, 0))
            if gain <= 0:
                break
            longer = length + gain
            moved = min(n, rows[longer])
            if moved < n:
                out[pattern] += n - moved
            n = moved
            changed = Counter(dict(pattern))
            changed.subtract([length])
            changed[longer] += 1
            pattern = tuple(sorted((+changed).items(), reverse=True))
            rows[longer] -= moved
            if not rows[longer]:
                waiting.remove(longer)
            if not rows[length]:
                insort(waiting, length)
            rows[length] += moved
            room -= gain
        out[pattern] += n
    return +rows, out


def cross(mother: Packing, father: Packing, rows: Counter, size: int,
          rng: np.random.Generator) -> Packing:
    """A packing that inherits well-filled sequences of ``father`` whole.

    Sequences of ``mother`` stay as long as their rows aren't taken already. The rows of those
    that go are placed by best fit.
    """
    left = Counter(rows)
    child: Counter = Counter()

    def take(packing: Packing, shares: np.ndarray) -> None:
        for pattern, share in zip(sorted(packing, key=lambda p: (-_fill(p), p)), shares):
            n = min([round(packing[pattern] * share), *[left[s] // c for s, c in pattern]])
            if n > 0:
                child[pattern] += n
                for length, c in pattern:
                    left[length] -= n * c

    well = np.median([_fill(p) for p in father])
    full = {p: n for p, n in father.items() if _fill(p) >= well}
    take(full, rng.random(len(full)) < rng.random())
    stays = rng.random(len(mother)) > 0.05
    stays[-max(1, len(mother) // 20):] = False  # the emptiest are always placed anew
    take(mother, stays)
    return best_fit(*swap(+left, child, size), size)


def evolve(packings: list[Packing], rows: Counter, size: int, children: int, keep: int,
           seed: int) -> list[Packing]:
    """The best packings after ``children`` crossings, each replacing the worst one."""
    rng = np.random.default_rng(seed)
    bound = fewest(rows, size)
    pool = sorted(packings, key=_better)
    for _ in range(children):
        if sum(pool[0].values()) <= bound:
            break
        one, two = sorted(rng.integers(len(pool), size=2))
        pool = sorted([*pool, cross(pool[one], pool[two], rows, size, rng)], key=_better)[:2 * keep]
    return pool[:keep]


def fewest(rows: Counter, size: int) -> int:
    """No packing has fewer sequences than this."""
    total = sum(length * n for length, n in rows.items())
    return max(-(-total // size), sum(n for length, n in rows.items() if 2 * length > size))


def best_packing(spark: SparkSession, rows: Counter, size: int, islands: int = 8, epochs: int = 3,
                 children: int = 20, keep: int = 3, seed: int = 7) -> Packing:
    """The packing that the islands find for the given number of rows of each length."""
    bound = fewest(rows, size)
    pools = {i: [best_fit(rows, {}, size)] for i in range(islands)}
    for epoch in range(epochs):
        best = min((p for pool in pools.values() for p in pool), key=_better)
        if sum(best.values()) <= bound:
            return best
        # The best packing of an island migrates to the next one.
        entering = {i: [*pools[i], pools[(i - 1) % islands][0]] for i in range(islands)}

        def run(batches: Iterator[pa.RecordBatch], entering=entering, epoch=epoch
                ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for island in batch.column(0).to_pylist():
                    pool = evolve(entering[island], rows, size, children, keep,
                                  seed + epoch * islands + island)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([island]), pa.array([pickle.dumps(pool)])], ["island", "pool"])
        found = spark.range(0, islands, 1, islands).mapInArrow(run, "island long, pool binary")
        pools = {r.island: pickle.loads(r.pool) for r in found.collect()}
    return min((p for pool in pools.values() for p in pool), key=_better)


def _places(packing: Packing) -> dict[str, np.ndarray]:
    """Which rows go where: of each length, the rows numbered from ``first`` on fill the
    sequences from ``sequence`` on, ``each`` of them in every one, beginning at ``offset``."""
    out, sequence, used = [], 0, Counter()
    for pattern in sorted(packing, reverse=True):
        n, offset = packing[pattern], 0
        for length, each in pattern:
            out.append((length, used[length], each, sequence, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    columns = np.array(sorted(out), np.int64).reshape(-1, 5).T
    return dict(zip(["length", "first", "each", "sequence", "offset"], columns))


def pack(rows: DataFrame, size: int, length: str = "length", **evolution: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: a place for every row in a sequence of ``size``.

    Every row has a whole number from 1 to ``size`` as its length; NULL or another number is an
    error. Sequences are filled from 0 on without gaps. Repeated rows each get their own place,
    and columns named like the new ones are replaced. ``evolution`` goes to ``best_packing``.
    """
    kept = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    rows = rows.select(F.struct(*kept).alias("row"), F.col(length).cast("long").alias("length"))
    # One number for each length, however many rows there are.
    counts = Counter(dict(map(tuple, rows.groupBy("length").count().collect())))
    wrong = [n for n in counts if n is None or not 0 < n <= size]
    if wrong:
        raise ValueError(f"lengths must be from 1 to {size}, found {wrong[:5]}")
    places = _places(best_packing(rows.sparkSession, counts, size, **evolution))
    starts = places["length"] << 48 | places["first"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            at = np.searchsorted(starts, lengths << 48 | (nth - 1), side="right") - 1
            order = nth - 1 - places["first"][at]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(places["sequence"][at] + order // places["each"][at]),
                pa.array(places["offset"][at] + order % places["each"][at] * lengths)],
                ["row", "sequence_id", "offset"])
    # Rows of one length, copies of a document for instance, are numbered by several tasks.
    numbered = with_row_number(rows.withColumn("mixed", F.xxhash64("row")), ["mixed"],
                               groups=["length"], name="nth")
    schema = StructType([rows.schema["row"], StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return numbered.mapInArrow(run, schema).select("row.*", "sequence_id", "offset")
