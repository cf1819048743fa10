"""Shared tools: byte-level text work on Arrow batches, and tables written between steps.

Texts reach Python as Arrow batches. ``text_slices`` hands them out as one byte array with
document offsets, so that NumPy handles many documents in one call. ``Roller`` hashes any
stretch of such an array in constant time from running sums.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shoplake.session import new_run_dir

SLICE_BYTES = 1 << 20
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32,
                 np.arange(256)).astype(np.uint8)
LETTERS = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B),
                                   *range(0x80, 0x100)])
MARKS = ~LETTERS & ~WHITESPACE
_BASE = 0x9E3779B97F4A7C15 | 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to the shared folder and go on from the written table.

    Later steps then survive lost executors without computing the earlier ones again.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_alone(df: DataFrame, label: str) -> DataFrame:
    """``saved``, for large shuffles: Spark removes their files once the table is written.

    They would otherwise stay until the driver collects its garbage. Nothing else may use ``df``.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return saved(df, label)
    finally:
        conf.set(name, before)


def give_back() -> None:
    """Return freed memory to the system. Python workers live on after their tasks, and an
    executor would otherwise keep the most that each of them ever used."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of whole documents of about ``max_bytes`` each.

    Document i of a slice is ``bytes[offsets[i]:offsets[i + 1]]``; NULL counts as empty. A
    document longer than ``max_bytes`` is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string()
    texts = texts.cast(kind)
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if kind == pa.large_binary() else "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), n)
        low, high = offsets[start], offsets[end]
        yield slice(start, end), data[low:high], offsets[start:end + 1] - low
        start = end
    give_back()


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller pieces, for work that makes copies of the texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


class Roller:
    """64-bit hashes of any stretches of a byte (or code) array.

    ``codes`` gives each value the number it counts as, so letter case can be ignored.
    """

    def __init__(self, values: np.ndarray, codes: np.ndarray):
        size = 1 << max(16, int(len(values) + 1).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(codes[values] * self.up[:len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts]
                   + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=2)
def byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit number for each byte value; with ``lower``, A-Z count as a-z."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
    return codes[LOWER] if lower else codes


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes, and the first word of each
    document (one more entry than documents). Runs never cross documents."""
    flags = np.zeros(len(data) + 1, bool)
    flags[:-1] = inside[data]
    begins = flags.copy()
    begins[1:] &= ~flags[:-1]
    stops = ~flags
    stops[1:] &= flags[:-1]
    stops[0] = False
    inner = offsets[1:-1]
    joined = inner[(inner > 0) & (inner < len(data))]
    joined = np.unique(joined[flags[joined] & flags[joined - 1]])
    begins[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    if len(joined):
        ends = np.sort(np.concatenate([ends, joined]))
    return starts, ends, np.searchsorted(starts, offsets)


def list_array(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """Lists of ``counts[i]`` consecutive values each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def span_arrays(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of an array of lists of (start, end)."""
    if isinstance(spans, pa.ChunkedArray):
        spans = spans.combine_chunks()
    flat = spans.flatten()
    rows = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0))
    return (rows, *[flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)])


def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text that lie outside its spans (byte offsets), as binary."""
    row, start, end = span_arrays(spans)
    out = []
    for rows, data, offsets in text_slices(texts):
        own = slice(*np.searchsorted(row, [rows.start, rows.stop]))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, offsets[row[own] - rows.start] + start[own], 1)
        np.subtract.at(change, offsets[row[own] - rows.start] + end[own], 1)
        stays = np.cumsum(change)[:-1] == 0
        ends = np.concatenate([[0], np.cumsum(stays)])[offsets]
        out.append(pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[stays].tobytes())]))
    return pa.concat_arrays(out) if out else pa.array([], pa.large_binary())


def without_spans(rows: DataFrame, columns: list[str], text: str = "text",
                  spans: str = "spans") -> DataFrame:
    """``columns`` of the rows, with the spans cut out of their texts.

    Half a character left at a cut's edge goes too. A NULL text stays NULL.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            old = batch.column(text)
            left = [x.decode("utf-8", "ignore") for x in cut(old, batch.column(spans)).to_pylist()]
            new = pc.if_else(pc.is_valid(old), pa.array(left, old.type), pa.scalar(None, old.type))
            yield pa.RecordBatch.from_arrays(
                [new if c == text else batch.column(c) for c in columns], columns)
    kinds = {f.name: f for f in rows.schema}
    return rows.mapInArrow(run, type(rows.schema)([kinds[c] for c in columns]))


def tokens_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Roller]]:
    """(starts, ends, first token of each document, hasher) for slices of the texts.

    A token is a run of letters and digits, or a run of other marks; blanks part them.
    """
    for _, data, offsets in text_slices(texts):
        words, marks = (words_of(data, offsets, kind)[:2] for kind in (LETTERS, MARKS))
        starts = np.concatenate([words[0], marks[0]])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.concatenate([words[1], marks[1]])[order]
        yield starts, ends, np.searchsorted(starts, offsets), Roller(data, byte_codes(True))


def summed(rows: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], size: int,
           parts: int = 64) -> np.ndarray:
    """The sum over all batches of what ``add`` puts into an array of ``size`` numbers.

    Each task sums its own batches; the tasks' arrays are cut into parts and summed part by part
    on the executors. The driver gets one array, whose size doesn't depend on the rows.
    """
    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            add(batch, total)
        pieces = [p.astype(np.float32).tobytes() for p in np.array_split(total, parts)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(pieces)],
                                         ["part", "numbers"])

    def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers = np.frombuffer(piece.as_buffer(), np.float32).astype(np.float64)
                totals[part] = totals[part] + numbers if part in totals else numbers
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()],
                                                          pa.binary())], ["part", "numbers"])
    schema = "part int, numbers binary"
    found = rows.mapInArrow(by_task, schema).repartition("part").mapInArrow(by_part, schema)
    pieces = dict(map(tuple, found.collect()))
    return (np.concatenate([np.frombuffer(pieces[i]) for i in range(parts)]) if pieces
            else np.zeros(size))
