"""Find every byte of a corpus that lies in a long string which occurs more than once.

Each start of a ``length``-byte string is filed under an anchor: the position with the smallest
hash in the string's first part. Equal strings have their anchors at the same distance, so they
meet under the anchor's following bytes. A run of starts with one anchor, and the bytes that
their strings cover, is a context. Contexts that are equal are folded into one with a count, and
those whose anchor bytes occur only once are done with.

The contexts left are dealt into shards by the first document that has their anchor, so those that
overlap in a text mostly stay together and their bytes are sent once. For a shard, a Burrows-Wheeler transform is
built, and intervals of suffixes with a common prefix are extended backwards, breadth first: this
yields the lengths of common prefixes between neighbouring suffixes in increasing order. It stops
at ``length``. Neighbours without a value by then share a string that is long enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.fm_index import suffix_order
from shoplake.llm.text import (WHITESPACE, Roller, byte_codes, cut, few_rows, list_array, mix,
                               saved, span_arrays, text_slices, words_of)

SHARD_BYTES = 1 << 20
FULL_ANCHOR = 2000  # different contexts of one anchor, beyond which its strings are compared singly
SPANS = "array<struct<start:long,end:long>>"
SYMBOL_BITS, KNOWN = 9, 7  # seven symbols of nine bits make one sort key


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes from each position on."""
    words = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))
    return mix(words * np.uint64(0x9E3779B97F4A7C15))


def least_ahead(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, the first one with the least hash among it and the next width - 1."""
    n = len(hashes)
    bits = np.uint64(int(n).bit_length())
    marked = np.full(-(-n // width) * width, ~np.uint64(0))
    marked[:n] = hashes >> bits << bits | np.arange(n, dtype=np.uint64)
    blocks = marked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1:]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:len(ahead)]
    return (np.minimum(ahead, behind) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _contexts(length: int, width: int):
    """(core, whole, doc, at, last, times): starts at..at + last have one anchor; ``core`` is the
    hash of the bytes after it and ``whole`` that of all bytes of their strings. A phrase said over
    and over gives equal contexts that follow each other: ``times`` of these count as one row."""
    names = ["core", "whole", "doc", "at", "last", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_slices(batch.column(1), 1 << 18):
                sizes = np.diff(offsets)
                doc = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
                if not len(doc):
                    continue
                begins = np.cumsum(np.maximum(sizes - length + 1, 0))
                start = np.arange(len(doc)) + (offsets[1:] - length + 1 - begins)[doc]
                anchor = least_ahead(_word_hashes(data), width)[start]
                first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1])
                                                       | (doc[1:] != doc[:-1])]))
                final = np.concatenate([first[1:], [len(doc)]]) - 1
                hashes = Roller(data, byte_codes(False))
                core = anchor[first]
                core = hashes(core, core + length - width + 1)
                whole = hashes(start[first], start[final] + length)
                own, at, last = doc[first], start[first], final - first
                new = np.ones(len(first), bool)
                new[1:] = ((whole[1:] != whole[:-1]) | (own[1:] != own[:-1])
                           | (last[1:] != last[:-1]))
                keep = np.flatnonzero(new)
                times = np.diff(np.concatenate([keep, [len(first)]]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                    core[keep].view(np.int64), whole[keep].view(np.int64),
                    doc_ids[rows][own[keep]], at[keep] - offsets[own[keep]], last[keep], times)],
                    names)
    return run


def common_prefix_groups(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, group of each): neighbours that share ``length`` symbols or more have
    one group. Symbols are below 511."""
    n = len(symbols) + 1  # with an end mark, smaller than any symbol
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(KNOWN + 1, np.int64)])
    keys = np.zeros(n, np.int64)
    for i in range(KNOWN):
        keys = keys << SYMBOL_BITS | padded[i:i + n]
    place = suffix_order(keys, KNOWN)
    suffixes = np.empty(n, np.int64)
    suffixes[place] = np.arange(n)
    before = place[suffixes - 1]  # the row of the suffix that is one symbol longer
    keys = keys[suffixes]
    # common[i]: symbols shared by rows i - 1 and i; the first few are read off the keys.
    common = np.full(n + 1, -1, np.int16)
    common[0] = common[n] = 0
    change = keys[1:] ^ keys[:-1]
    for i in range(KNOWN):
        top = (change >> SYMBOL_BITS * (KNOWN - 1 - i)) != 0
        common[1:n][top & (common[1:n] < 0)] = i
    edges = np.flatnonzero(common >= 0)
    low, high = edges[:-1], edges[1:]
    fresh = (common[high] == KNOWN - 1) | (high == n)
    low, high = low[fresh], high[fresh]
    for size in range(KNOWN, length):
        if not len(low):
            break
        # Extend each interval to the left by every symbol that comes before its suffixes.
        counts = high - low
        interval = np.repeat(np.arange(len(low)), counts)
        rows = before[np.arange(len(interval)) + np.repeat(low - np.cumsum(counts) + counts, counts)]
        order = np.argsort(rows)
        rows, interval = rows[order], interval[order]
        starts = np.concatenate([[True], (rows[1:] != rows[:-1] + 1)
                                 | (interval[1:] != interval[:-1])
                                 | (keys[rows[1:]] >> SYMBOL_BITS * (KNOWN - 1)
                                    != keys[rows[:-1]] >> SYMBOL_BITS * (KNOWN - 1))])
        first = np.flatnonzero(starts)
        low = rows[first]
        high = rows[np.concatenate([first[1:], [len(rows)]]) - 1] + 1
        fresh = common[high] < 0
        low, high = low[fresh], high[fresh]
        common[high] = size
    return suffixes[1:], np.cumsum(common[1:n] >= 0) - 1


def repeated_starts(texts: pa.Array, counts: list[np.ndarray], length: int
                    ) -> tuple[np.ndarray, np.ndarray]:
    """(text, start) of each ``length``-byte string that occurs twice or more.

    ``counts`` has an array for each text: how many equal strings the one from each start on stands
    for; 0 where it isn't asked for.
    """
    sizes = np.array([len(t.as_buffer()) for t in texts]) + 1
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\0".join(t.as_buffer() for t in texts), np.uint8)
    symbols = np.zeros(sizes.sum(), np.int16)
    symbols[:len(data)] = data
    symbols += 1
    symbols[begins + sizes - 1] = 0
    weight = np.zeros(len(symbols), np.int64)
    for begin, own in zip(begins.tolist(), counts):
        weight[begin:begin + len(own)] = own
    suffixes, group = common_prefix_groups(symbols, length)
    weight = weight[suffixes]
    found = np.sort(suffixes[(weight > 0) & (np.bincount(group, weight)[group] > 1)])
    text = np.searchsorted(begins, found, side="right") - 1
    return text, found - begins[text]


def _search(length: int):
    """One shard (partition) of stretches: the runs of starts whose strings are repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        parts = table["parts"].combine_chunks()
        flat = parts.flatten()
        core, whole, last, n = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
        of_text = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
        edges = np.searchsorted(of_text, np.arange(len(parts) + 1))
        counts = [np.repeat(n[a:b], last[a:b] + 1) for a, b in zip(edges, edges[1:])]
        text, start = repeated_starts(table["bytes"].combine_chunks(), counts, length)
        # From starts in a stretch to starts in its parts.
        begins = np.cumsum(last + 1) - last - 1
        begin = begins[edges[:-1]]
        place = begin[text] + start
        part = np.searchsorted(begins, place, side="right") - 1
        new = np.ones(len(place), bool)
        new[1:] = (part[1:] != part[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(new)
        final = np.append(first[1:], len(place))[:len(first)] - 1
        own = part[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (core[own], whole[own], place[first] - begins[own],
                                   place[final] - begins[own])], ["core", "whole", "low", "high"])
    return run


def _fetch(length: int):
    """The bytes of the contexts that a document was chosen to give; those of one shard that
    follow each other make one stretch."""
    names = ["core", "whole", "last", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            lists = batch.column(1)
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            flat = lists.flatten()
            column = {f.name: flat.field(i).to_numpy(zero_copy_only=False)
                      for i, f in enumerate(flat.type)}
            order = np.lexsort((column["at"], column["home"], column["many"], row))
            row, column = row[order], {k: v[order] for k, v in column.items()}
            after = column["at"] + column["last"] + 1
            new = np.ones(len(row), bool)
            new[1:] = ((row[1:] != row[:-1]) | (column["home"][1:] != column["home"][:-1])
                       | column["many"][1:] | column["many"][:-1] | (column["at"][1:] != after[:-1]))
            first = np.flatnonzero(new)
            ends = np.append(first[1:], len(row))[:len(first)]
            texts = [memoryview(t.as_buffer()) for t in batch.column(0).cast(pa.large_binary())]
            pieces = [bytes(texts[r][a:b]) for r, a, b in zip(
                row[first], column["at"][first], after[ends - 1] - 1 + length)]
            parts = pa.StructArray.from_arrays([pa.array(column[c]) for c in names], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column["home"][first]), pa.array(column["many"][first]),
                 pa.array(pieces, pa.binary()), list_array(ends - first, parts)],
                ["home", "many", "bytes", "parts"])
    return run


def _single(length: int):
    """Every string of a context by its own hash, for anchors with too many contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.column(2).to_numpy()
            for rows, data, offsets in text_slices(batch.column(4)):
                counts = last[rows] + 1
                row = np.repeat(np.arange(len(counts)), counts)
                low = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = offsets[row] + low
                string = Roller(data, byte_codes(False))(start, start + length).view(np.int64)
                core, whole, n = (batch.column(i).to_numpy()[rows][row] for i in (0, 1, 3))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (string, core, whole, n, low)],
                    ["string", "core", "whole", "n", "low"])
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping and adjoining spans of each document."""
    for batch in batches:
        row, start, end = span_arrays(batch.column(1))
        order = np.lexsort((start, row))
        row, start, end = row[order], start[order], end[order]
        reach = np.maximum.accumulate((row << 40) + end) - (row << 40) if len(row) else end
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > reach[:-1])]) \
            if len(row) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        final = np.concatenate([first[1:], [len(row)]]).astype(np.int64)[:len(first)] - 1
        spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(reach[final])],
                                           ["start", "end"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), list_array(np.bincount(row[first], minlength=batch.num_rows), spans)],
            ["doc", "spans"])


def with_repeats(docs: DataFrame, length: int = 400, width: int | None = None) -> DataFrame:
    """The documents with a column ``repeats``: spans (UTF-8 byte offsets) of what is repeated.

    A byte belongs to it if it lies in a string of ``length`` bytes that also starts anywhere
    else, in the same document or another. Shorter texts, empty ones and NULL have none. A
    repeated row counts as another document. ``docs`` has doc_id and text; a column named
    ``repeats`` is replaced. ``width`` is the number of starts that share an anchor at most.
    """
    width = width or length * 3 // 4
    if not 8 <= length - width + 1 <= length:
        raise ValueError("a string needs room for its anchor's eight bytes")
    key = F.xxhash64("doc_id", "text")
    rows = saved(docs.where(F.octet_length("text") >= length).select(key.alias("doc"), "text")
                 .mapInArrow(_contexts(length, width), "core long, whole long, doc long, at long, "
                             "last long, times long"), "contexts")
    shared = rows.groupBy("core").agg(F.sum("times").alias("all")).where("all > 1").drop("all")
    rows = saved(rows.join(shared, "core"), "shared-contexts")

    folded = rows.groupBy("core", "whole", "last").agg(
        F.sum("times").alias("n"), F.min(F.struct("doc", "at")).alias("from"))
    homes = folded.groupBy("core").agg((F.count("*") > FULL_ANCHOR).alias("many"),
                                       F.min("from.doc").alias("home"))
    wanted = folded.join(homes, "core").groupBy(F.col("from.doc").alias("doc")).agg(
        F.collect_list(F.struct("core", "whole", "last", "n", "many", "home",
                                F.col("from.at").alias("at"))).alias("wanted"))
    texts = docs.where(F.octet_length("text") >= length).select(key.alias("doc"), "text")
    fetched = saved(texts.join(wanted, "doc").select("text", "wanted").mapInArrow(
        _fetch(length), "home long, many boolean, bytes binary, "
        "parts array<struct<core:long,whole:long,last:long,n:long>>"), "stretches")
    size = fetched.where("not many").agg(F.sum(F.octet_length("bytes") + 1)).first()[0] or 0
    found = (fetched.where("not many").select("home", "bytes", "parts")
             .repartition(1 + size // SHARD_BYTES, "home")
             .mapInArrow(_search(length), "core long, whole long, low long, high long"))
    single = (fetched.where("many").select(F.explode("parts").alias("part"), "bytes")
              .select("part.*", "bytes").repartition("whole").mapInArrow(
                  _single(length), "string long, core long, whole long, n long, low long"))
    twice = single.groupBy("string").agg(F.sum("n").alias("all")).where("all > 1")
    in_context = Window.partitionBy("core", "whole").orderBy("low")  # at most ``width`` starts
    found = found.union(
        single.join(twice, "string")
        .select("core", "whole", "low", (F.col("low") - F.row_number().over(in_context)).alias("run"))
        .groupBy("core", "whole", "run").agg(F.min("low").alias("low"), F.max("low").alias("high"))
        .drop("run"))
    # All starts of a context that counts several times are repeated, up to those of the last one.
    more = (F.col("times") - 1) * (F.col("last") + 1)
    spans = rows.join(found, ["core", "whole"]).groupBy("doc").agg(F.collect_list(F.struct(
        (F.col("at") + F.col("low")).alias("start"),
        (F.col("at") + more + F.col("high") + length).alias("end"))).alias("spans"))
    spans = spans.mapInArrow(_merge, f"doc long, spans {SPANS}").select(
        F.col("doc").alias("_doc"), F.col("spans").alias("_spans"))
    kept = [F.col(c) for c in docs.columns if c != "repeats"]
    return docs.join(spans, key == F.col("_doc"), "left").select(
        *kept, F.coalesce("_spans", F.array().cast(SPANS)).alias("repeats"))


def _as_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with a column of their words, the last column's, as codes of four bytes."""
    for batch in batches:
        codes = []
        for _, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
            starts, ends, first = words_of(data, offsets, ~WHITESPACE)
            words = Roller(data, byte_codes(False))(starts, ends).astype(np.uint32)
            codes += [words[a:b].tobytes() for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())],
                                         [*batch.schema.names[:-1], "_text", "text"])


def _to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's spans of codes as spans of the text before it."""
    for batch in few_rows(batches):
        row, low, high = span_arrays(batch.column(batch.num_columns - 1))
        low, high = -(-low // 4), high // 4
        places = np.zeros((2, len(row)), np.int64)
        for rows, data, offsets in text_slices(batch.column(batch.num_columns - 2)):
            starts, ends, first = words_of(data, offsets, ~WHITESPACE)
            own = slice(*np.searchsorted(row, [rows.start, rows.stop]))
            text = row[own] - rows.start
            places[0, own] = starts[first[text] + low[own]] - offsets[text]
            places[1, own] = ends[first[text] + high[own] - 1] - offsets[text]
        spans = pa.StructArray.from_arrays(list(map(pa.array, places)), ["start", "end"])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], list_array(np.bincount(row, minlength=batch.num_rows), spans)],
            [*batch.schema.names[:-2], "text", "repeats"])


def with_repeated_words(docs: DataFrame, words: int = 50) -> DataFrame:
    """Like ``with_repeats``, for strings of that many words, however long these are.

    Words are parted by blanks, and it doesn't matter by which. Each word becomes a code of four
    bytes, so equal strings of words are equal strings of bytes.
    """
    others = [c for c in docs.columns if c not in ("text", "repeats")]
    rows = docs.select(*others, "text")
    kinds = list(rows.schema)
    plain = type(rows.schema)
    coded = rows.mapInArrow(_as_codes, plain(kinds[:-1]).add("_text", "string").add("text", "binary"))
    found = with_repeats(coded, 4 * words).select(*others, "_text", "repeats")
    return found.mapInArrow(_to_bytes, plain([*kinds, found.schema["repeats"]])).select(
        *[c for c in docs.columns if c != "repeats"], "repeats")


def digests(rows: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of documents with their repeats cut."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sizes = [len(x.as_buffer()) if x.is_valid else 0
                     for x in batch.column(1).cast(pa.large_binary())]
            kept = [x.as_buffer() for x in cut(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()),
                pa.array(np.diff(batch.column(2).offsets.to_numpy()).astype(np.int64)),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())], names)
    return rows.select("doc_id", "text", "repeats").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
