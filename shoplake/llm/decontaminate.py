"""Find benchmark phrases in a corpus and cut them out.

Each Arrow batch of documents is a shard with an FM-index over its words. The phrases (windows of
consecutive benchmark words) are searched backwards in it, all at once; their occurrences are
located through sampled suffix positions and merged into spans. A word that no phrase holds can't
be part of a match, so the index keeps only runs of known words that are as long as the shortest
phrase. Documents aren't shuffled. The phrases are sent to the tasks in blocks of bounded size,
with one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.fm_index import FMIndex
from shoplake.llm.text import (Roller, byte_codes, list_array, saved, span_arrays, text_slices,
                               without_spans, words_of)

# ASCII letters and digits, and every byte of a character outside ASCII.
WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B),
                                *range(0x80, 0x100)])
BLOCK_BYTES = 16 << 20
SPANS = "array<struct<start:long,end:long>>"


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers (right-aligned), and the items they are from."""

    words: np.ndarray  # sorted hashes; a word's number is its place here plus 1
    patterns: np.ndarray
    lengths: np.ndarray
    item_ends: np.ndarray  # items[item_ends[i - 1]:item_ends[i]] hold phrase i
    items: np.ndarray
    names: list[str]  # sorted


def _hashed_words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, first = words_of(data, offsets, WORD)
    return starts, ends, first, Roller(data, byte_codes(lower=True))(starts, ends)


def phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    """Windows of ``window`` words of (item_id, text) rows; a shorter text is one phrase."""
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    rows, owners = [], []
    at = 0
    for _, data, offsets in text_slices(pa.array([t for _, t in items], pa.large_string())):
        _, _, first, hashes = _hashed_words(data, offsets)
        for low, high in zip(first[:-1], first[1:]):
            n = min(high - low, window)
            for i in range(low, high - n + 1 if n else low):
                rows.append((n, *[0] * (window - n), *hashes[i:i + n].tolist()))
                owners.append(number[items[at][0]])
            at += 1
    table = np.array(rows, np.uint64).reshape(-1, window + 1)
    table, which = np.unique(table, axis=0, return_inverse=True)
    lengths, hashes = table[:, 0].astype(np.int64), table[:, 1:]
    real = np.arange(window) >= window - lengths[:, None]
    words = np.unique(hashes[real])
    patterns = np.where(real, np.searchsorted(words, hashes) + 1, 0)
    pairs = np.unique(np.stack([which.ravel(), np.array(owners, np.int64)], axis=1), axis=0)
    item_ends = np.cumsum(np.bincount(pairs[:, 0], minlength=len(table)))
    return Phrases(words, patterns, lengths, item_ends, pairs[:, 1], names)


def _word_numbers(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """1 + the place of each hash in ``known``; 0 where it isn't there."""
    maybe = np.zeros(1 << 20, bool)
    maybe[known >> np.uint64(44)] = True
    at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
    place = np.searchsorted(known, hashes[at])
    right = place < len(known)
    right[right] = known[place[right]] == hashes[at[right]]
    numbers = np.zeros(len(hashes), np.int64)
    numbers[at[right]] = place[right] + 1
    return numbers


def _matches(numbers: np.ndarray, first: np.ndarray, wanted: Phrases
             ) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every occurrence in a shard. ``first``: documents' first words."""
    least = wanted.lengths.min() if len(wanted.lengths) else 1
    known = np.concatenate([numbers > 0, [False]])
    starts = known.copy()
    starts[1:] &= ~known[:-1]
    inner = first[:-1][first[:-1] < len(numbers)]
    starts[inner] = known[inner]
    run = np.cumsum(starts)
    long_ = (np.bincount(run[known]) >= least) if known.any() else np.zeros(1, bool)
    kept = np.flatnonzero(known)
    kept = kept[long_[run[kept]]]
    if not len(kept):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.cumsum(np.concatenate([[0], run[kept][1:] != run[kept][:-1]]))
    codes, origin = (np.zeros(len(kept) + breaks[-1] + 1, np.int64) for _ in range(2))
    codes[np.arange(len(kept)) + breaks] = numbers[kept]
    origin[np.arange(len(kept)) + breaks] = kept
    phrase, at = FMIndex(codes, len(wanted.words)).search(wanted.patterns, wanted.lengths)
    return phrase, origin[at]


def _search(sent, keep: list[str]):
    """Adds what one block of phrases finds to the spans and items found before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _search_shard(batch, sent.value, keep)
    return run


def _search_shard(batch: pa.RecordBatch, wanted: Phrases, keep: list[str]) -> pa.RecordBatch:
    begin, end, numbers, counts = [], [], [], []
    for _, data, offsets in text_slices(batch.column("d_text")):
        starts, ends, first, hashes = _hashed_words(data, offsets)
        numbers.append(_word_numbers(hashes, wanted.words))
        counts.append(np.diff(first))
        base = np.repeat(offsets[:-1], counts[-1])
        begin.append(starts - base)
        end.append(ends - base)
    begin, end, numbers, counts = map(np.concatenate, (begin, end, numbers, counts))
    first, total, n = np.concatenate([[0], np.cumsum(counts)]), len(begin), batch.num_rows
    phrase, word = _matches(numbers, first, wanted)

    # Words hit now, and in earlier blocks (their spans begin and end with a word).
    doc_at = np.repeat(np.arange(n), counts) << 40
    row, start, stop = span_arrays(batch.column("spans"))
    cover = np.zeros(total + 1, np.int64)
    np.add.at(cover, np.concatenate([word, np.searchsorted(doc_at + begin, (row << 40) + start)]), 1)
    np.subtract.at(cover, np.concatenate([word + wanted.lengths[phrase],
                                          np.searchsorted(doc_at + end, (row << 40) + stop) + 1]), 1)
    hit = np.cumsum(cover)[:-1] > 0
    opens = hit.copy()
    opens[1:] &= ~hit[:-1]
    inner = first[:-1][first[:-1] < total]
    opens[inner] = hit[inner]
    at = np.flatnonzero(opens)
    last = at + np.bincount(np.cumsum(opens)[hit], minlength=len(at) + 1)[1:] - 1
    spans = pa.StructArray.from_arrays([pa.array(begin[at]), pa.array(end[last])],
                                       ["start", "end"])

    # Each phrase found stands for all items that hold it.
    pairs = np.unique(np.stack([np.searchsorted(first, word, side="right") - 1, phrase], axis=1),
                      axis=0)
    high = wanted.item_ends[pairs[:, 1]]
    each = high - np.where(pairs[:, 1] > 0, wanted.item_ends[pairs[:, 1] - 1], 0)
    place = np.arange(each.sum()) + np.repeat(high - np.cumsum(each), each)
    pairs = np.unique(np.stack([np.repeat(pairs[:, 0], each), wanted.items[place]], axis=1), axis=0)
    names = pa.array(wanted.names, pa.string()).take(pa.array(pairs[:, 1]))
    new = {
        "n_words": pa.array(counts),
        "n_hit": pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[first])),
        "spans": list_array(np.bincount(doc_at[at] >> 40, minlength=n), spans),
        "items": list_array(np.bincount(pairs[:, 0], minlength=n), names),
        "before": batch.column("items"),
    }
    return pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *new.values()],
                                      [*keep, *new])


def find_phrases(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                 keep: list[str] | None = None) -> DataFrame:
    """The documents' columns ``keep`` (doc_id alone by default), named d_..., and what is found:

    n_words, n_hit (words inside any occurrence of a phrase), spans (runs of such words, as UTF-8
    byte offsets) and items (item_ids whose phrases occur, sorted, each once). Letters A-Z count
    as lower case. A NULL or wordless text has no words and no spans; such an item is never
    found. Phrases of an item without an item_id are found like others, but aren't in ``items``.
    Repeated rows are treated one by one.
    """
    # A mark before each id leaves the empty name to items without one.
    items = benchmark.where("text is not null").select(
        F.coalesce(F.concat(F.lit("="), F.col("item_id").cast("string")), F.lit("")).alias("item_id"),
        "text")
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    keep = [f"d_{c}" for c in keep or ["doc_id"]]
    held = list(dict.fromkeys([*keep, "d_text"]))
    rows = docs.select(*[F.col(c[2:]).alias(c) for c in held], F.array().cast(SPANS).alias("spans"),
                       F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(phrases([tuple(r) for r in part], window))
        columns = keep if block == blocks - 1 else held
        kinds = {f.name: f for f in rows.schema}
        schema = ", ".join(f"`{c}` {kinds[c].dataType.simpleString()}" for c in columns)
        rows = rows.mapInArrow(_search(sent, columns), f"{schema}, n_words long, n_hit long, "
                               f"spans {SPANS}, items array<string>, before array<string>")
        rows = rows.withColumn("items", F.array_sort(F.array_union("items", "before"))) \
            if blocks > 1 else rows
        rows = rows.drop("before")
        if block < blocks - 1:
            rows = saved(rows.select(*held, "spans", "items"), "decontaminate")
    named = F.filter("items", lambda name: name != "")
    return rows.withColumn("items", F.transform(named, lambda name: F.substr(name, F.lit(2))))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without the words that are part of a benchmark phrase."""
    found = find_phrases(docs, benchmark, window, keep=docs.columns)
    columns = [f"d_{c}" for c in docs.columns]
    return without_spans(found, columns, text="d_text").toDF(*docs.columns)
