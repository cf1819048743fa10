"""Phrases whose words stand together far more often than chance would have it.

N-grams are counted by prefix-free parsing. Texts are cut into chunks wherever a hash of the next
words says so, so that equal passages are cut alike in every document, whatever surrounds them.
Equal chunks become one entry of a dictionary with its frequency. N-grams are counted once inside
each entry, weighted by that frequency: first words, then ever longer phrases. Neighbouring chunks
overlap by as many words as an n-gram can reach; those that begin in the overlap belong to the
later chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import (LOWER, Roller, byte_codes, few_rows, mix, saved, text_slices,
                               words_of)

BLANKS = np.isin(np.arange(256), [0x20, 0x09])
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORDS = ~(BLANKS | BREAKS)
WORDS_PER_CHUNK = 32  # on average
MOST_BITS = 1 << 30  # of the bitmap that tells frequent phrases, 128 MB
TOP_PARTS = 64  # tasks that choose the best phrases of a language before they are put together


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of a byte array as strings; they may overlap."""
    sizes = ends - starts
    after = np.concatenate([[0], np.cumsum(sizes)])
    picked = data[np.repeat(starts - after[:-1], sizes) + np.arange(after[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(after.astype(np.int64)), pa.py_buffer(picked)]).cast(pa.string())


def _tidy(data: np.ndarray, offsets: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in lower case with one character between words: a line end where a piece ends,
    else a blank. Returns the bytes, the words' starts and ends, and each text's first word."""
    starts, ends, first = words_of(data, offsets, WORDS)
    breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
    out, stays = LOWER[data], WORDS[data]
    inner = np.ones(len(starts), bool)
    inner[first[1:][first[1:] > 0] - 1] = False  # the last words of texts
    inner = np.flatnonzero(inner)
    gaps = ends[inner]
    stays[gaps] = True
    out[gaps] = np.where(breaks[starts[inner + 1]] > breaks[gaps], 0x0A, 0x20)
    moved = np.concatenate([[0], np.cumsum(stays)])
    return out[stays], moved[starts], moved[ends], first


def _chunks(longest: int):
    """Cut texts into chunks that overlap by ``longest - 1`` words."""
    overlap = longest - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 4000):
            for rows, raw, offsets in text_slices(batch.column(1)):
                data, starts, ends, first = _tidy(raw, offsets)
                if not len(starts):
                    continue
                # A chunk starts at the first word of a text, and before words with a chosen hash.
                reach = np.minimum(np.arange(len(starts)) + max(overlap, 1), len(starts)) - 1
                window = Roller(data, byte_codes(False))(starts, ends[reach])
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                cut = mix(window) % np.uint64(WORDS_PER_CHUNK) == 0
                cut &= np.arange(len(starts)) + overlap < first[text + 1]
                cut[first[:-1][np.diff(first) > 0]] = True
                begin = np.flatnonzero(cut)
                owner = text[begin]
                after = np.append(begin[1:], len(starts))
                last = np.append(owner[1:] != owner[:-1], True)
                stop = np.where(last, first[owner + 1], after + overlap)
                langs = batch.column(0).slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(owner)), pa.array(last),
                     _slices(data, starts[begin], ends[stop - 1])], ["lang", "last", "chunk"])
    return run


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Roller(data, byte_codes(False))(starts, ends)


def _grams(n: int, overlap: int, filled: np.ndarray | None):
    """Count the phrases of ``n`` words in distinct chunks, each as often as its chunk occurs.

    With ``filled``, only phrases whose first and last n - 1 words are among its phrases.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 40_000):
            for rows, data, offsets in text_slices(batch.column("chunk"), 4 << 20):
                own = batch.slice(rows.start, rows.stop - rows.start)
                starts, ends, first = words_of(data, offsets, WORDS)
                chunk = np.repeat(np.arange(len(first) - 1), np.diff(first))
                last = own.column("last").to_numpy(zero_copy_only=False)
                at = np.arange(len(starts))
                at = at[(last[chunk] | (at < first[chunk + 1] - overlap))
                        & (at + n <= first[chunk + 1])]
                breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
                at = at[breaks[starts[at + n - 1]] == breaks[starts[at]]]
                if filled is not None:
                    shorter = at, at + 1
                    for part in shorter:
                        bits = _hashes(data, starts[part], ends[part + n - 2]) % np.uint64(
                            len(filled) * 8)
                        good = filled[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)
                        part[good & 1 == 0] = -1
                    at = at[(shorter[0] >= 0) & (shorter[1] >= 0)]
                table = pa.table({
                    "lang": own.column("lang").take(pa.array(chunk[at])),
                    "phrase": _slices(data, starts[at], ends[at + n - 1]),
                    "n": own.column("n").to_numpy()[chunk[at]]})
                yield from (table.group_by(["lang", "phrase"]).aggregate([("n", "sum")])
                            .rename_columns(["lang", "phrase", "n"]).to_batches())
    return run


def _filled(phrases: DataFrame) -> np.ndarray:
    """A bitmap in which the bits of all ``phrases`` are set, eight or more bits a phrase.

    It never takes more than ``MOST_BITS``: then more rare phrases are counted for nothing, but
    none is missed. Each part of it is put together by one task.
    """
    size = min(MOST_BITS, 1 << max(16, int(8 * phrases.count()).bit_length()))
    parts = 64

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                bits = (_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(size)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bits // (size // parts)), pa.array(bits % (size // parts))],
                    ["part", "bit"])

    def bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            part, bit = (c.to_numpy() for c in batch.columns)
            for p in np.unique(part).tolist():
                own = found.setdefault(p, np.zeros(size // parts, bool))
                own[bit[part == p]] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()),
             pa.array([np.packbits(m, bitorder="little").tobytes() for m in found.values()],
                      pa.binary())], ["part", "bits"])
    rows = (phrases.select("phrase").mapInArrow(places, "part long, bit long")
            .repartition("part").mapInArrow(bitmap, "part long, bits binary").collect())
    out = np.zeros((parts, size // parts // 8), np.uint8)
    for row in rows:
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``longest`` words that occur ``least`` times or
    more. The empty phrase stands for all words, whatever their number.

    A phrase is no more frequent than its parts, so longer phrases are only counted where both
    phrases of one word less are frequent.
    """
    chunks = saved(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
                   .mapInArrow(_chunks(longest), "lang string, last boolean, chunk string")
                   .groupBy("lang", "last", "chunk").agg(F.count("*").alias("n")), "chunks")
    frequent, filled = [], None
    for n in range(1, longest + 1):
        counts = (chunks.mapInArrow(_grams(n, longest - 1, filled),
                                    "lang string, phrase string, n long")
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
        if n == 1:
            counts = saved(counts, "words")
            frequent.append(counts.groupBy("lang").agg(F.sum("n").alias("n"))
                            .select("lang", F.lit("").alias("phrase"), "n"))
        frequent.append(saved(counts.where(F.col("n") >= least), f"phrases{n}"))
        if n < longest:
            filled = _filled(frequent[-1])
    return reduce(DataFrame.union, frequent)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, best first.

    Texts are lower-cased (A-Z) and split at punctuation and line ends; phrases don't reach over
    these. A phrase with a occurrences, cut in two parts with l and r occurrences, scores
    1,000,000 * a * a / (l * r), rounded down; its worst cut counts, the earliest of equal ones.
    Phrases with fewer than ``least`` occurrences don't take part, nor do those that stand inside a
    longer phrase in ``inside`` percent of their occurrences or more.

    ``docs`` has text and lang. A NULL language is ``und``, a NULL text is empty, repeated rows
    count each time, and other columns are ignored. Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score.
    """
    counts = phrase_counts(docs, longest, least)
    words = F.size(F.split("phrase", " "))
    found = counts.where((F.col("phrase") != "") & (words > 1)).select(
        "lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    part = counts.where("phrase != ''")
    cuts = (found.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")),
                  ["lang", "left"])
            .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")),
                  ["lang", "right"]))
    # Decimals of 38 digits hold these products for up to 10^15 occurrences.
    score = F.expr("(1000000BD * cast(a AS decimal(15,0)) * cast(a AS decimal(15,0))) div "
                   "(cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("worst")))
    # Every shorter phrase inside a candidate, with its most frequent surroundings.
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(
        sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))
        """)
    around = (found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("a") * inside, F.lit(True)))
            .select("lang", "phrase", "a", "worst.*"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.expr(f"xxhash64(phrase) & {TOP_PARTS - 1}")).orderBy(*best)
    all_of_them = Window.partitionBy("lang").orderBy(*best)
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(all_of_them)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
