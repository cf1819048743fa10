"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

The 64 bits are cut into three segments. Fingerprints that differ in at most four bits have two
segments that differ in at most two bits each. The perfect Golay code gives every 23-bit word a
nearest codeword; a segment's keys are the indices of the codewords nearest to it and to its
one-bit neighbours (six at most), and two segments within two bits share one. So each
fingerprint is filed under the key pairs of its three segment pairs, the fingerprints filed
together are compared, and those close enough are linked.

Equal fingerprints are folded into one before that, and each key links its members to their
smallest one in reach, so a group of copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.graph import components
from shoplake.llm.text import LOWER, WHITESPACE, saved, text_slices, words_of

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_BITS = 4
GENERATOR = 0b101011100011  # of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    out = []
    for _, data, offsets in text_slices(texts):
        starts, ends, first = words_of(data, offsets, ~WHITESPACE)
        # Each word with one blank after it, so that a shingle is one stretch of bytes.
        keep = ~WHITESPACE[data]
        blank = np.zeros(len(data) + 1, bool)
        blank[ends] = True
        places = np.cumsum(keep) if len(keep) else np.zeros(0, np.int64)
        begin = (places[starts] - 1 if len(starts) else starts) + np.arange(len(starts))
        lengths = ends - starts
        plain = np.full(int(lengths.sum()) + len(starts), 0x20, np.uint8)
        target = places[keep] - 1 + np.repeat(np.arange(len(starts)), lengths)
        plain[target] = LOWER[data[keep]]
        plain, stop = plain.tobytes(), begin + lengths
        hashes, sizes = [], []
        digest = xxhash.xxh64_intdigest
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            n = min(b - a, max(1, b - a - shingle_words + 1))
            sizes.append(n)
            last = stop[a + shingle_words - 1:b] if b - a >= shingle_words else stop[b - 1:b]
            hashes += [digest(plain[i:j], 42)
                       for i, j in zip(begin[a:a + n].tolist(), last[:n].tolist())]
        out.append(_majority(np.array(hashes, np.uint64), np.array(sizes)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per document, the bits that are set in over half of its hashes."""
    prints = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[full])
    a = 0
    while a < len(full):  # a bounded number of unpacked bits at a time
        low = ends[a] - sizes[full[a]]
        b = max(a + 1, int(np.searchsorted(ends, low + 50_000, side="right")))
        counts = np.zeros((b - a, 64), np.int64)
        begins = ends[a:b] - sizes[full[a:b]]
        for at in range(int(low), int(ends[b - 1]), 1_000_000):
            part = hashes[at:min(at + 1_000_000, ends[b - 1])]
            bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            if b == a + 1:
                counts[0] += bits.sum(axis=0, dtype=np.int64)
            else:
                counts += np.add.reduceat(bits, begins - low, axis=0, dtype=np.int64)
        over = 2 * counts > sizes[full[a:b], None]
        prints[full[a:b]] = np.packbits(over, axis=1).view(">u8").ravel()
        a = b
    return prints


def fingerprints(docs: DataFrame, shingle_words: int = 4, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, bits): the SimHash of each text as a signed long. Columns ``keep`` come along."""
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _fingerprints(batch.column(1), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits), *batch.columns[2:]],
                                             ["doc_id", "bits", *keep])
    return docs.select("doc_id", "text", *keep).mapInArrow(
        run, ", ".join(["doc_id long, bits long", *[f"`{c}` {kinds[c]}" for c in keep]]))


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error (three bits at most) of each syndrome."""
    def rest(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word
    checks = np.array([rest(m << 11) for m in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            errors[rest(error)] = error
    return checks, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    checks, errors = _golay()
    return (words ^ errors[(words & 2047) ^ checks[words >> 11]]) >> 11


def segment_keys(words: np.ndarray, width: int) -> np.ndarray:
    """(n, width + 1) indices of each word and its one-bit neighbours; repeats are -1."""
    flips = np.array([0] + [1 << b for b in range(width)])
    keys = np.sort(codeword_index(words[:, None] ^ flips), axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return -np.sort(-keys, axis=1)[:, :6]


def _keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for the pairs of segment keys that each fingerprint is filed under."""
    own = [segment_keys((prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64),
                        width) for at, width in SEGMENTS]
    rows, keys = [], []
    for n, (a, b) in enumerate(combinations(own, 2)):
        both = np.where((a[:, :, None] >= 0) & (b[:, None, :] >= 0),
                        a[:, :, None] << 12 | b[:, None, :] | n << 24, -1).reshape(len(prints), -1)
        row, column = np.nonzero(both >= 0)
        rows.append(row)
        keys.append(both[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for at in range(0, len(bits), 5000):
            part = bits[at:at + 5000]
            rows, keys = _keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int32)), pa.array(nodes[at:at + 5000][rows]),
                 pa.array(part[rows])], ["key", "node", "bits"])


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of a[i] and b[i]; every class is named by its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := labels[labels], labels):
            labels = up


def _links(keys: np.ndarray, nodes: np.ndarray, bits: np.ndarray, most: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Rows lie by key and node. Each node with the smallest one it is linked to under its key."""
    labels, at, step = np.arange(len(keys)), np.arange(len(keys)), 1
    while True:
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= most]
        labels = merge_labels(labels, near, near + step) if len(near) else labels
        step += 1
    moved = np.flatnonzero(labels != np.arange(len(keys)))
    return nodes[moved], nodes[labels[moved]]


def _compare(most: int):
    """Compare the fingerprints of each key; a key's rows may reach over several batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def links(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
            keys, nodes, bits = (np.concatenate(x) for x in zip(*parts))
            u, v = _links(keys, nodes, bits.view(np.uint64), most)
            pairs = np.unique(np.stack([u, v], axis=1), axis=0) if len(u) else np.zeros((0, 2), int)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                              ["u", "v"])
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            cut = int(np.searchsorted(new[0], new[0][-1]))
            if cut:
                yield links([*held, [x[:cut] for x in new]])
                held = []
            elif held and held[-1][0][-1] != new[0][0]:
                yield links(held)
                held = []
            held.append([x[cut:] for x in new])
        if held:
            yield links(held)
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, bits, component_id) for every document, and its columns ``keep``.

    Documents whose fingerprints differ in at most ``max_bits`` (up to four) bits are linked;
    ``component_id`` is the smallest doc_id that links lead to. NULL and blank texts have
    fingerprint zero and are linked like any other. doc_id is an integer. A repeated one gives one
    row each time; one that is NULL links to documents with the same fingerprint alone, and has
    no component if there is none.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find differences of 0 to {MAX_BITS} bits")
    prints = saved(fingerprints(docs, shingle_words, keep), "fingerprints")
    folded = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    filed = folded.where("node is not null").select("node", "bits").mapInArrow(_file, "key int, node long, bits long")
    # Fingerprints are filed some 85 times each: sorted by key, in partitions of bounded size.
    links = (filed.repartition("key").sortWithinPartitions("key", "node")
             .mapInArrow(_compare(max_bits), "u long, v long"))
    joined = components(saved(links, "links"))
    classes = folded.join(joined, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id", *keep)
