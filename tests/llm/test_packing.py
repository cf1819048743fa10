"""Packing against the tokenizer itself and against the least possible number of sequences."""

import os
from collections import Counter

import numpy as np
import pytest

from shoplake.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["foo  ", "a  b\n c  d  \n\n e", "don't  'll x2 34,5 . . ,  ;", "", None, " ", "<|endoftext|> a",
         "ä ö\t x  　 y ", "\x1c a \x1d", " lead", "word " * 50, "bar", "bar", "a.b.c "]


def test_pieces_hold_the_ids_of_the_whole_text(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(VOCABULARY)
    plain.encode_special_tokens = True
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "x y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = {}
    for r in packing.cut_documents(docs, VOCABULARY, 10).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        pieces = sorted(found[doc_id], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.length for r in pieces[1:]] == [10] * (len(pieces) - 1)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i])
                                             for i in range(len(pieces))]


def test_long_strings_do_not_pile_up_in_memory():
    """Words beyond ASCII aren't parted, so each of these texts is one string of many ids."""
    ids = 0
    for i in range(60):
        text = " ".join([chr(0x430 + i % 32), chr(0x430 + i // 32)] * 25_000).encode()
        found, _ = packing.token_ids(np.frombuffer(text, np.uint8), np.array([0, len(text)]), VOCABULARY)
        ids += len(found)
    kept = len(packing._known(VOCABULARY).ids)
    assert kept <= packing.CACHED_IDS + len(found) < ids


def test_every_row_has_its_own_gapless_place(spark):
    rng = np.random.default_rng(1)
    lengths = [*rng.integers(1, 101, 400).tolist(), *[50] * 200, 100, 100, 1, 1]
    rows = spark.createDataFrame([(n, "x", n) for n in lengths], "n long, offset string, row int")
    found = packing.pack(rows.repartition(5), 100, "n", islands=2, epochs=1, children=5).collect()
    assert Counter(r.n for r in found) == Counter(lengths)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.n))
    for places in sequences.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= 100
    assert len(sequences) <= packing.fewest(Counter(lengths), 100) * 1.05


def test_evolution_beats_best_fit(spark):
    """Threes that fill a sequence exactly, which best fit alone does not find."""
    rng = np.random.default_rng(5)
    rows = Counter()
    for _ in range(60):
        a, b = rng.integers(260, 480, 2)
        rows.update([int(a), int(b), int(1000 - a - b)])
    alone = sum(packing.best_fit(rows, {}, 1000).values())
    found = packing.best_packing(spark, rows, 1000, islands=4, epochs=2, children=60)
    placed = Counter()
    for pattern, n in found.items():
        placed.update({length: each * n for length, each in pattern})
    assert placed == rows
    assert packing.fewest(rows, 1000) <= sum(found.values()) < alone


def test_empty_tables_and_wrong_lengths(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    pieces = packing.cut_documents(none, VOCABULARY, 10)
    assert packing.pack(pieces, 10).collect() == []
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(11,), (None,)], "length long"), 10)
