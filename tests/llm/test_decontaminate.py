import re

import numpy as np
import pytest

from shoplake.llm import decontaminate
from shoplake.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items, window):
    out = {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            n = min(window, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == w[i:i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(item))
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def test_suffix_order_and_search():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 4, 600)
    codes[-1] = 0
    ends = codes == 0
    keys = np.where(ends, np.cumsum(ends), codes + ends.sum())
    place = suffix_order(keys)
    assert np.argsort(place).tolist() == sorted(range(600), key=lambda i: keys[i:].tolist())
    index = FMIndex(codes, 3)
    lengths = rng.integers(1, 6, 40)
    patterns = np.where(np.arange(5) >= 5 - lengths[:, None], rng.integers(1, 4, (40, 5)), 0)
    text = "".join(map(str, codes))
    want = {(i, m.start()) for i, p in enumerate(patterns)
            for m in re.finditer(f"(?={''.join(map(str, p[5 - lengths[i]:]))})", text)}
    assert set(zip(*map(np.ndarray.tolist, index.search(patterns, lengths)))) == want


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(3)
    vocabulary = ["the", "Of", "AND", "é1", "x", "zebra", "ñu"]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, say(rng.integers(4, 12))) for i in range(12)]
    items += [(20, "unique"), (21, None), (22, "... !"), (23, items[0][1]), (3, items[3][1])]
    texts = {i: say(rng.integers(0, 80)).replace(" ", str(rng.choice([" ", ", ", "\n", "-"])))
             for i in range(40)}
    texts |= {50: None, 51: "", 52: "??", 53: items[1][1], 54: "a unique, UNIQUE b",
              55: "word " * 40_000 + items[2][1]}
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in texts.items()],
                                 "doc_id long, text string, spans string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_phrases(docs, bench, 5).collect()
    assert {r.d_doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == brute(texts, items, 5)

    clean = decontaminate.decontaminate(docs, bench, 5)
    assert clean.columns == docs.columns
    left = {r.doc_id: r.text for r in clean.collect()}
    assert left[50] is None and words(left[54]) == ["a", "b"] and len(left) == len(texts)
    for r in got:
        assert len(words(left[r.d_doc_id])) >= r.n_words - r.n_hit - 1 or r.n_hit == 0
        raw = (texts[r.d_doc_id] or "").encode()
        assert sum(len(words(raw[s.start:s.end].decode())) for s in r.spans) == r.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_phrases(docs, bench).first().n_hit == 0
    assert decontaminate.find_phrases(docs.where("false"), bench).count() == 0


def test_items_without_an_id_are_cut_out_too(spark):
    docs = spark.createDataFrame([(1, "x some known words y and more of these")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "some known words"), ("b", "more of these")],
                                  "item_id string, text string")
    found = decontaminate.find_phrases(docs, bench).first()
    assert (found.n_hit, found["items"]) == (6, ["b"])
    assert words(decontaminate.decontaminate(docs, bench).first().text) == ["x", "y", "and"]
