import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shoplake.llm import repeats


def brute(texts, length):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[p:p + length] for b in raw.values() for p in range(len(b) - length + 1))
    out = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - length + 1):
            if counts[b[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = (len(b), len(b) - len(kept), int((np.diff(gone.astype(int)) == -1).sum()),
                  hashlib.sha256(kept).hexdigest())
    return out


def test_common_prefix_groups():
    rng = np.random.default_rng(4)
    symbols = rng.integers(0, 3, 3000)
    symbols[500:540] = symbols[900:940] = symbols[2000:2040]
    suffixes, group = repeats.common_prefix_groups(symbols, 12)
    text = bytes(symbols.astype(np.uint8))
    assert [text[i:] for i in suffixes] == sorted(text[i:] for i in range(3000))
    for a, b, same in zip(suffixes, suffixes[1:], group[1:] == group[:-1]):
        x, y = text[a:a + 12], text[b:b + 12]
        assert same == (x == y and len(x) == 12)


@pytest.mark.parametrize("full_anchor", [2000, 3])
def test_matches_brute_force(spark, monkeypatch, full_anchor):
    monkeypatch.setattr(repeats, "FULL_ANCHOR", full_anchor)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    rng = np.random.default_rng(6)
    say = lambda n: "".join(rng.choice(list("abcdeé \n"), n))
    passages = [say(n) for n in (39, 40, 41, 60, 150)]
    texts = {}
    for i in range(60):
        parts = [say(rng.integers(0, 50)) for _ in range(4)]
        for p in rng.choice(len(passages), 2):
            parts.insert(rng.integers(5), passages[p][rng.integers(0, 20):])
        texts[i] = "".join(parts)
    texts |= {100: None, 101: "", 102: texts[5], 103: texts[5], 104: "z" * 3000, 105: "ab" * 400,
              106: say(45) * 5, 107: passages[4][:40], 108: say(20_000),
              109: say(30) + "say it. " * 90 + say(30), 110: "say it. " * 50 + say(10)}
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()],
                                 "doc_id long, text string, repeats int, doc int")
    rows = repeats.with_repeats(docs.repartition(4), 40)
    assert rows.columns == ["doc_id", "text", "doc", "repeats"]
    got = {r.doc_id: tuple(r)[1:] for r in repeats.digests(rows).collect()}
    assert got == brute(texts, 40)


def test_a_phrase_said_over_and_over_is_few_rows():
    text = "before " + "say it again. " * 5000 + "after"
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc", "text"])
    found = [b.to_pandas() for b in repeats._contexts(400, 300)([batch])][0]
    assert len(found) < 60
    assert ((found["last"] + 1) * found["times"]).sum() == len(text) - 399


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x y" * 20), (1, "x y" * 20), (2, "short")],
                                 "doc_id long, text string")
    got = repeats.digests(repeats.with_repeats(docs, 30)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 60), (1, 60), (2, 0)]
    assert repeats.with_repeats(docs.where("false"), 30).count() == 0


def test_repeated_words(spark):
    """Fifty short words count as much as fifty long ones, whatever blanks part them."""
    rng = np.random.default_rng(9)

    def say(n):
        return [f"é{i}" for i in rng.integers(0, 10 ** 5, n)]
    shared, short = say(50), say(49)
    first, second = (" ".join(say(n)) for n in (20, 60))
    texts = {1: f"{first} {' '.join(shared)} {second}", 2: "\n".join(shared), 3: " ".join(short),
             4: " ".join(say(5) + short), 5: None, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.repeats]
           for r in repeats.with_repeated_words(docs, 50).collect()}
    begin, size = len(first.encode()) + 1, len(" ".join(shared).encode())
    assert size < 400
    assert got == {1: [(begin, begin + size)], 2: [(0, size)], 3: [], 4: [], 5: [], 6: []}
    left = corpus_pipeline.without_repeats(spark, docs, "").where("doc_id < 3").collect()
    assert {r.doc_id: r.text.split() for r in left} == {1: (first + " " + second).split(), 2: []}
