import re

import numpy as np
import xxhash

from shoplake.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest id reachable over pairs within four bits, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 4 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_golay_code_is_perfect_and_keys_meet_within_two_bits():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 22, 3000)
    other = words.copy()
    for _ in range(2):
        other ^= np.where(rng.random(3000) < 0.8, 1 << rng.integers(0, 22, 3000), 0)
    a, b = simhash.segment_keys(words, 22), simhash.segment_keys(other, 22)
    assert all(set(x[x >= 0]) & set(y[y >= 0]) for x, y in zip(a, b))
    assert ((a >= 0).sum(axis=1) <= 6).all()
    checks, errors = simhash._golay()
    assert len(set(errors)) == 2048 and (np.bitwise_count(errors) <= 3).all()


def test_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base = " ".join(rng.choice(vocabulary, 400))
    texts = [None, "", " \t\n", "One", "one", "one two three", "ä ö ü ß é", base, base.upper(),
             "x" * 50_000, "word " * 30_000]
    for _ in range(60):
        words = base.split(" ")
        for _ in range(rng.integers(1, 9)):
            words[rng.integers(len(words))] = str(rng.choice(vocabulary))
        texts.append("  ".join(words))
    texts += [" ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i * 3, t, "u", "v") for i, t in enumerate(texts)],
                                 "doc_id long, text string, u string, component_id string")
    got = {r.doc_id: (r.bits & (1 << 64) - 1, r.component_id)
           for r in simhash.near_duplicates(docs.repartition(5)).collect()}
    prints = {i * 3: fingerprint(t) for i, t in enumerate(texts)}
    assert {i: x[0] for i, x in got.items()} == prints
    assert {i: x[1] for i, x in got.items()} == classes(prints)


def test_random_fingerprints_near_each_other_are_linked(spark):
    """Fingerprints around a few centres, compared without texts."""
    rng = np.random.default_rng(9)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = []
    for c in centres:
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            prints.append(int(c) ^ sum(1 << int(f) for f in flips))
    prints = np.unique(np.array(prints, np.uint64))
    rows, keys = simhash._keys(prints)
    order = np.lexsort((rows, keys))
    u, v = simhash._links(keys[order], rows[order], prints[rows[order]], 4)
    label = simhash.merge_labels(np.arange(len(prints)), u, v)
    assert label.tolist() == list(classes({i: int(p) for i, p in enumerate(prints)}).values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
