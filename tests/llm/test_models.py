"""Classifiers and nearest neighbours on small made-up rows, against held-out labels and brute force."""

import numpy as np

from shoplake.llm import neighbours, quality, toxicity


def made_up_texts(n, mark):
    """Random words; label 1 texts hold words that begin with ``mark``."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(n):
        words = [f"word{j}" for j in rng.integers(0, 200, rng.integers(5, 60))]
        if i % 3 == 0:
            words[1:3] = [mark + str(rng.integers(50)), mark + "x"]
        rows.append((i, " ".join(words), int(i % 3 == 0), int(i % 6 == 0)))
    return rows


def test_toxicity_chain_on_held_out_rows(spark):
    rows = made_up_texts(400, "zfoul")
    odd = [(1000, None, 0, 0), (1001, "", None, 0), (1002, "w " * 50_000, 0, 0)]
    docs = spark.createDataFrame([(*r[:2], 1) for r in rows + odd],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows[:300] + odd],
                                   "doc_id long, toxic int, severe int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labels, ["toxic", "severe"]).collect()}
    assert len(got) == 403 and all((got[i].toxic > 0.5) == bool(y) for i, _, y, _ in rows[300:])
    assert got[1000].toxic == got[1001].toxic < 0.5


def test_quality_scores_on_held_out_rows(spark):
    rows = [(i, t.replace(" ", " ## ") if y else t, y) for i, t, y, _ in made_up_texts(400, "z")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:300]] + [(5, None)],
                                   "doc_id long, label int")
    got = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert np.mean([(got[i] > 0.5) == bool(y) for i, _, y in rows[300:]]) > 0.95
    assert got[1000] == got[1001] and all(0 <= s <= 1 for s in got.values())


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[10] = vectors[20] = vectors[30]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + bad,
                                  "vec_id long, embedding array<double>")
    usable = neighbours.usable(table, "vec_id", "embedding")
    got = neighbours.nearest(usable, usable.where("id % 10 = 0"), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score, hits = unit @ unit.T, 0
    np.fill_diagonal(score, -9)
    for i in range(0, 600, 10):
        best = np.lexsort((np.arange(600), -score[i].round(12)))[:5].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == i)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - score[i, j]) < 1e-9 for _, j, s in own)
        hits += len({j for _, j, _ in own} & set(best))
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 30][:2] == [10, 20]


def test_small_tables_of_vectors_give_all_there_are(spark):
    rng = np.random.default_rng(8)
    for n in (0, 1, 3, 6):
        rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 16)))]
        table = spark.createDataFrame(rows + rows[:1], "id long, vec array<double>")
        found = neighbours.nearest(table, table.dropDuplicates(["id"]), 5).collect()
        assert {(r.query_id, r.vec_id) for r in found} == {
            (i, j) for i in range(n) for j in range(n) if i != j}
        assert len(found) == n * (n - 1)
