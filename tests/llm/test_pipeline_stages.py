"""Stages of the corpus pipeline on awkward rows: repeated ones, shared and missing keys."""

import random

import corpus_pipeline as cp
from shoplake.llm import simhash

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, taken string"


def some_text(seed, words=300):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x") for i, t, s in rows], COLUMNS)


def test_one_row_of_each_group_stays(spark):
    a, b, c = map(some_text, range(3))
    docs = rows_of(spark, [(1, a, "s"), (1, a, "s"), (2, a, "t"), (3, b, "s"), (None, c, None)])
    kept = cp.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, c), (1, a), (3, b)]
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (None, None)}


def test_mix_keeps_rows_single(spark):
    docs = rows_of(spark, [(1, "a b c", "s"), (1, "a b c", "s"), (1, "d e", "s"), (2, None, "s"),
                           (None, "f g h i", "s")])
    mixed = cp.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert sorted((r.text, r.taken) for r in mixed.collect()) == [
        ("a b c", 3), ("a b c", 3), ("d e", 2), ("f g h i", 4)]


def test_stages_take_empty_tables(spark):
    docs = rows_of(spark, [(1, "a", "s")]).where("false")
    for stage in (cp.one_of_each, cp.without_repeats, cp.mixed_sources):
        assert stage(spark, docs, "").collect() == []


def test_texts_that_share_a_key_are_told_apart(spark):
    a, b, c = map(some_text, range(3))
    docs = rows_of(spark, [(1, a, "s"), (2, a, "s"), (2, c, "s"), (3, b, "s"), (3, b + " end", "s"),
                           (None, a, "s")])
    kept = [(r.doc_id, r.text) for r in cp.one_of_each(spark, docs, "").collect()]
    assert {(1, a), (2, c), (None, a)} <= set(kept) and len(kept) == 4
    assert sum(text.startswith(b) for _, text in kept) == 1


def test_benchmark_stage_cuts_phrases_out(spark, tmp_path):
    phrase = some_text(7, 12)
    bench = spark.createDataFrame([("q1", phrase), (None, None)], "item_id string, text string")
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = rows_of(spark, [(1, f"before {phrase} after", "s"), (2, None, "s"), (3, "clean", "s")])
    kept = cp.without_benchmark(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    left = {r.doc_id: (r.text and r.text.split(), r.n_chars) for r in kept.collect()}
    assert left[1][0] == ["before", "after"] and left[2][0] is None and left[3] == (["clean"], 5)


def test_quality_stage_keeps_good_documents(spark, tmp_path):
    good = [some_text(i, 60) for i in range(60)]
    bad = [" ".join(["zzz", "!!", "buy"] * 20 + [str(i)]) for i in range(60)]
    docs = rows_of(spark, [(i, t, "s") for i, t in enumerate(good + bad)] + [(None, bad[0], "s")])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in cp.good_documents(spark, docs, str(tmp_path)).collect()}
    assert kept == {None, *range(60)}
