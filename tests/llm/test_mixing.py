import re

import pytest

from shoplake.llm import mixing


def equal(sources):
    return dict.fromkeys(sources, 1.0)


def test_targets_stop_at_the_limit():
    got = mixing.share_out({"a": 10, "b": 1000, None: 990}, {"a": 5, "b": 1, None: 2}, 3, 2000)
    assert got["a"] == 30 and got["b"] == pytest.approx(1970 / 3)
    assert sum(got.values()) == pytest.approx(2000)
    assert mixing.share_out({"a": 0}, {"a": 1}, 3, 0) == {"a": 0}




def test_flow_moves_words_between_overlapping_sources():
    patterns = {("a",): 10, ("a", "b"): 10, ("b", "c"): 10}
    taken = mixing.assign(patterns, {"a": 10, "b": 10, "c": 10}, 3)
    assert taken == {("a",): 10, ("a", "b"): 10, ("b", "c"): 10}  # no document twice
    taken = mixing.assign(patterns, {"a": 0, "b": 0, "c": 25}, 3)
    assert taken[("b", "c")] == 25 and sum(taken.values()) == 25
    taken = mixing.assign(patterns, {"a": 18, "b": 20, "c": 7}, 3)
    assert sum(taken.values()) == 45 and max(taken[p] / n for p, n in patterns.items()) <= 2


def test_each_source_gets_its_target(spark):
    texts = ["a b c", None, "", "one", "x " * 500, "ä\u00a0b c\td"] * 40
    rows = [(i, t, [None, "s1", "s2", "S3"][i * i % 7 % 4], i) for i, t in enumerate(texts)]
    rows += rows[:5]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = mixing.mix(docs.repartition(7), lambda s: {x: i + 1.0 for i, x in enumerate(s)})
    result = got.collect()
    assert len(result) == len(rows)
    text = {r[0]: r[1] for r in rows}
    sums = {}
    for r in result:
        assert r.size == len(re.findall(mixing.WORDS, text[r.doc_id] or ""))
        assert 0 <= r.taken <= 3 * r.size
        key = r.members[0]
        sums.setdefault(key, [0, 0, r.target, r.source_size])
        sums[key][0] += r.taken
        sums[key][1] += r.size
    for taken, size, target, source_size in sums.values():
        assert size == source_size and taken == round(target)
    assert sum(s[2] for s in sums.values()) == pytest.approx(sum(s[1] for s in sums.values()))
    again = mixing.mix(docs, lambda s: {x: i + 1.0 for i, x in enumerate(s)}).collect()
    assert sorted(map(str, result)) == sorted(map(str, again))


def test_overlapping_membership_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "w " * 10, ["a", "b"] if i % 2 else ["a"]) for i in range(50)],
                                 "doc_id long, text string, tags array<string>")
    got = mixing.mix(docs, equal, members="tags").collect()
    assert sum(r.taken for r in got) == 500 and max(r.taken for r in got) == 10
    assert mixing.mix(docs.where("false"), equal, members="tags").collect() == []
