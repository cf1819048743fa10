"""Collocations against counts of every phrase, one by one."""

import random
import re
from collections import Counter

from shoplake.llm import collocations as co


def by_hand(docs, least, inside, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3)
                          for i in range(len(words) - n + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        around = [n for (other, *longer), n in counts.items() if other == lang and len(longer) == 3
                  and len(words) == 2 and words in (longer[:2], longer[1:]) and n >= least]
        if any(100 * n >= inside * a for n in around):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((10 ** 6 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


def test_same_as_counting_every_phrase(spark):
    rng = random.Random(4)
    words = ["new", "York", "CITY", "ünd", "a", "b\x0bc", "x y", "the", "of", "\U0001d54f"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", " ! "]
    def text(n):
        return "".join(rng.choice(words[:rng.randint(2, 10)]) + rng.choice(gaps) for _ in range(n))
    docs = [(rng.choice(["en", "de", None]), text(rng.choice([0, 1, 2, 3, 40, 300])))
            for _ in range(60)]
    docs += [("en", None), ("xx", "  ., "), ("en", "same same " * 300)] + docs[:8] * 3
    rows = spark.createDataFrame([(*d, "z") for d in docs], "lang string, text string, phrase string")
    for top in (7, 2000):
        found = co.collocations(rows.repartition(5), least=4, inside=50, top=top).collect()
        assert sorted(map(tuple, found)) == by_hand(docs, 4, 50, top)


def test_scores_beyond_64_bits(spark):
    docs = spark.createDataFrame([("en", "a b " * 5000)] * 4, "lang string, text string")
    best = co.collocations(docs, longest=2).where("phrase = 'a b'").first()
    assert (best.a, best.l, best.r, best.n, best.score) == (20000, 20000, 20000, 40000, 10 ** 6)


def test_no_documents(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
