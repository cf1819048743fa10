"""Judge URLs by a logistic regression on hashed character n-grams, and by host and path rules.

Everything runs as Spark expressions and MLlib. The model learns from a small table of labelled
URLs; ``LABELLED_URLS`` is one to start from.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Made-up URLs of pages to keep out of a text corpus (1) and of pages to let in (0).
LABELLED_URLS = [
    ("https://www.casino-royal.example/slots/free-spins", 1),
    ("http://best-casino.example/bonus", 1),
    ("https://m.online-casino.example/en/99.html", 1),
    ("https://win-big-casino.example/jackpot?ref=a", 1),
    ("http://poker-bets.example/play", 1),
    ("https://sport-bets.example/odds/today", 1),
    ("https://free-bets-now.example/en/11", 1),
    ("http://m.livebets.example/win", 1),
    ("https://cheap-pills-online.example/buy", 1),
    ("http://www.pills-shop.example/de/no-prescription", 1),
    ("https://diet-pills.example/offer.html", 1),
    ("http://cheap-meds.example/pills/order", 1),
    ("https://payday-loans.example/apply", 1),
    ("http://fast-loans-cheap.example/en/3", 1),
    ("https://xxx-videos.example/watch/17", 1),
    ("http://adult-cams.example/live", 1),
    ("https://hot-xxx.example/free", 1),
    ("https://cracked-software.example/download/keygen", 1),
    ("http://warez-free.example/crack.html", 1),
    ("https://replica-watches-cheap.example/sale", 1),
    ("https://www.daily-news.example/en/politics/1204.html", 0),
    ("http://news.city-times.example/fr/2041", 0),
    ("https://blog.gardening.example/en/tomatoes/", 0),
    ("https://blog.thinking.example/posts/31?page=2", 0),
    ("https://www.university.example/de/research/", 0),
    ("https://docs.library.example/en/install.html", 0),
    ("http://wiki.history.example/fr/1789", 0),
    ("https://m.weather.example/en/today", 0),
    ("https://the-other-things.example/en/772", 0),
    ("http://www.cooking.example/recipes/bread?utm_source=feed", 0),
    ("https://museum.example/de/exhibitions/4410", 0),
    ("https://travel-notes.example/fr/1204#top", 0),
    ("http://science.example/articles/12.html", 0),
    ("https://www.hospital.example/en/contact", 0),
    ("https://forum.bicycle.example/threads/9032/", 0),
    ("https://m.railway.example/de/timetable", 0),
    ("http://school.example/en/lessons/7", 0),
    ("https://blog.theatre.example/en/3011?page=2&ref=x", 0),
    ("https://www.parliament.example/fr/laws/88", 0),
    ("https://books.example/en/novels/index.html", 0),
]


class Rule(NamedTuple):
    """A decision for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; '' if there is none."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; '' if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def ngrams(sizes: range) -> Column:
    """Character n-grams of ``host`` and of ``path``, marked with where they are from."""
    def grams(name: str, n: int) -> Column:
        text = F.concat(F.lit("^"), F.col(name), F.lit("$"))
        last = F.length(text) - (n - 1)
        starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{name}:"),
                                                      F.substring(text, i, F.lit(n))))
    return F.concat(*[grams(name, n) for name in ("host", "path") for n in sizes])


def train(labelled: DataFrame, features: int = 1 << 14, sizes: range = range(3, 6)
          ) -> PipelineModel:
    """Fit on (url, label) rows; label 1 means block. Meant for a small table."""
    rows = labelled.where("label is not null").select(
        host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
        F.col("label").cast("double").alias("label")).withColumn("ngrams", ngrams(sizes))
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="hashed", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="hashed", labelCol="label", regParam=0.01, maxIter=100),
    ]).fit(rows.coalesce(1))


def default_model(spark: SparkSession) -> PipelineModel:
    return train(spark.createDataFrame(LABELLED_URLS, "url string, label int"))


def judge(pages: DataFrame, model: PipelineModel, rules: list[Rule],
          sizes: range = range(3, 6)) -> DataFrame:
    """(page_id, host, path, rule, score, verdict) for every page.

    ``score`` is the model's probability that the page is to be blocked. The longest rule that
    fits decides (``rule`` names it); without one the model blocks from 0.5 on. A NULL url, or
    one without ``://``, has an empty host and path and is left to the model. The rules become
    one expression, so keep them to some hundreds.
    """
    rows = pages.select("page_id", host(F.col("url")).alias("host"),
                        path(F.col("url")).alias("path")).withColumn("ngrams", ngrams(sizes))
    score = vector_to_array("probability")[1]
    verdict, rule = F.when(score >= 0.5, "block").otherwise("allow"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.concat(F.lit("."), "host").endswith("." + r.host)
                & F.col("path").startswith(r.path))
        verdict = F.when(fits, r.verdict).otherwise(verdict)
        rule = F.when(fits, r.name).otherwise(rule)
    return model.transform(rows).select("page_id", "host", "path", rule.alias("rule"),
                                        score.alias("score"), verdict.alias("verdict"))
