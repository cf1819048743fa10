import pytest

from shoplake.llm import url_filter
from shoplake.llm.url_filter import LABELLED_URLS, Rule

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block")]


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.default_model(spark)


def judged(spark, model, urls):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    return {urls[r.page_id]: r for r in url_filter.judge(pages, model, RULES).collect()}


def test_parts_and_rules(spark, model):
    got = judged(spark, model, [
        "http://A.Example.NET/en/x?y#z", "http://example.net/de/", "https://x.net", "http://x.net/",
        "http://notexample.com/de/1", "HTTP://example.com/de/1", "ftp://a?b/c", "a://b://c/d#e",
        None, "", "no scheme/de/", "x://" + "h" * 20_000 + "/" + "p" * 20_000])
    parts = {u: (r.host, r.path, r.rule) for u, r in got.items()}
    assert parts["http://A.Example.NET/en/x?y#z"] == ("a.example.net", "/en/x", "example.net/en/")
    assert parts["http://example.net/de/"] == ("example.net", "/de/", "net/")
    assert parts["https://x.net"] == ("x.net", "", None)
    assert parts["http://x.net/"] == ("x.net", "/", "net/")
    assert parts["http://notexample.com/de/1"] == ("notexample.com", "/de/1", None)
    assert parts["HTTP://example.com/de/1"][2] == "example.com/de/"
    assert parts["ftp://a?b/c"] == ("a", "", None)
    assert parts["a://b://c/d#e"] == ("b:", "//c/d", None)
    assert parts[None] == parts[""] == parts["no scheme/de/"] == ("", "", None)
    assert got["http://A.Example.NET/en/x?y#z"].verdict == "allow"
    assert got["http://example.net/de/"].verdict == "block"


def test_held_out_urls(spark):
    """Trained without every fourth label, the model still tells most of these apart."""
    fit = [x for i, x in enumerate(LABELLED_URLS) if i % 4]
    held = dict(x for i, x in enumerate(LABELLED_URLS) if i % 4 == 0)
    model = url_filter.train(spark.createDataFrame(fit, "url string, label int"))
    got = judged(spark, model, list(held))
    right = sum((r.verdict == "block") == held[u] for u, r in got.items())
    assert right >= 0.8 * len(held)
