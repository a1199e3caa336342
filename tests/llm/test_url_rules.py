"""Verdicts against testing every rule on every URL."""

import itertools
import re

from epilake.llm.url_rules import judge_urls

RULES = [
    ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
    ("a.example.net/", "block"), ("example.net/en/x", "block"), ("b.a.example.net/en", "allow"),
]
HOSTS = ["net", "example.net", "a.example.net", "b.A.example.NET", "example.com", "myexample.com", "www.example.org", "", "nets"]
PATHS = ["", "/", "/en/", "/en/x/y", "/de/1?q=/en/", "/fr/#a", "?/en/", "/EN/"]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fitting = []
    for rule, verdict in RULES:
        name, _, rest = rule.partition("/")
        if f".{host}".endswith(f".{name}") and path.startswith("/" + rest):
            fitting.append((len(rule), len(name), rule, verdict))
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_every_url_gets_its_longest_rule(spark):
    urls = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
    urls += [None, "", "example.net/en/", "http://a.net/x://b.org/fr/", "x\ny://net/\n", urls[0]]
    pages = spark.createDataFrame([(n, x, "own") for n, x in enumerate(urls)], "page_id long, url string, Rule string")
    rules = spark.createDataFrame([*RULES, RULES[0], (None, "block"), ("com/", None)], "rule string, verdict string")
    for partitions in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found = judge_urls(pages, rules).collect()
        assert len(found) == len(urls)
        assert {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in found} == {n: expected(x) for n, x in enumerate(urls)}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert [x.verdict for x in judge_urls(pages, none).collect()] == ["allow"]
    assert judge_urls(pages.where("false"), none).count() == 0
