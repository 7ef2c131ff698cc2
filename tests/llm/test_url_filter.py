"""URL filter: parts of URLs, rules, and the list behind its Bloom filter."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import functions as F

from redress.llm.bloom import may_be_listed
from redress.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/en/1"), Rule("block", "com", "/de/")]


def judged(spark, urls, listed=()):
    pages = spark.createDataFrame([(k, u, "taken") for k, u in enumerate(urls)], "id long, url string, verdict string")
    return judge_urls(pages, RULES, spark.createDataFrame([(u,) for u in listed], "url string"))


def test_hosts_paths_and_longest_rules(spark):
    cases = {
        "HTTPS://WWW.Example.ORG/en/12?x=/de/": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/EN/12#a": ("example.org", "/EN/12", "org/", "allow"),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "http://a.com?u=http://b.org/": ("a.com", "", None, "allow"),
        "http://a.com/de/x\n/y": ("a.com", "/de/x\n/y", "com/de/", "block"),
        "x://y://z/w": ("y:", "//z/w", None, "allow"),
        "example.org/en/1": ("", "", None, "allow"),
        "http://É.com/": ("É.com", "/", None, "allow"),
        "": ("", "", None, "allow"),
    }
    found = judged(spark, [*cases, None, None]).collect()
    assert [tuple(r)[2:] for r in sorted(found, key=lambda r: r.id)] == [*cases.values(), ("", "", None, "allow"), ("", "", None, "allow")]


def test_listed_urls_are_blocked_whatever_their_form(spark):
    listed = [f"http://Site{k % 7}.net/p/{k}/" for k in range(0, 4000, 3)] + [None, "no url", "http://a.org/x", "http://site0.net/p/0"]
    urls = [f"https://site{k % 7}.NET/p/{k}?from={k}" for k in range(4000)] + ["http://a.org/x", None]
    blocked = {r.url for r in judged(spark, urls, listed).where("verdict = 'block'").collect()}
    assert blocked == {f"https://site{k % 7}.NET/p/{k}?from={k}" for k in range(0, 4000, 3)}
    assert all(urlsplit(u).path for u in blocked)


def test_filter_passes_all_listed_urls_and_few_others(spark):
    listed = spark.range(50_000).select(F.format_string("h/%d", "id").alias("u"))
    urls = spark.range(100_000).select(F.format_string("h/%d", "id").alias("u"), "id")
    passed = may_be_listed(urls, "u", listed, "hit").where("hit").agg(F.count_if(F.col("id") < 50_000), F.count("*")).first()
    assert passed[0] == 50_000 and passed[1] < 51_000
