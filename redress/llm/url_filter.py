"""URL filters: a short list of rules, then a long list of blocked URLs behind a blocked Bloom filter.

Rules are few, kept by hand, and tested in the scan. The list of blocked URLs
may hold many millions. Its Bloom filter travels with the scan and passes the
few URLs that may be on it; only these are shuffled and joined with the list,
which removes the filter's false positives. Everything is Spark SQL.

URLs are compared in canonical form: the host in lower case and the path
without slashes at its end; scheme, query and fragment do not count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.llm.bloom import computed_once, may_be_listed
from redress.llm.frames import unused_name
from redress.session import stored


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty for a null or without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """The form in which URLs are listed; null without a host."""
    return F.when(host != "", F.concat(host, F.regexp_replace(path, "/+$", "")))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits, or nulls; of equal rules the first."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits or null, and the ``verdict``: allow or block.

    A rule decides before the list does; a URL with neither is allowed. So is
    a null URL, or one without ``://``. ``listed`` has the blocked URLs in a
    column ``url``; nulls and repeats in it do nothing. All rows stay, also
    repeated ones, and columns that bear the name of a new one are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    key, fixed = unused_name(pages, "listed_url"), unused_name(pages, "fixed_verdict")
    blocked = listed.select(canonical(host_of(F.col("url")), path_of(F.col("url"))).alias(key)).where(F.col(key).isNotNull()).distinct()
    blocked = stored(blocked, "blocked-urls")

    kept = [c for c in pages.columns if c.lower() not in new]
    # The URL goes along under a name of its own, as host or path may replace it.
    own = unused_name(pages, "own_url")
    judged = computed_once(pages.select(*kept, pages[url].alias(own)), host=host_of(F.col(own)), path=path_of(F.col(own)))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = computed_once(judged, **{"rule": rule, fixed: verdict, key: canonical(F.col("host"), F.col("path"))})
    possible = unused_name(judged, "possible")
    judged = may_be_listed(judged, key, blocked, possible)
    asks = F.col(possible) & F.col(fixed).isNull()

    clear = judged.where(~asks).withColumn("verdict", F.coalesce(fixed, F.lit("allow")))
    hits = judged.where(asks).join(blocked.withColumn("verdict", F.lit("block")), key, "left")
    hits = hits.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    return clear.select(*kept, *new).unionByName(hits.select(*kept, *new))
