"""Allow and block rules for URLs, matched by a broadcast trie.

The trie walks the host's labels from the right (``com``, ``example``,
``www``) and then the path's segments.  A rule fits its host and every
subdomain when the URL's path starts with the rule's path; of all fitting
rules the one with the most host labels wins, then the longest path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_RULES = 1_000_000


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Nested dicts: host labels lead to path tries, kept under the key ``/``.

    In a path trie whole segments are keys, and the key None maps the text
    after the rule's last slash, a prefix of the next segment, to the rule.
    For two rules of one host and path, block wins over allow.
    """
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})
        *segments, tail = rule.path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        tails = node.setdefault(None, {})
        if tail not in tails or rule.verdict == "block":
            tails[tail] = rule
    return root


def longest_match(trie: dict, host: str, path: str) -> UrlRule | None:
    by_host = []
    node = trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if "/" in node:
            by_host.append(node["/"])
    segments = path.split("/")
    for node in reversed(by_host):
        found = None
        for segment in segments:
            tails = node.get(None, {})
            fitting = [tail for tail in tails if segment.startswith(tail)]
            if fitting:
                found = tails[max(fitting, key=len)]
            node = node.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Iterable[UrlRule], *, id_col: str = "page_id", url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """One row per page: id, host, path, the winning rule (null if none), verdict.

    URLs without a fitting rule, null URLs among them, get ``default``.  Rules
    are broadcast, so more than ``MAX_RULES`` are refused.  Repeated rows are
    judged one by one; other columns are ignored.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit the broadcast trie")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [longest_match(trie.value, host, path) for host, path in zip(hosts, paths)]
            yield pd.DataFrame({
                "rule": [rule and rule.host + rule.path for rule in found],
                "verdict": [rule.verdict if rule else default for rule in found],
            })

    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = urls.withColumn("match", match("host", "path"))
    return judged.select(id_col, "host", "path", "match.rule", "match.verdict")
