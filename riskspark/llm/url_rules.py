"""Allow and block rules for URLs, matched in a trie.

A rule names a host and a path prefix, as in ``example.org/en/``.  It fits that
host and its subdomains when the URL's path starts with the rule's.  The trie
holds reversed host labels, then path segments; of all rules met on the way
down, the longest decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrow_columns import add_text_columns

ALLOW, BLOCK = "allow", "block"
#: Rules in one trie; a longer list is matched in blocks.
BLOCK_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


def split_url(url: str) -> tuple[str, str]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    _, found, rest = url.partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


class RuleTrie:
    """Nodes are dicts; the key ``None`` holds a host's tree of path segments,
    and there ``None`` holds (rest of a segment, rule) pairs."""

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})
            *whole, rest = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            node.setdefault(None, []).append((rest, rule))

    def longest(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of equally long ones the longer host's, then a block."""
        found, hosts = [], self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            if (hosts := hosts.get(label)) is None:
                break
            node = hosts.get(None)
            for segment in segments:
                if node is None:
                    break
                found += [rule for rest, rule in node.get(None, ()) if segment.startswith(rest)]
                node = node.get(segment)
        return max(found, key=precedence, default=None)


def precedence(rule: Rule) -> tuple[int, int, bool]:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == BLOCK


def judge_urls(urls: DataFrame, rules: Iterable[Rule], url_col: str = "url", default: str = ALLOW, block_rules: int = BLOCK_RULES) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (the deciding one as text, or
    null) and ``verdict`` (the rule's, else ``default``).

    Null URLs and those without ``://`` have an empty host and path, which no
    rule fits.  Every row is judged by itself, repeated ones alike.  More than
    ``block_rules`` rules are matched in as many passes as they need, without a
    shuffle; each pass broadcasts one trie.
    """
    rules = list(rules)
    out = _match(urls, rules[:block_rules], url_col).withColumn("_best", F.col("_found"))
    for at in range(block_rules, len(rules), block_rules):
        out = _match(out, rules[at : at + block_rules], url_col).withColumn("_best", F.greatest("_best", "_found"))
    return out.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best", "_found")


def _match(urls: DataFrame, rules: list[Rule], url_col: str) -> DataFrame:
    """``_found``: the longest fitting rule, behind the fields it is compared by."""
    trie = RuleTrie(rules)  # goes to the tasks with their function, which Spark broadcasts if large
    best = pa.struct([("size", pa.int32()), ("host_size", pa.int32()), ("block", pa.bool_()), ("rule", pa.string()), ("verdict", pa.string())])

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            parts = [split_url(url) for url in texts.to_pylist()]
            found = [trie.longest(*part) for part in parts]
            values = [r and dict(zip(best.names, (*precedence(r), r.host + r.path, r.verdict), strict=True)) for r in found]
            return [pa.array([p[0] for p in parts], pa.string()), pa.array([p[1] for p in parts], pa.string()), pa.array(values, best)]

        return compute

    return add_text_columns(urls, url_col, "host string, path string, _found struct<size: int, host_size: int, block: boolean, rule: string, verdict: string>", start)
