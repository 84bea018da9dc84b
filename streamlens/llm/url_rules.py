"""URL filtering by many pattern rules, of which only a few are ever tried on one URL.

Every rule is filed under the rarest of its literal tokens. The tokens of a URL
fetch the rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN_ENDS = "[./]"


@dataclass(frozen=True)
class UrlRule:
    """A named pattern over host + path; ``tokens`` are whole tokens that every match contains.

    Of several rules that match, the one with the longest name decides, then the first by name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = ()


def prefix_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for ``host`` and its subdomains, where the path begins with ``path``."""
    whole = [*host.split("."), *re.split(_TOKEN_ENDS, path)[1:-1]]
    return UrlRule(host + path, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(t for t in whole if t))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def file_rules(rules: Iterable[UrlRule], seen: dict[str, int]) -> dict[str | None, list[UrlRule]]:
    """Rules by their rarest token, given how many URLs hold each; without tokens, under None."""
    filed: dict[str | None, list[UrlRule]] = {}
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default=None)
        filed.setdefault(token, []).append(rule)
    return filed


def candidates(filed: dict[str | None, list[UrlRule]], address: str) -> list[UrlRule]:
    """The rules worth trying on host + path ``address``."""
    tokens = {None, *re.split(_TOKEN_ENDS, address)}
    return [rule for t in tokens if t in filed for rule in filed[t]]


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (or null) and its ``verdict`` (or ``default``).

    Columns of these names are replaced. The rule list is held by every task; it
    comes from the caller's memory and doesn't grow with the pages.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    address = F.concat("host", "path")
    literal = sorted({t for r in rules for t in r.tokens})
    tokens = pages.select(F.explode(F.array_intersect(F.split(address, _TOKEN_ENDS), F.array(*map(F.lit, literal)).cast("array<string>"))).alias("token"))
    filed = file_rules(rules, {r.token: r["count"] for r in tokens.groupBy("token").count().collect()})

    @F.pandas_udf("rule string, verdict string")
    def decide(addresses: pd.Series) -> pd.DataFrame:
        patterns = {r: re.compile(r.pattern) for own in filed.values() for r in own}
        found = []
        for a in addresses:
            fits = [r for r in candidates(filed, a) if patterns[r].match(a)]
            best = min(fits, key=lambda r: (-len(r.name), r.name), default=None)
            found.append((best.name, best.verdict) if best else (None, default))
        return pd.DataFrame(found, columns=["rule", "verdict"])

    judged = pages.withColumn("_judged", decide(address))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
