"""URL filtering by pattern rules found through their rarest literal token.

A rule is a URL pattern with a verdict. Testing every rule's regular expression
on every URL costs rules x URLs, so the rules are indexed: each is filed under
the one of its literal tokens that the URLs at hand contain least often. A
URL's own tokens then fetch the few rules that could fit, and only those run
their regular expressions. The index is part of the query plan, so judging a
URL needs no join and no shuffle, however many URLs one host has.

Pattern syntax: ``||`` at the start ties the pattern to a host or any of its
subdomains, ``host:`` to any place in the host, ``*`` stands for any text, ``^``
for the edge of a word, everything else is literal.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``site`` rules state a decision about a site and outrank the others.
    Within a kind the longest pattern wins, and ``allow`` wins a tie."""

    verdict: str
    pattern: str
    site: bool = False

    def regex(self) -> str:
        signs = {"*": ".*", "^": r"\b"}
        text = "".join(signs.get(sign) or re.sub(r"([^A-Za-z0-9/_-])", r"\\\1", sign) for sign in self._body())
        if self.pattern.startswith("||"):
            return r"^([^/?#]*\.)?" + text
        return ("(?i)^[^/?#]*" if self.pattern.startswith("host:") else "(?i)") + text

    def _body(self) -> str:
        return self.pattern.removeprefix("||").removeprefix("host:")

    def tokens(self) -> list[str]:
        """Tokens that every fitting URL holds whole: those with a literal
        non-token character, or the host anchor, on either side."""
        anchored = self.pattern.startswith("||")
        body = self._body().lower()
        whole = []
        for found in re.finditer(TOKEN, body):
            starts = anchored if found.start() == 0 else body[found.start() - 1] != "*"
            ends = found.end() < len(body) and body[found.end()] != "*"
            if starts and ends:
                whole.append(found.group())
        return whole


def site_rule(verdict: str, prefix: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, such as
    ``example.org/es/``."""
    return UrlRule(verdict, f"||{prefix}", site=True)


#: Sites with a decision of their own.
SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)

#: Pages that hold no article on any site: accounts, shops, searches, adverts.
PAGE_RULES = tuple(
    UrlRule("block", pattern)
    for pattern in (
        "/login/", "/signin/", "/signup/", "/register/", "/account/", "/cart/", "/checkout/",
        "/wp-admin/", "/wp-login.", "/cgi-bin/", "/search?", "/tag/*/page/", "/ads/", "/adserver/",
        "/banner/",
    )
)

#: Sites whose name says that they sell, bet, track or trick.
SITE_WORDS = (
    "ad", "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "malware",
    "phishing", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)
WORD_RULES = tuple(UrlRule("block", f"host:^{word}^") for word in SITE_WORDS)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(f"({TOKEN})"), F.lit(1)))


def _address(url: Column) -> Column:
    """The URL after ``://`` with a lower-case host; empty without one."""
    return F.concat(url_host(url), F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)://[^/?#]*(.*)", 1))


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def token_counts(df: DataFrame, url: str, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many URLs hold each token that the rules use: one small row per
    token of the rule list, counted on the map side first."""
    wanted = sorted({token for rule in rules for token in rule.tokens()})
    if not wanted:
        return {}
    known = F.array(*[F.lit(token) for token in wanted])
    counted = (
        df.select(F.explode(F.array_intersect(_tokens(_address(F.col(url))), known)).alias("token"))
        .groupBy("token").count().collect()
    )
    return {token: 0 for token in wanted} | {row["token"]: row["count"] for row in counted}


def _index(rules: Sequence[UrlRule], counts: dict[str, int]) -> tuple[Column, Column, int]:
    """Rules by bucket of their rarest token, those without a whole token, and
    the number of buckets."""
    size = max(64, 2 * len(rules))
    buckets: list[list[dict]] = [[] for _ in range(size)]
    rest = []
    for rule in rules:
        tokens = sorted(rule.tokens(), key=lambda token: (counts.get(token, 0), token))
        entry = {
            "site": rule.site, "length": len(rule.pattern), "verdict": rule.verdict,
            "pattern": rule.pattern, "regex": rule.regex(), "token": tokens[0] if tokens else None,
        }
        (buckets[zlib.crc32(tokens[0].encode()) % size] if tokens else rest).append(entry)
    kind = "struct<site:boolean,length:int,verdict:string,pattern:string,regex:string,token:string>"
    return (
        F.from_json(F.lit(json.dumps(buckets)), f"array<array<{kind}>>"),
        F.from_json(F.lit(json.dumps(rest)), f"array<{kind}>"),
        size,
    )


def judge_urls(df: DataFrame, url: str, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Add ``url_rule`` (struct with ``site``, ``verdict`` and ``pattern`` of the
    winning rule, null if none fits) and ``url_verdict``.

    A null URL or one without ``://`` fits no rule and gets ``default``.
    Repeated rows are judged alike; other columns pass through, and columns of
    these two names are replaced.
    """
    index, rest, size = _index(rules, token_counts(df, url, rules))
    address = _address(F.col(url))
    fetched = F.flatten(
        F.transform(
            _tokens(address),
            lambda token: F.filter(
                F.get(index, (F.crc32(token.cast("binary")) % size).cast("int")),
                lambda rule: rule["token"] == token,
            ),
        )
    )
    fitting = F.filter(F.concat(fetched, rest), lambda rule: F.rlike(address, rule["regex"]))
    ranked = F.transform(
        fitting,
        lambda rule: F.struct(
            rule["site"].alias("site"), rule["length"].alias("length"),
            (rule["verdict"] == "allow").alias("allows"), rule["verdict"].alias("verdict"),
            rule["pattern"].alias("pattern"),
        ),
    )
    judged = df.withColumn("url_rule", F.array_max(ranked))
    return judged.withColumn("url_verdict", F.coalesce(F.col("url_rule.verdict"), F.lit(default)))


def filter_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page: ``rule`` is the site rule that decided,
    null where the page rules or the default did."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    judged = judge_urls(pages, "url", SITE_RULES + PAGE_RULES + WORD_RULES)
    return judged.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.when(F.col("url_rule.site"), F.expr("substring(url_rule.pattern, 3)")).alias("rule"),
        F.col("url_verdict").alias("verdict"),
    )
