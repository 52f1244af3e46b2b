"""Allow and block decisions for urls by rules with a token index.

Every rule is filed under the rarest literal token it needs. A url's own
tokens fetch its candidate rules, and only their regular expressions run.
All of it is built-in column functions: no shuffle, no Python on executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the addresses (host and path) that `pattern` finds.
    `tokens` are runs of a-z and 0-9 that each of them holds as whole tokens.
    Of several rules the largest `weight` wins, then block over allow."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None
    weight: int = 0


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host, its subdomains and the paths that start with `path`.
    Longer rules win over shorter ones and over all patterns."""
    # The last token of a path may go on in the url, so it is not a whole one.
    whole = re.findall("[a-z0-9]+(?=[^a-z0-9])" if path else "[a-z0-9]+", host + path.lower())
    quoted = re.sub(r"([^A-Za-z0-9/_])", r"\\\1", host), re.sub(r"([^A-Za-z0-9/_])", r"\\\1", path)
    return UrlRule(verdict, rf"^([^/]*\.)?{quoted[0]}{'(?=/|$)' if not path else quoted[1]}",
                   tuple(whole), host + path, len(host + path))


SITE_RULES = (
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)
#: Advertising, tracking and account pages, which hold no prose.
PATTERN_RULES = (
    UrlRule("block", r"^([^/]*[.-])?ads[.-]", ("ads",)),
    UrlRule("block", r"^([^/]*[.-])?track[.-]", ("track",)),
    UrlRule("block", r"^([^/]*\.)?(doubleclick|adserver)\.", ()),
    UrlRule("block", r"/(?i:login)(/|\.|$)", ("login",)),
    UrlRule("block", r"/(?i:cart)(/|\.|$)", ("cart",)),
    UrlRule("block", r"/(?i:checkout)(/|\.|$)", ("checkout",)),
)


def url_host(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased;
    empty for null and for urls without `://`."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to `?`, `#` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    """Distinct tokens, with the empty one, which files rules without a token."""
    split = F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+")
    return F.array_union(split, F.array(F.lit("")))


def rarest_tokens(addresses: DataFrame, rules: tuple[UrlRule, ...]) -> dict[UrlRule, str]:
    """The token of each rule that the fewest rows of `address` hold. One
    aggregate over all rows, one number per token of the rules."""
    words = sorted({t for r in rules for t in r.tokens})
    held = addresses.select(_tokens(F.col("address")).alias("tokens"))
    counts = held.agg(F.count("*"), *(F.count_if(F.array_contains("tokens", w)) for w in words)).first()
    seen = dict(zip(words, counts[1:]))
    return {r: min(r.tokens, key=lambda t: (seen[t], t), default="") for r in rules}


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow") -> DataFrame:
    """Adds `host`, `path`, `rule` (its name, or null) and `verdict` to rows
    with a `url`, replacing columns of those names. Null and malformed urls
    have an empty host and path and get the default verdict."""
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    address = F.concat("host", "path")
    filed: dict[str, list[Column]] = {}
    for rule, token in rarest_tokens(parts.select(address.alias("address")), rules).items():
        filed.setdefault(token, []).append(F.struct(
            F.lit(rule.weight).alias("weight"), F.lit(rule.verdict).alias("verdict"),
            F.lit(rule.name).cast("string").alias("name"), F.lit(rule.pattern).alias("pattern")))
    if not filed:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    index = F.create_map(*(x for token, same in filed.items() for x in (F.lit(token), F.array(*same))))
    fetched = F.flatten(F.filter(F.transform(_tokens(address), lambda t: index[t]), lambda r: r.isNotNull()))
    fits = F.filter(fetched, lambda r: F.regexp_like(address, r["pattern"]))
    best = F.array_max(fits)
    return parts.withColumns({"rule": best["name"], "verdict": F.coalesce(best["verdict"], F.lit(default))})


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path and verdict by the site rules, then the patterns."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + PATTERN_RULES).select(
        "page_id", "host", "path", "rule", "verdict")
