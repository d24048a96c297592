"""URL filter: exception rules first, then a weighted vocabulary.

A rule names a host and the start of a path; it fits that host and all its
subdomains, and the longest fitting rule decides. Urls without a rule are
judged by their words: an Aho-Corasick automaton finds strict and soft terms
in one pass over the url, and a hit counts only if no letter or digit touches
it. One strict term, or several different soft ones, block the url.

Everything is a per-row decision, so the job is one scan without a shuffle.
Null urls and urls without ``://`` have an empty host and path and are judged
by the vocabulary alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import read_corpus

# (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# One of these words, or its plural, is enough to block a url.
STRICT_TERMS = (
    # adult
    "adult", "bdsm", "blowjob", "camgirl", "erotica", "escort", "fetish", "hentai", "milf", "porn", "porno", "pornography", "xxx",
    # gambling
    "baccarat", "blackjack", "bookmaker", "casino", "roulette", "sportsbook",
    # drugs sold without prescription
    "cialis", "levitra", "tramadol", "viagra", "xanax",
    # malicious or pirated software, unwanted mail
    "keylogger", "malware", "nulled", "phishing", "spam", "warez",
)

# Words that also occur in harmless urls; SOFT_HITS different ones, each with its plural, block.
SOFT_TERMS = (
    # adult
    "babe", "dating", "hookup", "naked", "nude", "sex", "sexy", "webcam",
    # gambling
    "bet", "betting", "bingo", "bonus", "gambling", "jackpot", "lottery", "poker", "slot", "wager", "win",
    # medicines, credit and other goods that unwanted mail offers
    "cheap", "free", "loan", "payday", "pharmacy", "pill", "prescription", "replica", "steroid",
    # pirated software and films
    "crack", "keygen", "pirate", "torrent",
    # advertising networks
    "ad", "adserver", "affiliate", "popup", "popunder", "track", "tracker", "tracking",
)
SOFT_HITS = 2


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct(verdict, rule); null if none does."""
    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    ranked = sorted(rules, key=lambda r: len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2])
    value = lambda r: F.struct(F.lit(r[0]).alias("verdict"), F.lit(r[1] + r[2]).alias("rule"))
    return reduce(lambda rest, r: F.when(fits(r), value(r)).otherwise(rest), ranked, none)


def plural(term: str) -> str:
    """The regular English plural."""
    if term.endswith("y") and term[-2] not in "aeiou":
        return term[:-1] + "ies"
    return term + ("es" if term.endswith(("s", "x", "sh", "ch")) else "s")


def vocabulary_hits(urls: pd.Series, strict: Sequence[str], soft: Sequence[str]) -> pd.DataFrame:
    """Different strict and soft terms of each url that stand between boundaries; a term and its plural are one."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            for form in (plural(term), term):
                automaton.add_word(form, (kind, term, len(form)))
    automaton.make_automaton()
    rows = []
    for url in urls:
        text = f" {url or ''} "
        found = {(kind, term) for end, (kind, term, size) in automaton.iter(text)
                 if not text[end + 1].isalnum() and not text[end - size].isalnum()}
        n_strict = sum(kind == "strict" for kind, _ in found)
        rows.append((n_strict, len(found) - n_strict))
    return pd.DataFrame(rows, columns=["strict", "soft"])


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> DataFrame:
    """The input with columns host, path, rule, verdict, strict_hits and soft_hits."""
    count = F.pandas_udf(lambda urls: vocabulary_hits(urls, strict, soft), "strict int, soft int").asNondeterministic()
    host, path = url_host(F.col(url)), url_path(F.col(url))
    hits = F.col("_hits")
    own = F.when((hits["strict"] > 0) | (hits["soft"] >= soft_hits), "block").otherwise("allow")
    kept = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict", "strict_hits", "soft_hits")]
    return (pages.withColumns({"_hits": count(lower_ascii(F.col(url))), "_rule": matching_rule(host, path, rules)})
            .select(*kept, host.alias("host"), path.alias("path"), F.col("_rule.rule").alias("rule"),
                    F.coalesce(F.col("_rule.verdict"), own).alias("verdict"),
                    hits["strict"].alias("strict_hits"), hits["soft"].alias("soft_hits")))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge_urls(read_corpus(spark, tables, "pages", "page_id", "url")).drop("url")
