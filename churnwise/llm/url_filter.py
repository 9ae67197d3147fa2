"""Allowing and blocking URLs by rules and by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_table

#: One hit of these rejects a URL.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "hentai", "malware", "phishing", "porn", "sex", "spam", "viagra",
                "warez", "xxx")
#: These reject only together, ``SOFT_HITS`` different ones in a URL.
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cheap", "crack", "dating", "deal", "discount", "free", "jackpot", "keygen",
              "loan", "loans", "lottery", "nude", "pill", "pills", "poker", "popup", "prize", "slots", "torrent", "track",
              "tracker", "win")
SOFT_HITS = 2
#: Host, path and verdict; a rule holds for its host and all subdomains and for paths that start with its own.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, url.substr(mark + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does. Of equal lengths the longer host wins."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0])))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for h, p, verdict in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def vocabulary_hits(terms: Sequence[str]):
    """A column function: the distinct ``terms`` that stand in a URL between characters other than letters and digits."""
    @F.pandas_udf("array<string>")
    def hits(urls: pd.Series) -> pd.Series:
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def found(url: str | None) -> list[str]:
            text = (url or "").lower()
            return sorted({term for end, term in automaton.iter(text)
                           if not text[end + 1:end + 2].isalnum() and not text[:end + 1 - len(term)][-1:].isalnum()})
        return urls.map(found, na_action=None)
    return hits


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> DataFrame:
    """Per row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``terms``.

    The longest rule that fits decides. Without one, a URL is blocked if it has a
    strict term or ``soft_hits`` different soft ones. Null and odd URLs have an
    empty host and path, fit no rule and are judged by their terms alone.
    """
    host, path = url_parts(F.col("url"))
    terms = sorted({t.lower() for t in (*strict, *soft)})
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), vocabulary_hits(terms)("url").alias("terms"))
    among = lambda words: F.size(F.array_intersect("terms", F.array(*map(F.lit, words)).cast("array<string>")))
    worded = F.when((among(strict) > 0) | (among(soft) >= soft_hits), "block").otherwise("allow")
    return (judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", worded).alias("verdict"), "terms"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, going by its address."""
    return judge_urls(read_table(spark, data_dir, "pages"))
