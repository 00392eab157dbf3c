"""Judges URLs by rules that are indexed by their rarest literal word.

A rule is a regular expression over host and path, together with words that every URL it fits must
contain. Each rule is filed under the one of its words that the fewest URLs have. A URL looks up
its own words, and only the rules found that way run their expressions on it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = "[a-z0-9]+"
_FILED = "struct<priority:int,length:int,rule:string,action:string>"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path, joined; ``words`` are lower-case runs of letters
    and digits that stand whole in every text it fits. Higher priorities win, then longer names."""

    name: str
    action: str
    pattern: str
    words: tuple[str, ...]
    priority: int = 0


def site_rule(site: str, action: str, priority: int = 1) -> UrlRule:
    """Fits the host of ``host/path``, its subdomains, and every path that starts with the path."""
    pattern = rf"^(?:[^/]*\.)?\Q{site}\E"
    return UrlRule(site, action, pattern, tuple(re.findall(rf"{_WORD}(?![a-z0-9]|$)", site.lower())), priority)


def word_rule(word: str, action: str, priority: int = 0) -> UrlRule:
    """Fits every URL whose host or path holds the word, in either case."""
    return UrlRule(word, action, rf"(?i)(?<![a-z0-9]){word}(?![a-z0-9])", (word,), priority)


#: Words of hosts and paths that sell rather than inform.
SPAM_WORDS = ("bets", "casino", "escort", "jackpot", "lottery", "pills", "poker", "porn", "replica",
              "slots", "viagra", "xxx")
SPAM_RULES = tuple(word_rule(w, "block") for w in SPAM_WORDS)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """The rules as a table: name, action, pattern, words, priority."""
    rows = [F.struct(F.lit(r.name).alias("name"), F.lit(r.action).alias("action"),
                     F.lit(r.pattern).alias("pattern"),
                     F.array(*map(F.lit, r.words)).cast("array<string>").alias("words"),
                     F.lit(r.priority).alias("priority")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _indexed(rules: DataFrame, words: DataFrame) -> DataFrame:
    """One row per rule: the word it is filed under, its pattern and what it decides. A rule
    without words is filed under the empty word, which every URL has."""
    wanted = rules.select("name", F.explode("words").alias("word"))
    counts = words.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = (wanted.join(counts, "word", "left")
              .groupBy("name").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word"))["word"].alias("word")))
    filed = F.struct("priority", F.length("name").alias("length"), F.col("name").alias("rule"), "action")
    return (rules.join(rarest, "name", "left")
            .select(F.coalesce("word", F.lit("")).alias("word"), "pattern", filed.cast(_FILED).alias("filed")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (the winning rule's name), ``rule_priority`` and
    ``verdict`` (its action, else ``default``). ``rules`` comes from :func:`rule_table` or a table
    of the same columns with unique names.

    Every distinct URL is judged once. A null URL, or one without ``://``, has an empty host and
    path; rules can still fit these. Columns of the added names are replaced.
    """
    target = F.concat(host_of(F.col("_url")), path_of(F.col("_url")))
    urls = pages.select(F.coalesce(F.col(url), F.lit("")).alias("_url")).distinct().withColumn("_target", target)
    own = F.array_distinct(F.concat(F.regexp_extract_all(lower_ascii(F.col("_target")), F.lit(_WORD), F.lit(0)),
                                    F.array(F.lit(""))))
    words = urls.select("_url", "_target", F.explode(own).alias("word"))
    best = (words.join(_indexed(rules, words.select("word")), "word")
            .where(F.regexp_like("_target", F.col("pattern")))
            .groupBy("_url").agg(F.max("filed").alias("_best")))
    joined = pages.withColumn("_url", F.coalesce(F.col(url), F.lit(""))).join(best, "_url", "left")
    return joined.withColumns({
        "host": host_of(F.col(url)), "path": path_of(F.col(url)), "rule": F.col("_best.rule"),
        "rule_priority": F.col("_best.priority"),
        "verdict": F.coalesce("_best.action", F.lit(default))}).drop("_url", "_best")
