"""URL verdicts from host rules and, where no rule fits, from the words of the URL.

Names such as ``cheappills`` hide their words. Each distinct name in a host is
split by a unigram model: the words of page titles, counted over all pages, give
every substring its probability, and Viterbi picks the likeliest sequence of
words. A multinomial naive Bayes model then weighs the words of host and path.
It learns from the URLs themselves: those whose host has one of ``UNWANTED``
words are its examples to block, all others its examples to allow, so words
that keep such company (``free``, ``win``) weigh in as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.llm.tables import read, stored

#: Words that mark adult, gambling, drug, spam and tracking hosts.
UNWANTED = (
    "ads adult advert bet bets betting casino gambling malware phishing pills poker porn sex spam track tracker "
    "viagra warez xxx"
).split()
LONGEST_WORD = 20
#: Least probability of each of the ``UNWANTED`` words in the unigram model. After an unknown stretch it
#: sets words of four letters or more apart, not shorter ones, which end many harmless names.
UNWANTED_SHARE = 5e-4
#: Probability of an unknown stretch, divided by ten for each of its letters.
UNKNOWN_SHARE = 1e-5
SMOOTHING = 0.1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def host_of(url: Column) -> Column:
    """The part after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest rule that fits and its verdict, or null."""
    longest_first = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def likeliest_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """``name`` split into the words of highest joint probability. An unknown
    stretch counts as one word, the rarer the longer it is. Its probability and the
    least one of ``UNWANTED`` words do not depend on how many words were counted."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for begin in range(max(0, end - LONGEST_WORD), end):
            word = name[begin:end]
            least = UNWANTED_SHARE if word in UNWANTED else UNKNOWN_SHARE * 10.0 ** (begin - end)
            share = max(counts[word] / total, least) if word in counts else least
            options.append((best[begin][0] + math.log(share), begin))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        begin = best[end][1]
        words.append(name[begin:end])
        end = begin
    return words[::-1]


def segmented_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``names(name)`` and ``words(word, n)`` to ``(name, words)``."""
    total = words.agg(F.sum("n")).first()[0] or 0
    begins = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("begin")
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("begin") + 1))
    parts = (
        names.filter("name != ''")
        .select("name", begins)
        .select("name", "begin", F.explode(sizes).alias("size"))
        .select("name", F.substring(F.col("name"), F.col("begin"), F.col("size")).alias("word"))
        .distinct()
    )
    known = parts.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, pairs in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist()):
                found.append(likeliest_words(name, {p["word"]: p["n"] for p in pairs or ()}, total))
            lists = pa.array(found, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("name"), lists], names=["name", "words"])

    return names.filter("name != ''").join(known, "name", "left").mapInArrow(split, "name string, words array<string>")


def judged(pages: DataFrame, rules: Sequence[Rule] = tuple(RULES)) -> DataFrame:
    """``pages(page_id, url, html)`` to ``(page_id, host, path, rule, verdict)``.

    One row per input row. The longest rule that fits decides; ``rule`` is null
    where none does and the words decide. A null URL or one without ``://`` has an
    empty host and path and is allowed. Other columns are ignored."""
    urls = stored(pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))

    title = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<title[^>]*>(.*?)</title", 1)
    words = (
        pages.select(F.explode(F.split(F.lower(title), r"[^\p{L}\p{N}]+")).alias("word"))
        .filter("word != ''")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    # The last part of a host is a registry's name and says nothing of the site.
    site = F.regexp_replace("host", r"\.[^.]*\z", "")
    hosts = urls.select("host", F.split(site, r"[^\p{L}\p{N}]+").alias("names")).distinct()
    names = hosts.select(F.explode("names").alias("name")).distinct()
    host_words = (
        hosts.select("host", F.explode("names").alias("name"))
        .join(segmented_names(names, words), "name")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("words")).alias("host_words"))
    )
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), r"\p{N}+", "0"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    described = stored(
        urls.join(host_words, "host", "left")
        .withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>")))
        .select(
            "url",
            F.concat("host_words", path_words).alias("words"),
            F.arrays_overlap("host_words", F.array(*map(F.lit, UNWANTED))).cast("int").alias("unwanted"),
        )
    )

    uses = described.select("url", "unwanted", F.explode("words").alias("word"))
    by_word = stored(
        uses.groupBy("word").agg(F.sum("unwanted").alias("bad"), F.sum(1 - F.col("unwanted")).alias("good"))
    )
    bad_words, good_words, distinct = by_word.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    bad_urls, good_urls = described.agg(F.sum("unwanted"), F.sum(1 - F.col("unwanted"))).first()
    prior = math.log(((bad_urls or 0) + 1) / ((good_urls or 0) + 1))

    def share(count: str, total: int | None) -> Column:
        return F.log((F.col(count) + SMOOTHING) / ((total or 0) + SMOOTHING * (distinct + 1)))

    weights = by_word.select("word", (share("bad", bad_words) - share("good", good_words)).alias("weight"))
    odds = uses.join(weights, "word").groupBy("url").agg((F.sum("weight") + prior).alias("odds"))

    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    decided = (
        urls.filter("url is not null")
        .join(odds, "url", "left")
        .select("url", rule.alias("rule"), F.when(F.col("odds") > 0, "block").otherwise("allow").alias("by_words"))
    )
    url = F.col("url")
    return pages.select("page_id", "url").join(decided, "url", "left").select(
        "page_id",
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", "by_words", F.lit("allow")).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judged(read(spark, source_dir, "pages"))
