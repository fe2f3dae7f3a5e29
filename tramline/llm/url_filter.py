"""Verdicts on page addresses: listed rules first, then words found in the address.

Host names run words together.  A unigram model cuts them apart by the Viterbi
algorithm, and multinomial naive Bayes weighs the words of host and path as they
occur in addresses that the rules already judge.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.memo import Memo
from tramline.sources.tables import read_table

#: (verdict, host, path start): a rule fits its host, every subdomain, and paths that start like it.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
PART = re.compile(r"[^\W\d_]+|\d+")
LONGEST_WORD = 24


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case (A to Z only); empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; both NULL if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), host).endswith("." + rule_host)) & path.startswith(start)
        name = F.when(fits, rule_host + start).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


class Segmenter:
    """Cuts names into words by their frequencies; unknown stretches cost more the longer they are."""

    def __init__(self, counts: dict[str, int]):
        total = sum(counts.values()) + 1
        self.costs = {w: math.log(total / n) for w, n in counts.items()}
        self.unknown = math.log(total)
        self.split = Memo(self._split, 100_000)

    def _split(self, name: str) -> tuple[str, ...]:
        best, cut = [0.0], [0]
        for j in range(1, len(name) + 1):
            options = ((best[i] + self.costs.get(name[i:j], self.unknown + 2.3 * (j - i)), i)
                       for i in range(max(0, j - LONGEST_WORD), j))
            cost, start = min(options)
            best.append(cost)
            cut.append(start)
        words, j = [], len(name)
        while j:
            words.append(name[cut[j]:j])
            j = cut[j]
        return tuple(reversed(words))

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of host and path, marked by where they stand; numbers count as one word."""
        return [side + (word if part[0].isalpha() else "0") for side, text in (("h:", host), ("p:", path))
                for part in PART.findall(text.lower()) for word in (self.split[part] if part[0].isalpha() else "0")]


def word_counts(pages: DataFrame, max_words: int = 50_000) -> dict[str, int]:
    """How often words occur in the titles of all pages: the ``max_words`` most frequent ones."""
    title = F.regexp_extract(F.lower("html"), r"(?s)<title[^>]*>(.*?)</title>", 1)
    words = pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    return {r["word"]: r["n"] for r in words.where(F.length("word") <= LONGEST_WORD).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").limit(max_words).collect()}


def learn_weights(judged: DataFrame, segmenter: Segmenter, max_tokens: int = 50_000) -> tuple[float, float, dict[str, float]]:
    """Naive Bayes from (host, path, verdict): prior log odds of a block, the weight of a new token, and per token its weight."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for host, path, verdict in zip(batch["host"], batch["path"], batch["verdict"]):
                counts[verdict, ""] += 1
                counts.update((verdict, t) for t in segmenter.tokens(host, path))
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["verdict", "token", "n"])

    side = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0)).alias(verdict)
    counts = (judged.mapInPandas(counted, "verdict string, token string, n long")
              .groupBy("token").agg(side("block"), side("allow")))
    rows = {r["token"]: (r["block"], r["allow"])
            for r in counts.orderBy(F.desc(F.col("block") + F.col("allow")), "token").limit(max_tokens + 1).collect()}
    blocked, allowed = rows.pop("", (0, 0))
    totals = [sum(r[k] for r in rows.values()) + len(rows) + 1 for k in (0, 1)]
    base = math.log(totals[1] / totals[0])
    return (math.log((blocked + 1) / (allowed + 1)), base,
            {t: base + math.log((b + 1) / (a + 1)) for t, (b, a) in rows.items()})


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address: page_id, host, path, rule and verdict (allow or block).

    The rule is NULL where none fits; the verdict then comes from the address's words.
    """
    pages = read_table(spark, data_dir, "pages")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, decided = fitting_rule(F.col("host"), F.col("path"))
    ruled = split.select("page_id", "host", "path", rule.alias("rule"), decided.alias("verdict"))
    segmenter = Segmenter(word_counts(pages))
    prior, base, weights = learn_weights(ruled.where(F.col("verdict").isNotNull()).select("host", "path", "verdict"),
                                         segmenter)

    @F.pandas_udf("string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(["block" if prior + sum(weights.get(t, base) for t in segmenter.tokens(h, p)) > 0 else "allow"
                          for h, p in zip(hosts, paths)], dtype=object)

    return ruled.withColumn("verdict", F.coalesce("verdict", judged("host", "path")))
