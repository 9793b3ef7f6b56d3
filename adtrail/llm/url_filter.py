"""Blocking urls by rules on hosts and paths, and by boosted trees where no rule fits.

The trees see only how a url is written: lengths, depth, digits, the entropy of
the host, parameters, and how often labelled urls under the same suffix were
unwanted.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path, such as ``example.net/en/``; it holds for subdomains too."""

    site: str
    verdict: str


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``site`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        name, slash, start = rule.site.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe how a url is written; all zero for null."""
    url = F.coalesce(url, F.lit(""))
    host, path = host_of(url), path_of(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    share = lambda letters: lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)
    entropy = lambda letters: F.aggregate(F.transform(F.array_distinct(letters), share(letters)), F.lit(0.0),
                                          lambda total, p: total - p * F.log2(p))
    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": F.size(F.split(host, "[.]")).cast("double"),
        "host_hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        # An array of one, so that the letters are split off once for each url.
        "host_entropy": F.transform(F.array(F.split(host, "")), entropy)[0],
        "path_depth": F.regexp_count(path, F.lit("/+[^/]")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
    }


def suffix_of(url: Column) -> Column:
    """The last two labels of the host."""
    return F.regexp_extract(host_of(url), r"([^.]*[.])?[^.]*$", 0)


@dataclass
class UrlModel:
    """Fitted trees with the suffix table they were fitted with.  Without trees, no url is unwanted."""

    trees: object | None
    suffixes: DataFrame
    share: float

    def _described(self, urls: DataFrame, url_col: str) -> DataFrame:
        features = lexical_features(F.col(url_col))
        # The table has at most one row for each labelled url, a number that the caller bounds.
        rows = urls.select(F.struct("*").alias("row"), suffix_of(F.col(url_col)).alias("suffix"),
                           *(c.alias(n) for n, c in features.items()))
        return (rows.join(F.broadcast(self.suffixes), "suffix", "left")
                .na.fill({"suffix_share": self.share, "suffix_urls": 0.0}))

    def score(self, urls: DataFrame, url_col: str = "url", score_col: str = "unwanted") -> DataFrame:
        """``urls`` with the probability that each is unwanted."""
        if self.trees is None:
            return urls.withColumn(score_col, F.lit(0.0))
        scored = self.trees.transform(_assembled(self._described(urls, url_col)))
        return scored.select("row.*", vector_to_array("probability")[1].alias(score_col))


def _assembled(described: DataFrame) -> DataFrame:
    names = [*lexical_features(F.lit("")), "suffix_share", "suffix_urls"]
    return VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(described)


def fit_url_model(labelled: DataFrame, max_urls: int = 20_000, trees: int = 12, depth: int = 4,
                  url_col: str = "url", label_col: str = "label") -> UrlModel:
    """Fit gradient-boosted trees on labelled urls (1: unwanted).

    At most ``max_urls`` different urls are used, those with the smallest hash.
    Null urls and labels are left out; where nothing is left, the model finds no
    url unwanted.  Suffix shares are smoothed towards the
    overall share, and a url's own label is left out of the share it is
    described with.
    """
    sample = stored(labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label"))
              .na.drop().dropDuplicates(["url"]).orderBy(F.xxhash64("url"), "url").limit(max_urls)
              .withColumn("suffix", suffix_of(F.col("url"))))
    share = sample.agg(F.avg("label")).first()[0]
    weight = 20
    sums = sample.groupBy("suffix").agg(F.sum("label").alias("bad"), F.count("*").cast("double").alias("n"))
    if share is None:
        return UrlModel(None, sums, 0.0)
    described = (sample.join(F.broadcast(sums), "suffix")
                 .select("label", *(c.alias(n) for n, c in lexical_features(F.col("url")).items()),
                         ((F.col("bad") - F.col("label") + weight * share) / (F.col("n") - 1 + weight)).alias("suffix_share"),
                         (F.col("n") - 1).alias("suffix_urls")))
    fitted = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, seed=7).fit(_assembled(described))
    suffixes = sums.select("suffix", ((F.col("bad") + weight * share) / (F.col("n") + weight)).alias("suffix_share"),
                           F.col("n").alias("suffix_urls"))
    return UrlModel(fitted, suffixes, share)


def judge_urls(urls: DataFrame, rules: Iterable[Rule], model: UrlModel, threshold: float = 0.5,
               url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``unwanted`` and ``verdict`` (block or allow).

    The longest rule that fits decides; the model decides the rest.  A null url
    or one without ``://`` has an empty host and path and fits no rule.
    """
    scored = model.score(urls.select(F.struct("*").alias("url_row"), F.col(url_col).alias("url")))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    found = scored.select("url_row", "unwanted", host.alias("host"), path.alias("path"), rule_for(host, path, rules).alias("found"))
    added = {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("found.site"), "unwanted": F.col("unwanted"),
        "verdict": F.coalesce("found.verdict", F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")),
    }
    return found.select(*(F.col(f"url_row.`{c}`") for c in urls.columns if c not in added), *(c.alias(n) for n, c in added.items()))
