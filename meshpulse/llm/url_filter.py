"""URL filtering: explicit rules first, boosted trees on lexical features for the rest.

The URLs that a rule decides are the labelled ones; the trees learn from them
and judge the URLs that no rule fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse.llm.frames import boxed, pin, unboxed

#: The trees are fitted on about this many labelled URLs at most.
TRAINING_URLS = 20_000
#: A URL without a rule is blocked only above this probability: the rules cover few kinds of sites.
BLOCK_ABOVE = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits as ``text, verdict``, or NULL."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Length, depth, digit ratio, entropy and parameter counts of a URL."""
    chars = F.length(url)
    share = lambda c: (chars - F.length(F.replace(url, c, F.lit("")))) / chars
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: F.when(
        F.length(c) > 0, total - share(c) * F.log2(share(c))).otherwise(total))
    count = lambda text, kept: F.length(F.regexp_replace(text, f"[^{kept}]", ""))
    return {
        "length": chars,
        "host_length": F.length(host),
        "labels": count(host, "."),
        "depth": count(path, "/"),
        "digit_ratio": count(url, "0-9") / F.greatest(chars, F.lit(1)),
        "hyphens": count(host, "-"),
        "entropy": F.coalesce(entropy, F.lit(0.0)),
        "parameters": count(url, "&") + F.when(url.contains("?"), 1).otherwise(0),
    }


def judge_urls(pages: DataFrame, rules: list[UrlRule] = SITE_RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    ``pages`` needs a ``url`` column; others are carried along, and one named
    like a result column is replaced. A NULL url, or one without ``://``, has an
    empty host and path, fits no rule and is judged by the trees as an empty
    text. ``block_probability`` is NULL where a rule decides. When the labelled
    URLs are all of one kind, that kind is the verdict for the rest; without
    any, everything else is allowed.
    """
    url = F.coalesce(F.col("row.url"), F.lit(""))
    parsed = boxed(pages).select("row", url_host(url).alias("host"), url_path(url).alias("path"), url.alias("url"))
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    described = ruled.select("row", "host", "path", "rule", F.substring_index("host", ".", -1).alias("suffix"), *[
        c.cast("double").alias(name) for name, c in features.items()])

    block = (F.col("rule.verdict") == "block").cast("double")
    counts = dict(ruled.where("rule IS NOT NULL").groupBy("rule.verdict").count().collect())
    labelled = sum(counts.values())
    if len(counts) < 2:
        only = next(iter(counts), "allow")
        return _verdicts(ruled, pages.columns, F.lit(only), F.lit(float(only == "block")))
    share = F.pmod(F.xxhash64("row.url"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, training_urls / labelled))
    sample = pin(described.where(F.col("rule").isNotNull() & share).select("suffix", block.alias("label"), *features))
    prior = counts["block"] / labelled
    # Over all labelled URLs: a sample lacks rare suffixes.
    suffixes = pin(described.where("rule IS NOT NULL").groupBy(F.col("suffix").alias("known")).agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_count"), ((F.sum(block) + prior) / (F.count(F.lit(1)) + 1)).alias("suffix_blocked")))

    def assembled(df: DataFrame) -> DataFrame:
        known = df.join(suffixes, df.suffix == F.col("known"), "left").fillna({"suffix_count": 0.0, "suffix_blocked": prior})
        return VectorAssembler(inputCols=[*features, "suffix_count", "suffix_blocked"], outputCol="features").transform(known)

    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(assembled(sample).select("features", "label"))
    scored = trees.transform(assembled(described)).withColumn("p", vector_to_array("probability")[1])
    return _verdicts(scored, pages.columns, F.when(F.col("p") > BLOCK_ABOVE, "block").otherwise("allow"), F.col("p"))


def _verdicts(df: DataFrame, columns: list[str], otherwise: Column, probability: Column) -> DataFrame:
    return unboxed(df, columns, {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("rule.text"),
        "verdict": F.coalesce("rule.verdict", otherwise),
        "block_probability": F.when(F.col("rule").isNull(), probability),
    })


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_probability")
