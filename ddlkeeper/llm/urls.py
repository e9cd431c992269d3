"""Allow or block URLs: the longest fitting host rule, else boosted trees on lexical features."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)

#: Most labelled URLs that the trees are fitted on; more are thinned evenly by hash.
TRAINING_ROWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio",
            "entropy", "n_params", "query_length", "suffix_block_share", "suffix_log_count"]


def split_url(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` and ``path``; both are empty where the URL is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(
        F.col(url), "(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def apply_rules(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Adds ``rule`` (host and path of the longest rule that fits, else null) and ``rule_verdict``."""
    out = rule = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col(
            "path").startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        out = F.when(fits, F.lit(r.verdict)).otherwise(out)
    return pages.withColumns({"rule": rule, "rule_verdict": out})


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    terms = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(
        c == "", 0.0).otherwise(-share(c) * F.log2(share(c))))
    return F.when(n == 0, 0.0).otherwise(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))


def features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Lexical features of each URL, and block statistics of its host's last label among labelled URLs."""
    text = F.coalesce(F.col(url), F.lit(""))
    count = lambda c, x: (F.length(c) - F.length(F.translate(c, x, ""))).cast("double")
    query = F.regexp_extract(text, "\\?([^#]*)", 1)
    known = pages.withColumns({
        "url_length": F.length(text).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_labels": count(F.col("host"), "."),
        "hyphens": count(F.col("host"), "-"),
        "depth": count(F.col("path"), "/"),
        "digit_ratio": F.coalesce(F.try_divide(count(text, "0123456789"), F.length(text)),
                                  F.lit(0.0)),
        "entropy": _entropy(text),
        "n_params": F.when(query == "", 0.0).otherwise(count(query, "&") + 1),
        "query_length": F.length(query).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })
    # One row a suffix; Spark broadcasts it only below its size threshold.
    suffixes = known.filter(F.col("rule_verdict").isNotNull()).groupBy("suffix").agg(
        F.count("*").alias("seen"), F.count_if(F.col("rule_verdict") == "block").alias("blocked"))
    seen, blocked = (F.coalesce(F.col(c), F.lit(0)) for c in ("seen", "blocked"))
    return known.join(suffixes, "suffix", "left").withColumns({
        "suffix_block_share": (blocked + 1) / (seen + 2), "suffix_log_count": F.log1p(seen),
    }).drop("seen", "blocked", "suffix")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, key: str = "page_id",
               url: str = "url", training_rows: int = TRAINING_ROWS, trees: int = 10,
               depth: int = 4, default: str = "allow") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    URLs that a rule fits are the labelled ones: they keep the rule's verdict
    and train gradient-boosted trees, which judge the others.  When the rules
    label no URL, or all alike, the others get that label or ``default``.
    Only ``key`` and ``url`` are read; null URLs are judged as empty ones.
    """
    named = apply_rules(split_url(pages.select(F.col(key), F.col(url).alias("url"))), rules)
    known = features(named)
    counts = {r["rule_verdict"]: r["n"] for r in named.filter("rule_verdict is not null")
              .groupBy("rule_verdict").agg(F.count("*").alias("n")).collect()}
    shown = [key, "host", "path", "rule"]
    if len(counts) < 2:
        other = next(iter(counts), default)
        return known.select(*shown, F.coalesce("rule_verdict", F.lit(other)).alias("verdict"),
                            F.lit(float(other == "block")).alias("block_score"))
    share = min(1.0, training_rows / sum(counts.values()))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled = known.filter(F.col("rule_verdict").isNotNull() & (
        F.pmod(F.xxhash64(F.col(key), F.col("url")), F.lit(1 << 30)) < int(share * (1 << 30))))
    model = GBTClassifier(
        featuresCol="features", labelCol="blocked", maxIter=trees, maxDepth=depth, seed=7,
    ).fit(vectors.transform(labelled).select(
        "features", (F.col("rule_verdict") == "block").cast("double").alias("blocked")))
    judged = model.transform(vectors.transform(known))
    return judged.select(*shown, F.coalesce("rule_verdict", F.when(
        F.col("prediction") == 1.0, "block").otherwise("allow")).alias("verdict"),
        F.col("prediction").alias("block_score"))
