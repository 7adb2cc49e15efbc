"""Allow and block verdicts for page addresses.

Site rules name a host and a path; the longest that fits decides. Addresses without one are held
against pattern rules. Running every regular expression on every address would cost rules times
pages, so each pattern is filed under the rarest of the literal tokens that it needs; an
address looks up its own tokens and only the patterns found there run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host with path, and the verdict; a host stands for its subdomains too.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Regular expressions over the lower-case address, and literals that every matching address holds as whole tokens.
PATTERN_RULES = [
    (r"://([^/?#]*[.])?cheap-pills[.]", ["cheap", "pills"]),
    (r"://([^/?#]*[.])?spam-farm[.]", ["spam", "farm"]),
    (r"://([^/?#]*[.-])?casino[.-]", ["casino"]),
    (r"://([^/?#]*[.-])?free-money[.-]", ["free", "money"]),
    (r"://([^/?#]*[.-])?adult[.-]", ["adult"]),
    (r"[?&]affiliate=\d+", ["affiliate"]),
    (r"/wp-login[.]php", ["wp", "login"]),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, with A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest site rule that fits, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, rest = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith("." + site)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def matching_patterns(urls: DataFrame, patterns: list[tuple[str, list[str]]]) -> DataFrame:
    """(url, pattern) for each distinct address of `urls` that a pattern fits; of several, the first in text order."""
    rules = urls.sparkSession.createDataFrame(patterns, "pattern string, literals array<string>")
    needed = rules.select(F.explode("literals").alias("token")).distinct()
    tokens = urls.select("url", F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("token")).join(needed, "token")
    times = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("times"))
    filed = (
        rules.select("pattern", F.explode("literals").alias("token"))
        .join(times, "token", "left")
        .groupBy("pattern")
        .agg(F.min(F.struct(F.coalesce("times", F.lit(0)), "token")).getField("token").alias("token"))
    )
    return tokens.join(filed, "token").where(F.expr("lower(url) rlike pattern")).groupBy("url").agg(F.min("pattern").alias("pattern"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, patterns: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Per page: page_id, host, path, rule (the site rule or null), verdict, pattern (that blocked it or null).

    A null address or one without :// has an empty host and path, fits no rule and is allowed.
    Repeated pages each give a row; an empty table gives an empty result.
    """
    rules, patterns = SITE_RULES if rules is None else rules, PATTERN_RULES if patterns is None else patterns
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", site_rule(F.col("host"), F.col("path"), rules))
    if patterns:
        judged = judged.join(matching_patterns(judged.where("rule is null and url is not null").select("url"), patterns), "url", "left")
    else:
        judged = judged.withColumn("pattern", F.lit(None).cast("string"))
    verdict = F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.when(F.col("rule").isNull(), F.col("pattern")).alias("pattern"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for the address of every page."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
