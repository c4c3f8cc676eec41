"""Allow or block URLs by rules on hosts, their subdomains and path prefixes.

Every URL expands into the expressions a rule for it could have: each suffix of its host with
each prefix of its path.  A short hash prefix finds the few rules that may match, the full digest
confirms them, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.llm.line_dedup import LOWER, UPPER
from sensorscope.sources.tables import read_table

#: (verdict, host, path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
NO_RULE = "allow"
HASH_PREFIX_DIGITS = 8
ADDED = ("host", "path", "rule", "verdict")


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: str, path: str) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = NO_RULE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``verdict``, ``host`` and ``path``.  The longest rule wins, then the one with the
    longer host, then a block.  URLs that no rule fits, null and malformed ones included, get
    ``default`` and a null rule; an empty table stays empty.  Equal URLs are judged once, so neither repeated pages nor a host
    that holds a third of them makes one task long; every page row comes back.
    Columns of these four names that the pages already have are replaced.
    """
    url = F.col(f"`{url_col}`")
    keyed = rules.select(
        F.col("verdict").alias("rule_verdict"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"),
        _digest("host", "path").alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, HASH_PREFIX_DIGITS))
    # a rule only equals a path's prefix of its own length and a host's suffix of its own number of labels; there are few of each
    sizes = rules.select(F.length("path").alias("n"), F.size(F.split("host", "[.]")).alias("k")).distinct().collect()
    lengths, labels = (sorted({r[c] for r in sizes}) for c in ("n", "k"))

    places = pages.select(host_of(url).alias("host"), path_of(url).alias("path")).distinct()
    prefixes = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    suffixes = F.filter(F.array(*map(F.lit, labels)).cast("array<int>"), lambda k: k <= F.size("labels"))
    expressions = places.withColumn("labels", F.split("host", "[.]")).withColumn("n", F.explode(prefixes))
    expressions = expressions.withColumn("k", F.explode(suffixes)).select(
        "host", "path", F.array_join(F.slice("labels", -F.col("k"), F.col("k")), ".").alias("suffix"),
        F.expr("left(path, n)").alias("prefix"),
    )
    expressions = expressions.select("host", "path", _digest("suffix", "prefix").alias("digest"))
    expressions = expressions.withColumn("short", F.substring("digest", 1, HASH_PREFIX_DIGITS))
    fits = expressions.join(keyed, "short").where("digest = rule_digest")
    order = (F.length("rule"), F.col("host_length"), F.col("rule_verdict") == "block")
    best = fits.groupBy("host", "path").agg(F.max(F.struct(*order, "rule", "rule_verdict")).alias("best"))
    best = best.select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    own = pages.select(host_of(url).alias("host"), path_of(url).alias("path"),
                       *[F.col(f"`{c}`") for c in pages.columns if c not in ADDED])
    return own.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL and the rule behind it."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
