"""Allow or block URLs by a list of hosts and paths.

A rule ``(host, path, action)`` covers its host and all subdomains, for URLs whose path
starts with the rule's path; the longest rule wins. The forms of a URL that a rule could
name (its host cut to some labels, its path cut to some length) are looked up in a blocked
Bloom filter of the listed forms first. Only possible hits go on to the exact hash join,
which removes the false ones. The work per URL so depends on the shapes of the rules, not
on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.bloom import BloomFilter

#: Up to this many rules are sent to every task; more are joined by a shuffle.
BROADCAST_RULES = 50_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row (columns of these names
    are replaced). ``rule`` is the text of the deciding rule, null if none fits; such URLs
    get ``default``. Of two rules for the same host and path, ``block`` wins.

    Each distinct URL is judged once. Rules with a null host, path or action are ignored.
    """
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL AND action IS NOT NULL").groupBy(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length")).agg(
        F.max("action").alias("action"), F.first(F.size(F.split("host", r"\.")).alias("labels")).alias("labels"),
        F.first(F.length("path")).alias("path_length"))
    # Labels of a host and lengths of a path are bounded by the lengths of URLs.
    shapes = listed.groupBy("labels", "path_length").count().collect()
    known = BloomFilter(listed.select(F.xxhash64("rule").alias("key")), "key", sum(s["count"] for s in shapes))
    if sum(s["count"] for s in shapes) <= BROADCAST_RULES:
        listed = F.broadcast(listed)

    forms = [F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["path_length"])) for s in shapes]
    urls = pages.select(F.col(url_col).alias("url")).where("url IS NOT NULL").distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hits = (urls.select("url", "host", F.explode(F.array_distinct(F.array(*forms)) if forms else F.array().cast("array<string>")).alias("form"))
            .where(known.may_hold(F.xxhash64("form"))))
    exact = hits.join(listed, (F.col("form") == F.col("rule")) & (
        (F.col("host") == F.substring("form", 1, F.col("host_length")))
        | F.endswith("host", F.concat(F.lit("."), F.expr("substring(form, 1, host_length)")))))
    best = exact.groupBy("url").agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "action")).alias("best")).select(
        F.col("url").alias("judged_url"), "best.rule", "best.action")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*[F.col(c) for c in kept]).alias("row"), F.col(url_col).alias("url"))
    return rows.join(best, F.col("url") == F.col("judged_url"), "left").select(
        *[F.col("row").getField(c).alias(c) for c in kept], url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"), "rule", F.coalesce("action", F.lit(default)).alias("verdict"))


#: Rules of the page filter: host, path, action.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def pages_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the page rules on every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, action string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
