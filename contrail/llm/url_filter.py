"""Block and allow lists for URLs, matched through hashed host and path expressions.

Every URL is expanded into the combinations of its host suffixes (`a.b.org`, `b.org`,
`org`) and path folders (`/`, `/en/`, ...).  The SHA-256 digest of each expression is
joined with the rules on its first 32 bits, which keeps the join keys short; the full
digest and the rule's whole path then confirm a hit.  The longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

#: (host, path, action).  A rule covers its host, all subdomains, and paths that start with its path.
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to its last `/`, or empty."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _expressions(host: Column, path: Column, most_labels: int, most_slashes: int) -> Column:
    """Host suffixes of up to `most_labels` labels, each with every path folder of up to `most_slashes` slashes."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    parts = F.split(path, "/")
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_slashes))),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(folders, lambda f: F.struct(h.alias("host"), f.alias("folder")))))


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row's URL: its columns in `pages` plus `host`, `path`, `rule` and `verdict`.

    `rules` has the columns host, path and action (`allow` or `block`).  Of equally long
    matching rules the last by (rule text, action) wins, so `block` beats `allow` for the same rule.
    Rules with a null are ignored.  A null URL, or one without `://`, has an empty host and path,
    fits no rule and gets `default`; so does a URL that no rule fits.  Repeated rows stay repeated.
    Columns of `pages` named host, path, rule or verdict are replaced.
    """
    known = rules.select("host", "path", "action").dropna()
    depth = known.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    keyed = known.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "action",
        _digest(F.col("host"), _folder(F.col("path"))).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, 8))

    judged = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    expanded = (
        judged.where(F.col("host") != "").select("host", "path").distinct()
        .select("host", "path", F.explode(
            _expressions(F.col("host"), F.col("path"), depth[0] or 0, depth[1] or 0)).alias("part"))
        .withColumn("digest", _digest(F.col("part.host"), F.col("part.folder")))
        .withColumn("prefix", F.substring("digest", 1, 8))
    )
    rule = F.concat("rule_host", "rule_path")
    verdicts = (
        expanded.join(keyed, "prefix")
        .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), F.col("action"))).alias("best"))
        .select("host", "path", "best.rule", F.col("best.action").alias("verdict"))
    )
    return judged.join(verdicts, ["host", "path"], "left").select(
        *[judged[c] for c in judged.columns], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, action string")
    return filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
