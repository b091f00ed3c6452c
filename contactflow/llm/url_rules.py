"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL expands into every suffix of its host combined with every prefix of its path that ends
in ``/``, no deeper than the rules themselves go. The expressions meet the rules in an equi-join
on a short hash prefix; the full digest confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# host/path rules with their verdicts. A rule fits its host, all subdomains, and paths below it.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH_PREFIX = 8


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules (``host/path/``, allow or block) as a table of ``rule`` and ``verdict``."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with path prefixes of up to ``folders`` folders."""
    names, parts = F.split(host, r"\.", -1), F.split(path, "/", folders + 2)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), "."))
    prefixes = F.when(
        F.size(parts) > 1,
        F.transform(F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(folders + 1))), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(prefixes, lambda prefix: F.concat(suffix, prefix))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with a column ``url_rule``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule`` (a host, then a path that ends in ``/``) and ``verdict``. The longest
    fitting rule decides, of equally long ones the first in order; without one, ``rule`` is null
    and the verdict is ``default``. A null URL, or one without ``://``, fits no rule. Each URL is
    judged once, however many pages have it.
    """
    digest = F.sha2("rule", 256)
    known = rules.select("rule", "verdict", digest.alias("digest"), F.substring(digest, 1, HASH_PREFIX).alias("short"))
    depth = rules.agg(
        F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))), F.max(F.size(F.split("rule", "/")) - 2)
    ).first()
    labels, folders = depth[0] or 1, depth[1] or 0

    url = F.col(url_column)
    host, path = host_and_path(url)
    urls = pages.select(url.alias("matched_url")).where(F.locate("://", "matched_url") > 0).distinct()
    found_host, found_path = host_and_path(F.col("matched_url"))
    expressions = urls.select("matched_url", F.explode(_expressions(found_host, found_path, labels, folders)).alias("expression"))
    hashed = expressions.withColumn("full", F.sha2("expression", 256)).withColumn("short", F.substring("full", 1, HASH_PREFIX))
    fitting = hashed.join(known, "short").where(F.col("full") == F.col("digest"))
    longest = fitting.groupBy("matched_url").agg(
        F.min(F.struct((-F.length("rule")).alias("order"), "rule", "verdict")).alias("__fit")
    )
    judged = F.struct(
        host.alias("host"), path.alias("path"), F.col("__fit.rule").alias("rule"), F.coalesce("__fit.verdict", F.lit(default)).alias("verdict")
    )
    # The hash as a second join column makes both sides shuffle anew, so that a frequent URL can be split.
    longest = longest.withColumn("url_hash", F.xxhash64("matched_url"))
    same_url = (url == longest["matched_url"]) & (F.xxhash64(url) == longest["url_hash"])
    return pages.join(longest, same_url, "left").select(*[pages[c] for c in pages.columns], judged.alias("url_rule"))
