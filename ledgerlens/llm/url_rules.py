"""Allow and block rules for URLs, found by hashed host-suffix and path-prefix expressions.

A rule names a host, which covers its subdomains, and the start of a path. Each URL is
expanded into every host suffix joined with every path prefix that a rule could name. The
expressions meet the rules in an equi-join on a short hash prefix; the full digest then
confirms the match, and the longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of the digest that the join compares.
_SHORT = 8


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules given as ``(verdict, "host/path start")`` pairs."""
    return spark.createDataFrame(list(rules), "verdict string, rule string")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict``.

    The longest rule that fits wins; of equally long ones, the one with the longer host, and
    of the same rule given twice, ``block``. A page that no rule fits gets ``default`` and a
    NULL rule, as does a NULL URL or one without ``://``, whose host and path are empty.
    Repeated pages give repeated rows; an empty table gives an empty result.
    """
    listed = rules.select("rule", "verdict", F.sha2("rule", 256).alias("rule_digest"),
                          F.length(F.substring_index("rule", "/", 1)).alias("host_length"))
    listed = listed.withColumn("rule_short", F.substring("rule_digest", 1, _SHORT))
    # As many numbers as the rules have different path lengths, whatever the number of pages.
    lengths = [r[0] for r in listed.select(F.length("rule") - F.col("host_length")).distinct().collect()]
    read = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))

    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring(F.col("path"), 1, n)) for n in lengths)),
                        lambda p: p.isNotNull())
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    # Each different address is judged once, however many pages carry it.
    expanded = (read.select("host", "path").distinct()
                .select("host", "path", F.explode(expressions).alias("expression"))
                .withColumn("digest", F.sha2("expression", 256)))
    matched = expanded.join(listed, (F.substring("digest", 1, _SHORT) == F.col("rule_short"))
                            & (F.col("digest") == F.col("rule_digest")))
    winner = F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule"))
    decided = matched.groupBy("host", "path").agg(winner.alias("won"))
    return (read.join(decided, ["host", "path"], "left")
            .select(F.col("key").alias(key), "host", "path", F.col("won.rule").alias("rule"),
                    F.coalesce("won.verdict", F.lit(default)).alias("verdict")))
