"""Judge URLs by host and path rules: expand, join on short hash prefixes, confirm by full digest.

Only DataFrame expressions are used.  A URL is expanded into every host suffix
(at label borders) with every path prefix as long as some rule's path, so that
finding its rules is an equi-join and never a comparison of each URL with each
rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, ``A`` to ``Z`` lower-cased; else empty."""
    return F.translate(F.regexp_extract(_known(url), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_known(url), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _known(url: str | Column) -> Column:
    return F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``(key, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains of it where the URL's path starts with the rule's path.  The
    longest fitting rule (host and path together) wins; of equally long ones the
    longer host wins, then ``block`` over ``allow``.  ``rule`` is that rule's
    host and path, or null if none fits; the verdict is then ``default``.  Null
    URLs and URLs without ``://`` have an empty host and path and fit no rule.
    Rules with a null host, path or verdict are ignored, and so are other
    columns of both tables.  Each distinct host and path is judged once, however
    many pages share it.
    """
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("rule_verdict"))
             .dropna().withColumn("digest", F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)))
    # Distinct path lengths number at most the longest rule path; only they are needed as prefixes.
    lengths = sorted(row[0] for row in rules.select(F.length("rule_path")).distinct().collect())
    judged = pages.select(F.col(key), host_of(url).alias("host"), path_of(url).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*(F.lit(n) for n in lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expanded = (judged.select("host", "path").where("host <> ''").distinct()
                .withColumn("suffix", F.explode(suffixes))
                .withColumn("prefix", F.explode(prefixes))
                .withColumn("full", F.sha2(F.concat_ws("\n", "suffix", F.expr("substring(path, 1, prefix)")), 256))
                .select("host", "path", "full", F.substring("full", 1, 8).alias("short")))
    fitting = (expanded.join(rules.withColumn("short", F.substring("digest", 1, 8)), "short").where("full = digest")
               .groupBy("host", "path")
               .agg(F.max(F.struct(
                   (F.length("rule_host") + F.length("rule_path")).alias("chars"), F.length("rule_host").alias("host_chars"),
                   (F.col("rule_verdict") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"),
                   "rule_verdict")).alias("best")))
    return (judged.join(fitting, ["host", "path"], "left")
            .select(key, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
