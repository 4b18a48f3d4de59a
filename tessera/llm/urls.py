"""Judge URLs by rules on host and path.

A URL is expanded into host-suffix and path-prefix expressions.  They are
looked up by a short prefix of their digest, which keeps the join key small;
the full digests then confirm each hit, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that the join compares.
PREFIX = 8


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty if nothing."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if nothing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def labels_in(host: Column) -> Column:
    """Number of dot-separated labels."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages`` (page_id, url), one row for each of its rows.

    ``rules`` holds ``host, path, verdict`` (block or allow).  A rule fits its
    host and all subdomains, if the URL's path starts with the rule's path.
    The rule with the most characters wins, then the one with the longer host;
    if one host and path both block and allow, they block.  ``rule`` is null
    and ``verdict`` is ``otherwise`` where no rule fits.  A null URL, or one
    without ``://``, has an empty host and path.  Rules with a null are left out.
    """
    rules = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.max("verdict").alias("rule_verdict"))
        .withColumn("digest", F.sha2(F.concat("rule_host", "rule_path"), 256))
    )
    # only expressions as long as some rule can match: one shape per number of labels and path length in use
    shapes = rules.select(labels_in(F.col("rule_host")).alias("labels"), F.length("rule_path").alias("letters")).distinct().collect()
    kind = "array<struct<labels: int, letters: int>>"
    listed = F.from_json(F.lit("[" + ",".join(f'{{"labels":{s.labels},"letters":{s.letters}}}' for s in shapes) + "]"), kind)

    places = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    expressions = (
        places.select("host", "path").distinct()  # a URL that fills a third of the table is looked up once
        .withColumn("shape", F.explode(listed))
        .filter((labels_in(F.col("host")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.letters")))
        .select(
            "host", "path",
            F.sha2(F.concat(
                F.expr("substring_index(host, '.', -shape.labels)"), F.expr("substring(path, 1, shape.letters)")
            ), 256).alias("found"),
        )
    )
    short = lambda digest: F.substring(digest, 1, PREFIX)
    size = F.length("rule_host") + F.length("rule_path")
    judged = (
        expressions.join(rules, short(F.col("found")) == short(F.col("digest")))
        .filter(F.col("found") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max_by(
            F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")),
            F.struct(size, F.length("rule_host")),
        ).alias("best"))
    )
    return places.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
