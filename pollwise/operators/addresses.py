"""How often the ordered rules for web addresses apply to pages.

Rules and pages meet on equal keys. A page's host stands for itself and every domain above it, and its path for
each prefix as long as one that the rules of that domain use. So no page is compared with rules it can't match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANY_SITE = "*"


def _site(domain: Column) -> Column:
    """A key for a domain, apart from the key of rules that fit every domain."""
    return F.concat(F.lit("="), F.lower(domain))


def page_addresses(pages: DataFrame) -> DataFrame:
    """The distinct hosts (lower case, without user and port) and paths of the pages, with their number of pages.

    URLs that are NULL or have no ``://`` have no address. An empty path is ``/``.
    """
    rest = F.expr("substring(url, locate('://', url) + 3)")
    server = F.regexp_extract(rest, "^[^/?#]*", 0)
    host = F.regexp_replace(F.regexp_replace(server, "^(?s:.*)@", ""), r":[0-9]*\z", "")
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    found = pages.where(F.contains("url", F.lit("://"))).select(F.lower(host).alias("host"), F.when(path == "", "/").otherwise(path).alias("path"))
    return found.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))


def url_rule_hits(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, how many pages it matches and how many it decides.

    A rule matches the pages of its domain and subdomains whose path starts with its prefix; NULL fits
    everything. The matching rule with the lowest id decides a page. Rules that match nothing keep 0.
    """
    rules = rules.dropDuplicates(["rule_id"]).select(
        "rule_id", "action", F.coalesce(_site(F.col("domain")), F.lit(ANY_SITE)).alias("site"), F.coalesce("path_prefix", F.lit("")).alias("prefix")
    )
    # Of rules with the same condition, only the first can decide.
    conditions = rules.groupBy("site", "prefix").agg(F.min("rule_id").alias("rule_id"))
    lengths = conditions.groupBy("site").agg(F.collect_set(F.length("prefix")).alias("lengths"))

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: _site(F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    matches = (
        page_addresses(pages)
        .select("*", F.explode(F.concat(F.array(F.lit(ANY_SITE)), domains)).alias("site"))
        .join(lengths, "site")
        .select("host", "path", "n", "site", F.explode("lengths").alias("length"))
        .where(F.length("path") >= F.col("length"))
        .withColumn("prefix", F.substring("path", F.lit(1), F.col("length")))
        .join(conditions, ["site", "prefix"])
    )
    matched = matches.groupBy("site", "prefix").agg(F.sum("n").alias("n_matched"))
    decided = matches.groupBy("host", "path", "n").agg(F.min("rule_id").alias("rule_id")).groupBy("rule_id").agg(F.sum("n").alias("n_decided"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_matched", "n_decided")]
    return rules.join(matched, ["site", "prefix"], "left").join(decided, "rule_id", "left").select("rule_id", "action", *counts)
