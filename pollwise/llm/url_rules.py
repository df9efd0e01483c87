"""Allow and block rules for URLs, applied by a sort-merge range join.

With its labels reversed (``com.example.``) a host and all its subdomains form one interval of sorted
keys. Hosts and rules are sorted together and swept once. The sweep keeps a stack of active rules, one
level for each number of labels; a rule leaves it when the sweep passes the end of its interval.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.frames import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _levels(rules: DataFrame) -> list[int]:
    """The different numbers of labels that rule keys have, at most 127 in valid host names."""
    return sorted(row[0] for row in rules.select("depth").distinct().collect())


def _sweep(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Give each distinct host key the rules whose intervals it lies in: (key, active).

    Keys are dealt by range. A range begins with the rules that are still active from earlier ones:
    those whose key is a prefix of the range's first key.
    """
    both = hosts.select("key", F.lit(None).cast("array<struct<rule: string, path: string, action: string>>").alias("here"))
    both = both.unionByName(rules.select("key", "here")).repartitionByRange("key").withColumn("part", F.spark_partition_id())
    dealt = saved(both)
    labels = F.split("first", r"\.")
    first = dealt.groupBy("part").agg(F.min("key").alias("first"))
    prefixes = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    earlier = first.select("part", "first", F.explode(prefixes).alias("key")).where("key != first").join(rules.select("key", "here"), "key")
    swept = dealt.unionByName(earlier.select("key", "here", "part"))

    so_far = Window.partitionBy("part").orderBy("key", F.col("here").isNull())
    opened = F.struct("key", "here")
    depth = F.size(F.split("key", r"\.")) - 1
    levels = [(F.last(F.when(F.col("here").isNotNull() & (depth == n), opened), ignorenulls=True).over(so_far), f"level_{n}") for n in _levels(rules)]
    swept = swept.select("key", "here", *(level.alias(name) for level, name in levels)).where("here is null")
    active = [F.when(F.startswith("key", F.col(f"{name}.key")), F.col(f"{name}.here")) for _, name in levels]
    none = F.array().cast("array<struct<rule: string, path: string, action: string>>")
    return swept.select("key", F.concat(none, *(F.coalesce(x, none) for x in active)).alias("active"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has the columns host, path and action (`block` or `allow`). A rule fits its host and
    all subdomains, if the URL's path starts with the rule's path. The longest is the one with the most
    characters in host and path; of equal rules with different actions, `block` wins. Returns
    (page_id, host, path, rule, verdict), one row for each input row; without a rule ``rule`` is null
    and the verdict is ``default``. URLs that are null or have no ``://`` have an empty host and path,
    which no rule fits. Rules without a host are ignored, null paths count as empty. Repeated rows get
    equal results; other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    path = F.coalesce("path", F.lit(""))
    one = F.struct(F.concat("host", path).alias("rule"), path.alias("path"), F.col("action").alias("action"))
    known = rules.where("host != ''").withColumn("host", F.translate("host", _UPPER, _LOWER))
    known = known.groupBy(host_key(F.col("host")).alias("key")).agg(F.collect_set(one).alias("here"))
    known = saved(known.withColumn("depth", F.size(F.split("key", r"\.")) - 1))

    active = _sweep(urls.select("key").where("host != ''").distinct(), known)
    active = active.where("size(active) > 0")
    judged = urls.join(active, "key", "left")
    fits = F.filter("active", lambda rule: F.startswith("path", rule["path"]))

    def better(best: Column, rule: Column) -> Column:
        longer = (F.length(rule["rule"]) > F.length(best["rule"])) | (rule["rule"] == best["rule"]) & (rule["action"] == "block")
        return F.when(best.isNull() | longer, rule).otherwise(best)

    nothing = F.lit(None).cast("struct<rule: string, path: string, action: string>")
    judged = judged.withColumn("best", F.aggregate(fits, nothing, better))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))
