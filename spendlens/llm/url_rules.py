"""Allow and block rules for URLs, by host and start of the path.

A rule fits its host and all subdomains if the path starts with the rule's;
the longest fitting rule wins.  Hosts are reversed (``com.example.``) and
joined with the path, so that all addresses a rule covers are one interval of
sorted keys, and intervals nest or lie apart.  Keys and interval ends are
sorted together over the cluster.  A sweep over them knows the innermost open
rule: an interval's start puts its rule on the stack, its end brings back the
rule around it.  A slice of the sorted keys starts with the rule left open by
the slices before it.

NULL urls and urls without ``://`` have an empty host and path and fit no rule
with a host.  Repeated urls are judged once.  Repeated rules count once, and
of two that differ only in the verdict, the later in the alphabet (block)
holds.  Without rules every url gets the default verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expr import range_slices

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _with_outer(rules: DataFrame) -> DataFrame:
    """Each rule with the longest other rule whose key starts its own."""
    starts = rules.select(F.col("key").alias("inner"), F.explode(
        F.sequence(F.lit(0), F.length("key") - 1)).alias("n")).select(
            "inner", F.expr("left(inner, n)").alias("key"))
    outer = (starts.join(rules, "key").groupBy("inner")
             .agg(F.max_by("rule", F.length("key")).alias("outer")))
    return rules.join(outer, rules["key"] == outer["inner"], "left").select("key", "rule", "outer")


def innermost_rules(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, rule`` for each of the distinct ``keys`` that a rule covers.

    ``rules`` has a ``key`` and a struct ``rule``.
    """
    nested = _with_outer(rules)
    nothing = F.lit(None).cast(rules.schema["rule"].dataType)
    # ``top`` is a struct of its own, so that "no rule" differs from "no change"
    opened = nested.select(F.col("key").cast("binary").alias("at"), F.lit(0).alias("turn"),
                           F.struct("rule").alias("top"), F.lit(None).cast("string").alias("key"))
    closed = nested.select(F.concat(F.col("key").cast("binary"), F.lit(b"\xff")).alias("at"),
                           F.lit(1), F.struct(F.col("outer").alias("rule")), F.lit(None).cast("string"))
    asked = keys.select(F.col("key").cast("binary").alias("at"), F.lit(2),
                        F.when(F.lit(False), F.struct(nothing.alias("rule"))), F.col("key"))
    # closing an inner interval comes before closing the one around it, as its key is longer
    order = ["at", "turn"]
    slices = range_slices(opened.unionAll(closed).unionAll(asked), order)
    ends = slices.where("top is not null").groupBy("_slice").agg(
        F.max_by("top", F.struct(*order)).alias("last"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (slices.select("_slice").distinct().join(ends, "_slice", "left")
               .withColumn("carried", F.last("last", ignorenulls=True).over(before)).drop("last"))
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = slices.withColumn("top", F.last("top", ignorenulls=True).over(inside)).where("key is not null")
    return (swept.join(carried, "_slice")
            .select("key", F.coalesce("top", "carried")["rule"].alias("rule")).where("rule is not null"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict`` of every page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.
    """
    addressed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                             url_path(F.col(url_col)).alias("path"))
    keyed = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(reversed_host(F.col("host")).alias("domain"), "path", F.struct(
                 (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("rule"))
             .select("domain", F.concat("domain", "path").alias("key"), "rule"))
    labels = F.split(reversed_host(F.col("host")), r"\.")
    # a url is looked up under its host and each parent domain that has rules
    parents = (addressed.select("host", "path").distinct()
               .withColumn("n", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)))
               .withColumn("domain", F.concat(F.array_join(F.slice(labels, F.lit(1), F.col("n")), "."), F.lit(".")))
               .join(keyed.select("domain").distinct(), "domain", "left_semi")
               .select("host", "path", F.concat("domain", "path").alias("key")))
    found = innermost_rules(parents.select("key").distinct(), keyed.select("key", "rule"))
    best = parents.join(found, "key").groupBy("host", "path").agg(F.max("rule").alias("best"))
    return addressed.join(best, ["host", "path"], "left").select(
        "id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
