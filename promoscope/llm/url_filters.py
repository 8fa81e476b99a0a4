"""Blocking of web captures by a list of hosts and paths that changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)"
PATH = r"^[a-z][a-z0-9+.\-]*://[^/?#]*(/[^?#]*)"


def validity(entries: DataFrame) -> DataFrame:
    """(rule, since, until): the days on which each rule of ``entries(rule, day, listed)``
    is in force, the last day not included; NULL ``until`` means to this day.

    An entry with ``listed`` true puts the rule on the list, false takes it off.
    If both happen on one day the rule is on. Repeated entries count once and
    entries with a NULL are ignored. A rule has one row a day at most before
    its entries are put in order, however often it is repeated.
    """
    days = (entries.where("rule is not null and day is not null and listed is not null")
            .groupBy(F.lower("rule").alias("rule"), F.to_date("day").alias("since")).agg(F.max("listed").alias("listed")))
    by_day = Window.partitionBy("rule").orderBy("since")
    turns = days.withColumn("was", F.lag("listed", 1, False).over(by_day)).where("listed <> was")
    return turns.withColumn("until", F.lead("since").over(by_day)).where("listed").select("rule", "since", "until")


def rules_for(url: Column) -> Column:
    """All rules that would cover a URL: its host, each parent domain, and the
    host with each leading part of the path."""
    url = F.lower(url)
    labels = F.split(F.regexp_extract(url, HOST, 1), r"\.")
    parts = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda part: part != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.concat_ws("/", F.array_join(labels, "."), F.slice(parts, F.lit(1), i + 1)))
    return F.array_distinct(F.filter(F.concat(domains, paths), lambda rule: rule != ""))


def evaluate(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures(url, fetched_at, ...)`` with ``blocked`` and ``blocked_by``.

    A capture is blocked if a rule that covers its URL was in force on the day of
    ``fetched_at``; ``blocked_by`` is the longest such rule (of equally long ones
    the first in alphabetical order). Every row comes back with its other
    columns. A NULL or malformed URL and a NULL time are never blocked.

    Rules are joined to distinct URLs, so a site with very many captures of one
    page counts once there.
    """
    urls = captures.select(F.col("url").alias("__url")).where("url is not null").distinct()
    covered = (urls.select("__url", F.explode(rules_for(F.col("__url"))).alias("rule")).join(validity(entries), "rule")
               .groupBy("__url").agg(F.collect_list(F.struct("since", "until", "rule")).alias("__spans")))
    day = F.to_date("fetched_at")
    active = F.filter("__spans", lambda s: (s["since"] <= day) & (s["until"].isNull() | (day < s["until"])))
    best = F.array_min(F.transform(active, lambda s: F.struct((-F.length(s["rule"])).alias("size"), s["rule"].alias("rule"))))
    kept = [c for c in captures.columns if c not in ("blocked", "blocked_by")]
    return (captures.select(*kept).join(covered, F.col("url") == F.col("__url"), "left")
            .withColumn("blocked_by", best["rule"]).select(*kept, F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by"))
