"""Judging web captures by the URL lists that held when they were fetched.

List entries are added and taken off over time. Their dated changes become
intervals of validity, and each capture is joined to the entries whose interval
holds its time of fetching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, entry, since, until) while an entry was listed; ``until`` is NULL while it still is.

    ``changes`` has list, entry, changed_at and listed. Changes without an entry
    or a time are left out; of several at one time, one that lists wins.
    """
    dated = changes.where("entry is not null and changed_at is not null")
    dated = dated.groupBy("list", F.lower("entry").alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("list", "entry").orderBy("changed_at"))
    return dated.select("list", "entry", F.col("changed_at").alias("since"), until.alias("until"), "listed").where("listed").drop("listed")


def url_entries(url: Column) -> Column:
    """What a URL may be listed as: its host, each parent domain, and its host with each leading part of the path."""
    bare = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?|[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/:]*)", 1))
    labels, folders = F.split(host, "[.]"), F.filter(F.split(F.regexp_replace(bare, r"^[^/]*/?", ""), "/"), lambda x: x != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(folders, F.lit(1), i + 1), "/"))))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """page_id, fetched_at, lists (names of the lists that held the URL at that time) and blocked.

    One row for each page_id and fetched_at of ``captures`` (page_id, url,
    fetched_at). A missing URL or time is on no list.
    """
    keys = captures.select("page_id", "fetched_at", F.explode_outer(url_entries(F.col("url"))).alias("entry"))
    valid = validity_intervals(changes)
    held = (keys["entry"] == valid["entry"]) & (keys["fetched_at"] >= valid["since"])
    held = held & (valid["until"].isNull() | (keys["fetched_at"] < valid["until"]))
    found = keys.join(valid, held, "left").groupBy("page_id", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return found.withColumn("blocked", F.size("lists") > 0)
