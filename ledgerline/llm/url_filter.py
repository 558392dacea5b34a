"""Filter web captures by dated URL lists, as the lists stood when each page was fetched.

A list is a history of entries added and removed. Each entry's history becomes validity
intervals, and a capture is blocked if one of them covers its fetch time for its host, one of
the host's parent domains, or its address without the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_keys(url: Column) -> Column:
    """What a list entry may say to match a URL: the host, its parent domains, and host/path.

    Case, scheme, user, port, ``www.``, a final slash, query and fragment don't count. Text
    without ``//`` is read as host/path. NULL and blank URLs have no keys.
    """
    plain = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    plain = F.regexp_replace(F.regexp_replace(plain, r"^[^/@]*@", ""), r"^www\.", "")
    host = F.regexp_replace(F.regexp_extract(plain, r"^[^/]*", 0), r":\d*$|\.$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"/.*$", 0), r"/+$", "")
    labels = F.split(host, r"\.")
    # A top-level domain alone is no key.
    parents = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    keys = F.concat(parents, F.when(path != "", F.array(F.concat(host, path))).otherwise(F.array().cast("array<string>")))
    return F.when(host != "", F.array_distinct(keys)).otherwise(F.array().cast("array<string>"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals: list_name, key, valid_from, valid_to.

    ``changes`` has list_name, entry, changed_at and listed (true: added, false: removed).
    An entry is active from its addition until just before its next removal; without one,
    valid_to is NULL. Of changes at the same time, an addition wins. Changes with a NULL
    entry, time or state are ignored.
    """
    keys = url_keys(F.col("entry"))
    states = (
        changes.select("list_name", F.element_at(keys, F.when(F.size(keys) == 0, None).otherwise(F.lit(1))).alias("host"), keys.alias("keys"), "changed_at", "listed")
        .withColumn("path_key", F.try_element_at("keys", F.lit(-1)))
        .withColumn("key", F.when(F.contains("path_key", F.lit("/")), F.col("path_key")).otherwise(F.col("host")))
        .where(F.col("key").isNotNull() & F.col("changed_at").isNotNull() & F.col("listed").isNotNull())
        .groupBy("list_name", "key", "changed_at")
        .agg(F.max("listed").alias("listed"))
    )
    history = Window.partitionBy("list_name", "key").orderBy("changed_at")
    turns = states.withColumn("before", F.lag("listed", 1, False).over(history)).where(
        F.col("listed") != F.col("before")
    )
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed")
        .select("list_name", "key", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def match_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the list entries active when it was fetched.

    ``captures`` needs url and fetched_at. Returns one row per capture: ``capture`` (a struct
    of its columns), ``blocked``, and ``matches``, the sorted "list: key" of all active
    entries that match. A capture without URL or fetch time matches nothing.

    An entry that was never removed stays active, also for captures later than the last change.
    Repeated captures are judged alike, repeated changes count once, and without changes nothing
    is blocked. An empty table of captures gives an empty result.

    The as-of join has one row per interval, however long it lasts. It joins by key, so Spark can
    split it when one host is hot.
    """
    active = validity_intervals(changes)
    rows = captures.select(
        F.struct("*").alias("capture"), F.col("url").alias("url"), F.col("fetched_at").alias("at"),
    )
    # Distinct lookups first: a hot host fetched a million times is looked up per distinct time.
    asked = rows.select(F.explode(url_keys(F.col("url"))).alias("key"), "url", "at").where("at is not null").distinct()
    in_time = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    hits = (
        asked.join(active, (asked["key"] == active["key"]) & in_time)
        .groupBy("url", "at")
        .agg(F.sort_array(F.collect_set(F.concat_ws(": ", "list_name", active["key"]))).alias("matches"))
    )
    joined = rows.join(hits, (rows["url"] == hits["url"]) & (rows["at"] == hits["at"]), "left")
    return joined.select(
        "capture",
        F.col("matches").isNotNull().alias("blocked"),
        F.coalesce("matches", F.array().cast("array<string>")).alias("matches"),
    )
