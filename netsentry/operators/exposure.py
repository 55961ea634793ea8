"""How far an infection can have spread: the earliest time at which each host was exposed.

Contacts pass exposure on in order of time.  They are cut into slices of time
of about equal size, and each slice is followed through in one go, so a chain
costs a round only where it goes on in another slice.  Rounds go on until no
host is reached earlier, and visit only slices that hold a host just reached.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsentry.functions import epoch_seconds, is_private_ipv4
from netsentry.operators.alerts import alert_reject_reason
from netsentry.session import saved

# JSON fields that contacts and first alerts are made of.
CONTACT_FIELDS = ["Conn.Sip", "Conn.Dip", "ConnTime.Start"]
ALERT_FIELDS = ["Time", "Conn.Dip"]
SLICE_CONTACTS = 1_000_000


def internal_contacts(records: DataFrame) -> DataFrame:
    """(a, b, start) once for each pair of different internal hosts and second in which they connected."""
    rec = F.col("rec")
    ends = records.select(rec["Conn"]["Sip"].alias("sip"), rec["Conn"]["Dip"].alias("dip"),
                          epoch_seconds(rec["ConnTime"]["Start"]).alias("start"))
    inside = is_private_ipv4(F.col("sip")) & is_private_ipv4(F.col("dip"))
    return (ends.filter(inside & (F.col("sip") != F.col("dip")) & (F.col("start") != 0))
            .select(F.least("sip", "dip").alias("a"), F.greatest("sip", "dip").alias("b"), "start").distinct())


def first_alerts(records: DataFrame) -> DataFrame:
    """(host, first_alert) for each internal host that a virus alert names as its target."""
    rec = F.col("rec")
    hits = records.filter(alert_reject_reason(rec).isNull()).select(
        rec["Conn"]["Dip"].alias("host"), epoch_seconds(rec["Time"]).alias("time"))
    return (hits.filter(is_private_ipv4(F.col("host")) & F.col("time").isNotNull())
            .groupBy("host").agg(F.min("time").alias("first_alert")))


def follow(contacts: pd.DataFrame, exposed: dict[str, int]) -> dict[str, int]:
    """The hosts that ``exposed`` ones reach earlier than known, over contacts of one slice."""
    known, reached = dict(exposed), {}
    for start, together in contacts.sort_values("start").groupby("start"):
        # Contacts of the same second can follow each other in any order.
        links: dict[str, list[str]] = {}
        for a, b in zip(together["a"], together["b"]):
            links.setdefault(a, []).append(b)
            links.setdefault(b, []).append(a)
        spreading = [host for host in links if known.get(host, start + 1) <= start]
        while spreading:
            for host in links[spreading.pop()]:
                if known.get(host, start + 1) > start:
                    known[host] = reached[host] = start
                    spreading.append(host)
    return reached


def exposure_spread(contacts: DataFrame, seeds: DataFrame, slice_contacts: int = SLICE_CONTACTS) -> DataFrame:
    """Every host that is a seed or that a chain of later contacts leads to, with its earliest exposure.

    ``contacts(a, b, start)`` carry exposure both ways, ``seeds(host,
    first_alert)`` are exposed from the start.  ``first_alert`` is null for
    hosts that were only reached.
    """
    contacts, seeds = saved(contacts, "contacts"), saved(seeds, "seeds")
    slices = contacts.count() // slice_contacts + 1
    timed = saved(contacts.repartitionByRange(slices, "start").withColumn("slice", F.spark_partition_id()), "slices")
    present = saved(timed.select("slice", F.explode(F.array("a", "b")).alias("host"), "start")
                    .groupBy("slice", "host").agg(F.max("start").alias("last")), "hosts")

    def spread(_, contacts: pd.DataFrame, exposed: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(follow(contacts, dict(zip(exposed["host"], exposed["at"]))).items(), columns=["host", "at"])

    state = seeds.select("host", F.col("first_alert").alias("at"))
    news = state
    while not news.isEmpty():
        reachable = F.col("at") <= F.col("last")
        visit = present.join(news, "host").filter(reachable).select("slice").distinct()
        exposed = present.join(state, "host").filter(reachable).join(visit, "slice", "left_semi").select("slice", "host", "at")
        found = (timed.join(visit, "slice", "left_semi").groupBy("slice").cogroup(exposed.groupBy("slice"))
                 .applyInPandas(spread, "host string, at bigint"))
        earliest = found.groupBy("host").agg(F.min("at").alias("at"))
        news = saved(earliest.join(state.withColumnRenamed("at", "known"), "host", "left")
                     .filter(F.col("known").isNull() | (F.col("at") < F.col("known"))).select("host", "at"), "news")
        state = saved(state.unionByName(news).groupBy("host").agg(F.min("at").alias("at")), "exposed")
    return state.join(seeds, "host", "left").select("host", F.col("at").alias("exposed_at"), "first_alert")
