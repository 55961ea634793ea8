"""Searches over all traffic for what no detector alerted on, and for the connections behind intrusion alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsentry.functions import epoch_seconds, is_private_ipv4
from netsentry.operators import alerts as al
from netsentry.operators.inventory import seen, text_digest
from netsentry.operators.scans import private_sql
from netsentry.schema import VDS_TOPIC, XDR_TOPICS
from netsentry.sources.feed_sql import epoch_seconds_sql, jlong, jobject, jstr, nullif_empty, record_ctes
from netsentry.sources.records import WHITE_SPACE

BEACON_FIELDS = ["Conn.Sip", "Conn.Dip", "Conn.Dport", "ConnTime.Start"]
SWEEP_FIELDS = ["Time", "Conn.Sip", "Http.Host", "Dns.Domain", "Ssl.Server.Cert.CommonName"]
BAD_HOST_FIELDS = ["Conn.Sip", "Conn.Dip", "Http.Host"]
LINK_FIELDS = ["Conn.Sip", "Conn.Dip", "Conn.Sport", "Conn.Dport", "ConnTime.Start"]
MIN_CONTACTS = 10
WINDOW = 3600
SLICE = 6 * 3600
# Stands for a port that need not be equal; no port has this number.
ANY_PORT = -(1 << 62)


# --- beacons -------------------------------------------------------------------

def beaconing_hosts(records: DataFrame, min_contacts: int = MIN_CONTACTS, slice_seconds: int = SLICE) -> DataFrame:
    """Per internal host and outside service: how often and how steadily the host makes contact.

    Contacts count once a second.  They are sorted within slices of time, so a
    busy pair is spread over tasks and a list holds no more than the seconds of
    a slice.  The gaps between contacts are then counted by length: a pair has
    few different lengths, since n of them take at least n * n / 2 seconds.
    """
    rec = F.col("rec")
    pair = ["source", "destination", "port"]
    starts = records.select(
        rec["Conn"]["Sip"].alias("source"), rec["Conn"]["Dip"].alias("destination"), rec["Conn"]["Dport"].alias("port"),
        epoch_seconds(rec["ConnTime"]["Start"]).alias("start"))
    outward = is_private_ipv4(F.col("source")) & ~is_private_ipv4(F.col("destination")) & (F.col("destination") != "")
    slices = (starts.filter(outward & F.col("port").isNotNull() & (F.col("start") != 0))
              .groupBy(*pair, F.floor(F.col("start") / slice_seconds).alias("slice"))
              .agg(F.array_sort(F.collect_set("start")).alias("starts")))
    before = F.lag(F.element_at("starts", -1)).over(Window.partitionBy(*pair).orderBy("slice"))
    # Each contact with the one before it; the first of all has none.
    earlier = F.concat(F.array("before"), F.slice("starts", F.lit(1), F.size("starts") - 1))
    contacts = slices.withColumn("before", before).select(
        *pair, F.inline(F.arrays_zip(F.col("starts").alias("start"), earlier.alias("earlier"))))
    lengths = contacts.groupBy(*pair, (F.col("start") - F.col("earlier")).alias("gap")).agg(
        F.count("*").alias("n"), F.min("start").alias("first"), F.max("start").alias("last"))
    everything = Window.partitionBy(*pair)
    gaps = F.sum(F.when(F.col("gap").isNotNull(), F.col("n")))
    ranked = (lengths.withColumn("gaps", gaps.over(everything))
              .withColumn("upto", gaps.over(everything.orderBy("gap")))
              .withColumn("median_gap", F.min(F.when(2 * F.col("upto") >= F.col("gaps"), F.col("gap"))).over(everything)))
    near = 10 * F.abs(F.col("gap") - F.col("median_gap")) <= F.col("median_gap")
    return (ranked.groupBy(*pair).agg(
        F.sum("n").alias("contacts"), F.min("first").alias("first_start"), F.max("last").alias("last_start"),
        F.first("median_gap").alias("median_gap"),
        (F.sum(F.when(near, F.col("n")).otherwise(0)) / F.first("gaps")).alias("steady"))
        .filter(F.col("contacts") >= min_contacts))


# --- hosts that delivered a virus ------------------------------------------------

def host_name(name: Column) -> Column:
    """A host name without surrounding white space and its closing dot, in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(F.btrim(name, F.lit(WHITE_SPACE)), r"\.$", "")), F.lit(""))


def indicator_sweep(records: DataFrame, virus_records: DataFrame) -> DataFrame:
    """Per client and web host that delivered a virus: the client's contacts with it, and whether it was ever alerted.

    A record names a host that was visited, looked up or certified.  Records are
    counted per host and client before they meet the bad hosts, so a host in
    heavy use costs one row per client there.
    """
    rec = F.col("rec")
    names = F.array_distinct(F.array(host_name(rec["Http"]["Host"]), host_name(rec["Dns"]["Domain"]),
                                     host_name(rec["Ssl"]["Server"]["Cert"]["CommonName"])))
    named = (records.filter(rec["Conn"]["Sip"] != "")
             .select(text_digest(), F.explode(names).alias("host"), rec["Conn"]["Sip"].alias("client"), seen(rec))
             .filter("host is not null").distinct())
    contacts = named.groupBy("host", "client").agg(
        F.count("*").alias("contacts"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    alerts = virus_records.filter(al.alert_reject_reason(rec).isNull())
    bad = alerts.select(host_name(rec["Http"]["Host"]).alias("host")).distinct()
    alerted = (alerts.select(F.explode(F.array(rec["Conn"]["Sip"], rec["Conn"]["Dip"])).alias("client")).distinct()
               .withColumn("alerted", F.lit(True)))
    return (contacts.join(bad, "host", "left_semi").join(alerted, "client", "left")
            .select("host", "client", "contacts", "first_seen", "last_seen", F.coalesce("alerted", F.lit(False)).alias("alerted")))


# --- connections behind intrusion alerts -------------------------------------------

def _port_keys(source: Column, target: Column) -> Column:
    """The four ways to ask for equal ports: none, either or both; a missing port equals nothing."""
    anything = F.lit(ANY_PORT)
    pairs = F.array(*[F.struct(s.alias("sport"), d.alias("dport"))
                      for s in (anything, source) for d in (anything, target)])
    return F.inline(F.filter(pairs, lambda p: p["sport"].isNotNull() & p["dport"].isNotNull()))


def alert_connections(records: DataFrame, alerts: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each intrusion alert the connection it is most likely about, or nulls.

    That is the record between the same addresses, at most ``window`` seconds
    away, with the most equal ports; then the nearest, the earlier and the first
    by position.  Records and alerts are laid out along time for each way that
    ports can be equal, and an alert looks at its neighbours only.  Both count
    once a second there, within slices of time, so no pair of addresses, however
    busy, makes a long list or a join of all with all.
    """
    rec = F.col("rec")
    ends = ["src_ip", "dest_ip"]
    key = [*ends, "sport", "dport"]
    position = F.struct("topic", "kafka_partition", "kafka_offset", "line_no")
    found = (records.select(
        rec["Conn"]["Sip"].alias("src_ip"), rec["Conn"]["Dip"].alias("dest_ip"), rec["Conn"]["Sport"].alias("src_port"),
        rec["Conn"]["Dport"].alias("dest_port"), epoch_seconds(rec["ConnTime"]["Start"]).alias("time"), position.alias("at"))
        .filter((F.col("src_ip") != "") & (F.col("dest_ip") != "") & (F.col("time") != 0))
        .groupBy(*ends, "src_port", "dest_port", "time").agg(F.min("at").alias("at"))
        .join(alerts.select(*ends).distinct(), ends, "left_semi"))
    width = max(window, 1)
    part = F.floor(F.col("time") / width)
    moments = (found.select(*ends, "time", "at", _port_keys(F.col("src_port"), F.col("dest_port")))
               .groupBy(*key, "time").agg(F.min("at").alias("at"))
               .select(*key, "time", F.struct(F.col("time").alias("start"), "at").alias("near"),
                       F.explode(F.array(part - 1, part, part + 1)).alias("part")))
    asked = alerts.select(*al.POSITION, *ends, "time", _port_keys(F.col("src_port"), F.col("dest_port")))
    questions = asked.filter("src_ip is not null and dest_ip is not null").select(*key, "time").distinct()
    line = moments.unionByName(questions.withColumn("part", part), allowMissingColumns=True)
    lane = Window.partitionBy(*key, "part")

    def neighbour(order: Column) -> Column:
        # Of one second, the record comes before the alert in either direction.
        return F.last("near", ignorenulls=True).over(
            lane.orderBy(order, F.col("near").isNull()).rowsBetween(Window.unboundedPreceding, 0))

    equal = F.lit(0)
    for port in ("sport", "dport"):
        equal = equal + F.when(F.col(port) == ANY_PORT, 0).otherwise(1)

    def rated(side: str) -> Column:
        away = F.abs(F.col(side)["start"] - F.col("time"))
        return F.when(away <= window, F.struct((-equal).alias("ports"), away.alias("away"), F.col(side)["start"].alias("start"),
                                               F.col(side)["at"].alias("at")))

    answers = (line.withColumn("earlier", neighbour(F.col("time").asc())).withColumn("later", neighbour(F.col("time").desc()))
               .filter("near is null").select(*key, "time", F.least(rated("earlier"), rated("later")).alias("best")))
    best = (asked.join(answers, [*key, "time"], "left")
            .groupBy(*al.POSITION, "time", *ends).agg(F.min("best").alias("best")))
    at = F.col("best")["at"]
    return best.select(
        *al.POSITION, "time", *ends, at["topic"].alias("xdr_topic"), at["kafka_partition"].alias("xdr_partition"),
        at["kafka_offset"].alias("xdr_offset"), at["line_no"].alias("xdr_line"), F.col("best")["start"].alias("xdr_start"),
        (-F.col("best")["ports"]).alias("equal_ports"))


# --- reference SQL (DuckDB) ----------------------------------------------------

_RECORDS_SQL = f"WITH {record_ctes('xdr_feed', XDR_TOPICS)}"
_START_SQL = epoch_seconds_sql(jlong("ConnTime.Start"))

BEACONING_HOSTS_SQL = f"""{_RECORDS_SQL},
c AS (SELECT DISTINCT {jstr('Conn.Sip')} AS source, {jstr('Conn.Dip')} AS destination, {jlong('Conn.Dport')} AS port,
             {_START_SQL} AS start FROM recs
      WHERE {private_sql(jstr('Conn.Sip'))} AND NOT {private_sql(jstr('Conn.Dip'))} AND {jstr('Conn.Dip')} <> ''
        AND {jlong('Conn.Dport')} IS NOT NULL AND {_START_SQL} <> 0),
g AS (SELECT *, start - lag(start) OVER (PARTITION BY source, destination, port ORDER BY start) AS gap FROM c),
m AS (SELECT source, destination, port, count(*) AS contacts, min(start) AS first_start, max(start) AS last_start,
             quantile_disc(gap, 0.5) AS median_gap FROM g GROUP BY 1, 2, 3 HAVING count(*) >= {MIN_CONTACTS})
SELECT m.*, (SELECT avg(CASE WHEN 10 * abs(gap - median_gap) <= median_gap THEN 1.0 ELSE 0 END) FROM g
             WHERE gap IS NOT NULL AND g.source = m.source AND g.destination = m.destination AND g.port = m.port) AS steady
FROM m"""


def _host_sql(path: str) -> str:
    trimmed = f"regexp_replace({jstr(path)}, '^\\s+|\\s+$', '', 'g')"
    return nullif_empty(f"lower(regexp_replace({trimmed}, '\\.$', ''))")


_SEEN_SQL = f"nullif({epoch_seconds_sql(jlong('Time'))}, 0)"

INDICATOR_SWEEP_SQL = f"""{_RECORDS_SQL}, {record_ctes('alert_feed', [VDS_TOPIC], 'v_')},
virus AS (SELECT {_host_sql('Http.Host')} AS host, {jstr('Conn.Sip')} AS src_ip, {jstr('Conn.Dip')} AS dest_ip
          FROM v_recs WHERE {jobject('Alert')}),
n AS (SELECT DISTINCT j, {jstr('Conn.Sip')} AS client, {_SEEN_SQL} AS seen,
             unnest([{', '.join(_host_sql(p) for p in ('Http.Host', 'Dns.Domain', 'Ssl.Server.Cert.CommonName'))}]) AS host
      FROM recs WHERE {jstr('Conn.Sip')} <> '')
SELECT host, client, count(*) AS contacts, min(seen) AS first_seen, max(seen) AS last_seen,
       client IN (SELECT src_ip FROM virus WHERE src_ip IS NOT NULL UNION SELECT dest_ip FROM virus WHERE dest_ip IS NOT NULL) AS alerted
FROM n WHERE host IN (SELECT host FROM virus WHERE host IS NOT NULL) GROUP BY host, client"""

ALERT_CONNECTIONS_SQL = f"""WITH {record_ctes('xdr_feed', XDR_TOPICS, 'x_')},
a AS ({al.IDS_ALERTS_SQL}),
x AS (SELECT topic, kafka_partition, kafka_offset, line_no, {jstr('Conn.Sip')} AS sip, {jstr('Conn.Dip')} AS dip,
             {jlong('Conn.Sport')} AS sport, {jlong('Conn.Dport')} AS dport, {_START_SQL} AS start FROM x_recs),
p AS (SELECT a.kafka_partition, a.kafka_offset, a.line_no, x.topic AS xdr_topic, x.kafka_partition AS xdr_partition,
             x.kafka_offset AS xdr_offset, x.line_no AS xdr_line, start AS xdr_start,
             coalesce(CAST(sport = src_port AS INT), 0) + coalesce(CAST(dport = dest_port AS INT), 0) AS equal_ports, abs(start - time) AS away
      FROM a JOIN x ON sip = src_ip AND dip = dest_ip AND start <> 0 AND abs(start - time) <= {WINDOW}),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset, line_no
        ORDER BY equal_ports DESC, away, xdr_start, xdr_topic, xdr_partition, xdr_offset, xdr_line) = 1)
SELECT a.kafka_partition, a.kafka_offset, a.line_no, time, src_ip, dest_ip, xdr_topic, xdr_partition, xdr_offset, xdr_line,
       xdr_start, equal_ports FROM a LEFT JOIN b USING (kafka_partition, kafka_offset, line_no)"""
