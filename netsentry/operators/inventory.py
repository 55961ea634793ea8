"""What the network offers and resolves: services of internal hosts, and which domain led to which address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsentry.functions import epoch_seconds, flag_to_int, is_private_ipv4, proto_name
from netsentry.functions.text import TCP_PROTO
from netsentry.operators import alerts as al
from netsentry.operators.scans import private_sql
from netsentry.schema import XDR_TOPICS
from netsentry.sources.feed_sql import epoch_seconds_sql, jflag, jlong, jstr, nullif_empty, proto_name_sql, record_ctes
from netsentry.sources.records import WHITE_SPACE, record_text

SERVICE_FIELDS = ["Time", "Conn.Proto", "Conn.Sip", "Conn.Dip", "Conn.Dport", "Tcp.Handshake12", "Tcp.Handshake23",
                  "ConnSt.FlowUp", "ConnSt.FlowDown"]
DNS_FIELDS = ["Time", "Conn.Sip", "Dns.Domain", "Dns.Ip", "Dns.Ips"]


def text_digest() -> Column:
    """Tells records apart by their text, so that one published on two topics counts once."""
    return F.md5(record_text(F.col("line")).cast("binary")).alias("digest")


def seen(rec: Column) -> Column:
    """Epoch second at which the record was made; NULL if missing or 0."""
    return F.nullif(epoch_seconds(rec["Time"]), F.lit(0)).alias("seen")


def service_inventory(records: DataFrame) -> DataFrame:
    """Per internal host, port and protocol that answered: connections, clients, bytes and times.

    A TCP host answered if both handshake steps completed, any other if it sent bytes.
    """
    rec = F.col("rec")
    conn, flow = rec["Conn"], rec["ConnSt"]
    shaken = (flag_to_int(rec["Tcp"]["Handshake12"]) == 1) & (flag_to_int(rec["Tcp"]["Handshake23"]) == 1)
    answered = F.when(conn["Proto"] == TCP_PROTO, shaken).otherwise(flow["FlowDown"] > 0)
    used = records.filter(is_private_ipv4(conn["Dip"]) & conn["Dport"].isNotNull() & answered).select(
        text_digest(), conn["Dip"].alias("host"), conn["Dport"].alias("port"), proto_name(conn["Proto"]).alias("proto"),
        F.nullif(conn["Sip"], F.lit("")).alias("client"), seen(rec),
        (F.coalesce(flow["FlowUp"], F.lit(0)) + F.coalesce(flow["FlowDown"], F.lit(0))).alias("bytes")).distinct()
    return used.groupBy("host", "port", "proto").agg(
        F.count("*").alias("connections"), F.count_distinct("client").alias("clients"), F.sum("bytes").alias("bytes"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def passive_dns(records: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per domain and address it resolved to: lookups, clients, times, and alerts that name the address.

    ``endpoints(src_ip, dest_ip)`` has a row for each alert.
    """
    rec = F.col("rec")
    domain = F.lower(F.regexp_replace(F.btrim(rec["Dns"]["Domain"], F.lit(WHITE_SPACE)), r"\.$", ""))
    addresses = F.concat(F.array(rec["Dns"]["Ip"]), F.coalesce(rec["Dns"]["Ips"], F.array().cast("array<string>")))
    named = F.array_distinct(F.filter(addresses, lambda ip: ip != ""))
    lookups = (records.select(text_digest(), domain.alias("domain"), named.alias("addresses"),
                              F.nullif(rec["Conn"]["Sip"], F.lit("")).alias("client"), seen(rec))
               .filter((F.col("domain") != "") & (F.size("addresses") > 0)).distinct())
    history = (lookups.withColumn("address", F.explode("addresses")).groupBy("domain", "address")
               .agg(F.count("*").alias("lookups"), F.count_distinct("client").alias("clients"),
                    F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))
    alerts = (endpoints.select(F.explode(F.array_distinct(F.array("src_ip", "dest_ip"))).alias("address"))
              .groupBy("address").agg(F.count("*").alias("alerts")))
    return history.join(alerts, "address", "left").select(
        "domain", "address", "lookups", "clients", "first_seen", "last_seen", F.coalesce("alerts", F.lit(0)).alias("alerts"))


# --- reference SQL (DuckDB) ----------------------------------------------------

_RECORDS_SQL = f"WITH {record_ctes('xdr_feed', XDR_TOPICS)}, once AS (SELECT DISTINCT j FROM recs)"
_SEEN_SQL = f"nullif({epoch_seconds_sql(jlong('Time'))}, 0)"

SERVICE_INVENTORY_SQL = f"""{_RECORDS_SQL}
SELECT {jstr('Conn.Dip')} AS host, {jlong('Conn.Dport')} AS port, {proto_name_sql(jlong('Conn.Proto'))} AS proto,
       count(*) AS connections, count(DISTINCT {nullif_empty(jstr('Conn.Sip'))}) AS clients,
       CAST(sum(coalesce({jlong('ConnSt.FlowUp')}, 0) + coalesce({jlong('ConnSt.FlowDown')}, 0)) AS BIGINT) AS bytes,
       min({_SEEN_SQL}) AS first_seen, max({_SEEN_SQL}) AS last_seen
FROM once WHERE {private_sql(jstr('Conn.Dip'))} AND {jlong('Conn.Dport')} IS NOT NULL
  AND CASE WHEN {jlong('Conn.Proto')} = 6 THEN {jflag('Tcp.Handshake12')} = 1 AND {jflag('Tcp.Handshake23')} = 1
           ELSE {jlong('ConnSt.FlowDown')} > 0 END
GROUP BY 1, 2, 3"""

PASSIVE_DNS_SQL = f"""{_RECORDS_SQL},
d AS (SELECT j, lower(regexp_replace(regexp_replace({jstr('Dns.Domain')}, '^\\s+|\\s+$', '', 'g'), '\\.$', '')) AS domain FROM once),
a AS (SELECT DISTINCT j, domain, unnest(list_append(json_extract_string(j, '$.Dns.Ips[*]'), {jstr('Dns.Ip')})) AS address
      FROM d WHERE domain <> ''),
ends AS (SELECT src_ip, dest_ip FROM ({al.IDS_ALERTS_SQL}) UNION ALL SELECT src_ip, dest_ip FROM ({al.VDS_ALERTS_SQL})
         UNION ALL SELECT src_ip, dest_ip FROM ({al.WAF_ALERTS_SQL})),
h AS (SELECT domain, address, count(*) AS lookups, count(DISTINCT {nullif_empty(jstr('Conn.Sip'))}) AS clients,
             min({_SEEN_SQL}) AS first_seen, max({_SEEN_SQL}) AS last_seen FROM a WHERE address <> '' GROUP BY 1, 2)
SELECT h.*, (SELECT count(*) FROM ends WHERE src_ip = address OR dest_ip = address) AS alerts FROM h"""
