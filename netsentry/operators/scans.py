"""Port-scan detection over connection records.

Three detectors share one key layout (30-second bucket, conntype, host,
scantype, port_class):

* ``semiconn``/``source``: half-open connections per source; one record alerts.
* ``allconn``/``source``: probe-like connections per source, above a threshold.
* ``allconn``/``direct``: probe-like connections per internal target, above a threshold.

Counting combines map-side before the shuffle, so a scanner that floods one
key shrinks to one partial count per task.  Records are attached to alerts
afterwards by joining the keyed records with the (much smaller) alert table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsentry.functions import epoch_seconds, flag_to_int, floor_to, is_private_ipv4, scan_bucket
from netsentry.operators.common import dedup_records
from netsentry.sources.feed_sql import epoch_seconds_sql, jflag, jlong, jstr, nullif_empty, record_ctes

# JSON fields the detectors read.
SCAN_FIELDS = [
    "Time", "Conn.Sip", "Conn.Dip", "Conn.Dport", "ConnTime.Start", "ConnTime.End",
    "ServSt.FlowUp", "ServSt.FlowDown", "ServSt.PktUp", "Tcp.Handshake12", "Tcp.Handshake23",
]

# Destination ports whose scans count as 'internal'; every other port is 'external'.
INTERNAL_PORTS = [80, 443, 6, 17]
# Alert thresholds per 30-second bucket: 20 and 5 connections per second.
INTERNAL_THRESHOLD = 600
EXTERNAL_THRESHOLD = 150
# Probe-like: shorter than this many seconds, or fewer bytes each way, or fewer packets up.
PROBE_MAX_DURATION = 1
PROBE_MAX_BYTES = 200
PROBE_MAX_PACKETS = 5

SCAN_KEY = ["bucket", "conntype", "host", "scantype", "port_class"]
RECORD_POS = ["kafka_partition", "kafka_offset", "line_no"]


def scan_reject_reason(rec):
    """Why the scan job rejects a parsed record, or NULL when it is accepted."""
    return (F.when(rec["Time"].isNull(), F.lit("missing Time"))
            .when(rec["ConnTime"]["Start"].isNull(), F.lit("missing ConnTime.Start"))
            .when(rec["ConnTime"]["End"].isNull(), F.lit("missing ConnTime.End")))


def candidate_fields(records: DataFrame, extra=()) -> DataFrame:
    """The fields the detectors use, for each parsed record.

    ``extra`` columns (expressions over ``rec``) are carried along, so a job
    can keep the flat record of each candidate from the same parse.
    """
    rec = F.col("rec")
    sst = rec["ServSt"]
    return records.select(
        "topic", *RECORD_POS,
        epoch_seconds(rec["Time"]).alias("t"),
        epoch_seconds(rec["ConnTime"]["Start"]).alias("start"),
        epoch_seconds(rec["ConnTime"]["End"]).alias("end"),
        F.nullif(rec["Conn"]["Sip"], F.lit("")).alias("sip"),
        rec["Conn"]["Dip"].alias("dip"),
        rec["Conn"]["Dport"].alias("dport"),
        F.coalesce(flag_to_int(rec["Tcp"]["Handshake12"]), F.lit(0)).alias("hs12"),
        F.coalesce(flag_to_int(rec["Tcp"]["Handshake23"]), F.lit(0)).alias("hs23"),
        F.coalesce(sst["FlowUp"], F.lit(0)).alias("sst_flup"),
        F.coalesce(sst["FlowDown"], F.lit(0)).alias("sst_fld"),
        F.coalesce(sst["PktUp"], F.lit(0)).alias("sst_pktup"),
        *extra,
    )


def scan_candidates(records: DataFrame) -> DataFrame:
    """Accepted records with a private IPv4 destination, with the fields the detectors use."""
    accepted = records.filter(scan_reject_reason(F.col("rec")).isNull())
    return dedup_records(candidate_fields(accepted).filter(is_private_ipv4(F.col("dip"))))


def is_keyed():
    """True for candidates that feed at least one detector."""
    return (_half_open() & F.col("sip").isNotNull()) | _probe_like()


def _half_open():
    return (F.col("hs12") == 1) & (F.col("hs23") == 0)


def _probe_like():
    return ((F.col("end") - F.col("start") < F.lit(PROBE_MAX_DURATION))
            | ((F.col("sst_flup") < F.lit(PROBE_MAX_BYTES)) & (F.col("sst_fld") < F.lit(PROBE_MAX_BYTES)))
            | (F.col("sst_pktup") < F.lit(PROBE_MAX_PACKETS)))


def internal_targets(cands: DataFrame) -> DataFrame:
    """Position and destination of each candidate (private IPv4 destination)."""
    return cands.select(*RECORD_POS, "dip")


def half_open_connections(cands: DataFrame) -> DataFrame:
    """Records that completed handshake step 1 but not step 2 (missing flags are 0)."""
    return cands.filter(_half_open()).select(*RECORD_POS, "sip")


def probe_like_connections(cands: DataFrame) -> DataFrame:
    """Very short or very small connections; no protocol or handshake test applies."""
    return (cands.filter(_probe_like())
            .select(*RECORD_POS, (F.col("end") - F.col("start")).alias("duration")))


def scan_key_rows(cands: DataFrame, internal_ports=INTERNAL_PORTS, extra=()) -> DataFrame:
    """One row per (record, detector it feeds), with the record's time, source and target.

    Source detectors need a non-empty source address.  ``extra`` columns are carried along.
    """
    sip_ok = F.col("sip").isNotNull()
    keys = F.filter(
        F.array(
            F.when(_half_open() & sip_ok, F.struct(F.lit("semiconn").alias("conntype"),
                                                   F.lit("source").alias("scantype"), F.col("sip").alias("host"))),
            F.when(_probe_like() & sip_ok, F.struct(F.lit("allconn").alias("conntype"),
                                                    F.lit("source").alias("scantype"), F.col("sip").alias("host"))),
            F.when(_probe_like(), F.struct(F.lit("allconn").alias("conntype"),
                                           F.lit("direct").alias("scantype"), F.col("dip").alias("host"))),
        ),
        lambda k: k.isNotNull(),
    )
    port_class = F.when(F.col("dport").isin(list(internal_ports)), F.lit("internal")).otherwise(F.lit("external"))
    return cands.select(
        *RECORD_POS, "t", "sip", "dip", "dport", *extra,
        scan_bucket(F.col("t")).alias("bucket"), port_class.alias("port_class"),
        F.explode(keys).alias("k"),
    ).select(*RECORD_POS, "bucket", "k.conntype", "k.host", "k.scantype", "port_class",
             "t", "sip", "dip", "dport", *extra)


def scan_keys(key_rows: DataFrame) -> DataFrame:
    """The key columns of the keyed rows."""
    return key_rows.select(*RECORD_POS, "bucket", "conntype", "host", "scantype", "port_class")


def scan_alert_id(*cols):
    """A stable 64-bit id from the five key values."""
    return F.xxhash64(*cols)


def alert_limit(internal_threshold: int = INTERNAL_THRESHOLD, external_threshold: int = EXTERNAL_THRESHOLD):
    """The hits a group may have without an alert: none if half-open, else by port class."""
    return (F.when(F.col("conntype") == "semiconn", F.lit(0))
            .when(F.col("port_class") == "internal", F.lit(internal_threshold))
            .otherwise(F.lit(external_threshold)))


def scan_alerts(key_rows: DataFrame, internal_threshold: int = INTERNAL_THRESHOLD,
                external_threshold: int = EXTERNAL_THRESHOLD) -> DataFrame:
    """Alerts of all three detectors, with hits and a stable alert id.

    Half-open groups alert at any count; probe-like groups when hits exceed the
    threshold of their port class.
    """
    counts = key_rows.groupBy(*SCAN_KEY).agg(F.count(F.lit(1)).alias("hits"))
    return (counts.filter(F.col("hits") > alert_limit(internal_threshold, external_threshold))
            .select(scan_alert_id(*[F.col(c) for c in SCAN_KEY]).alias("alert_id"), *SCAN_KEY, "hits"))


def _detector(key_rows: DataFrame, conntype: str, scantype: str, **thresholds) -> DataFrame:
    rows = key_rows.filter((F.col("conntype") == conntype) & (F.col("scantype") == scantype))
    return scan_alerts(rows, **thresholds).select(*SCAN_KEY, "hits")


def scan_half_open(key_rows: DataFrame) -> DataFrame:
    """Half-open alerts per source, bucket and port class; any count alerts."""
    return _detector(key_rows, "semiconn", "source")


def scan_by_source(key_rows: DataFrame, **thresholds) -> DataFrame:
    """Probe-like bursts per source above the port-class threshold."""
    return _detector(key_rows, "allconn", "source", **thresholds)


def scan_by_target(key_rows: DataFrame, **thresholds) -> DataFrame:
    """Probe-like bursts per internal target above the port-class threshold."""
    return _detector(key_rows, "allconn", "direct", **thresholds)


def alerted_rows(key_rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Keyed records of the groups that alerted, each with its alert id.

    The alert table is small next to the keyed records; adaptive execution
    broadcasts it when its measured size allows and otherwise splits the
    partitions of hot keys.
    """
    return key_rows.join(alerts.select(*SCAN_KEY, "alert_id"), SCAN_KEY, "inner")


def scan_evidence(key_rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every counted record behind each alert (a record behind two alerts appears twice)."""
    return alerted_rows(key_rows, alerts).select(
        "alert_id", F.col("conntype").alias("alert_type"), *RECORD_POS,
        F.col("t").alias("xdr_time"), F.col("sip").alias("conn_sip"), F.col("dip").alias("conn_dip"))


def scan_groups(key_rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each alerting group with the list of its records' positions.

    The list of a group lives in one row, as the alert writer receives it;
    partial lists are built map-side before the shuffle.
    """
    rows = key_rows.join(alerts.select(*SCAN_KEY), SCAN_KEY, "left_semi")
    return rows.groupBy(*SCAN_KEY).agg(
        F.collect_list(F.struct(*[F.col(c) for c in RECORD_POS])).alias("records"))


def scan_campaigns(alerts: DataFrame, gap: int = 60) -> DataFrame:
    """Runs of alerts of one (conntype, host, scantype, port_class) at most ``gap`` seconds apart.

    Each window partition holds one host's alerts (at most one per bucket).
    """
    series = ["conntype", "host", "scantype", "port_class"]
    w = Window.partitionBy(*series).orderBy("bucket")
    starts = alerts.withColumn(
        "new_run",
        F.when(F.col("bucket") - F.lag("bucket").over(w) <= F.lit(gap), F.lit(0)).otherwise(F.lit(1)))
    runs = starts.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*series, "run").agg(
        F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket"),
        F.count(F.lit(1)).alias("buckets"), F.sum("hits").alias("hits"),
    ).select(*series, "first_bucket", "last_bucket", "buckets", "hits")


def scan_fanout_approx(key_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per scanning source and hour: probe-like records and estimated distinct targets and ports.

    HyperLogLog++ sketches merge map-side, so a flooding source costs one
    sketch per task.
    """
    rows = key_rows.filter((F.col("conntype") == "allconn") & (F.col("scantype") == "source"))
    return (rows.withColumn("hour", floor_to(F.col("bucket"), 3600))
            .groupBy("host", "hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("dip", rsd).alias("hosts"),
                 F.approx_count_distinct("dport", rsd).alias("ports")))


def merge_scan_alerts(state: DataFrame, alerts: DataFrame) -> DataFrame:
    """Stored alerts extended with new ones: hits add up per key; stored ids never change.

    A key keeps the smallest stored id; a key seen only now takes the new id.
    A stored NULL port class is its own key (grouping treats NULLs as equal,
    and new alerts always carry a port class).
    """
    stored = state.select("alert_id", *SCAN_KEY, "hits", F.lit(True).alias("stored"))
    new = alerts.select("alert_id", *SCAN_KEY, "hits", F.lit(False).alias("stored"))
    return stored.unionByName(new).groupBy(*SCAN_KEY).agg(
        F.coalesce(F.min(F.when(F.col("stored"), F.col("alert_id"))), F.min("alert_id")).alias("alert_id"),
        F.sum("hits").alias("hits"),
    ).select("alert_id", *SCAN_KEY, "hits")


# --- reference SQL (DuckDB) ----------------------------------------------------

def private_sql(ip: str) -> str:
    o = [f"TRY_CAST(string_split({ip}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    valid = f"regexp_full_match(coalesce({ip}, ''), '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')"
    in_range = " AND ".join(f"{x} <= 255" for x in o)
    return (f"({valid} AND {in_range} AND ({o[0]} = 10 OR ({o[0]} = 172 AND {o[1]} BETWEEN 16 AND 31) "
            f"OR ({o[0]} = 192 AND {o[1]} = 168)))")


def scan_ctes(p: str = "") -> str:
    """CTEs ``{p}c`` (candidates), ``{p}k`` (keyed rows) and ``{p}a`` (alerts without ids)."""
    return f"""{record_ctes('xdr_feed', ['xdr'], p)},
{p}c0 AS (
  SELECT kafka_partition, kafka_offset, line_no,
         {epoch_seconds_sql(jlong('Time'))} AS t,
         {epoch_seconds_sql(jlong('ConnTime.Start'))} AS start,
         {epoch_seconds_sql(jlong('ConnTime.End'))} AS "end",
         {nullif_empty(jstr('Conn.Sip'))} AS sip, {jstr('Conn.Dip')} AS dip, {jlong('Conn.Dport')} AS dport,
         coalesce({jflag('Tcp.Handshake12')}, 0) AS hs12, coalesce({jflag('Tcp.Handshake23')}, 0) AS hs23,
         coalesce({jlong('ServSt.FlowUp')}, 0) AS sst_flup, coalesce({jlong('ServSt.FlowDown')}, 0) AS sst_fld,
         coalesce({jlong('ServSt.PktUp')}, 0) AS sst_pktup
  FROM {p}recs),
{p}c AS (SELECT *, t - (t % 60) + CASE WHEN t % 60 > 30 THEN 30 ELSE 0 END AS bucket,
             CASE WHEN dport IN ({', '.join(map(str, INTERNAL_PORTS))}) THEN 'internal' ELSE 'external' END AS port_class,
             (hs12 = 1 AND hs23 = 0) AS half_open,
             ("end" - start < {PROBE_MAX_DURATION} OR (sst_flup < {PROBE_MAX_BYTES} AND sst_fld < {PROBE_MAX_BYTES}) OR sst_pktup < {PROBE_MAX_PACKETS}) AS probe
      FROM {p}c0 WHERE t IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL AND {private_sql('dip')}),
{p}k AS (
  SELECT kafka_partition, kafka_offset, line_no, bucket, 'semiconn' AS conntype, sip AS host,
         'source' AS scantype, port_class, t, sip, dip, dport FROM {p}c WHERE half_open AND sip IS NOT NULL
  UNION ALL
  SELECT kafka_partition, kafka_offset, line_no, bucket, 'allconn', sip, 'source', port_class, t, sip, dip, dport
  FROM {p}c WHERE probe AND sip IS NOT NULL
  UNION ALL
  SELECT kafka_partition, kafka_offset, line_no, bucket, 'allconn', dip, 'direct', port_class, t, sip, dip, dport
  FROM {p}c WHERE probe),
{p}a AS (
  SELECT bucket, conntype, host, scantype, port_class, COUNT(*) AS hits FROM {p}k GROUP BY ALL
  HAVING COUNT(*) > CASE WHEN conntype = 'semiconn' THEN 0 WHEN port_class = 'internal' THEN {INTERNAL_THRESHOLD}
                        ELSE {EXTERNAL_THRESHOLD} END)"""


_SCAN_CTE = "WITH " + scan_ctes()

INTERNAL_TARGETS_SQL = f"{_SCAN_CTE}\nSELECT kafka_partition, kafka_offset, line_no, dip FROM c"
HALF_OPEN_CONNECTIONS_SQL = f"{_SCAN_CTE}\nSELECT kafka_partition, kafka_offset, line_no, sip FROM c WHERE half_open"
PROBE_LIKE_CONNECTIONS_SQL = (f"{_SCAN_CTE}\nSELECT kafka_partition, kafka_offset, line_no, \"end\" - start AS duration "
                              f"FROM c WHERE probe")
SCAN_KEYS_SQL = (f"{_SCAN_CTE}\nSELECT kafka_partition, kafka_offset, line_no, bucket, conntype, host, scantype, "
                 f"port_class FROM k")
SCAN_HALF_OPEN_SQL = f"{_SCAN_CTE}\nSELECT bucket, conntype, host, scantype, port_class, hits FROM a WHERE conntype = 'semiconn'"
SCAN_BY_SOURCE_SQL = (f"{_SCAN_CTE}\nSELECT bucket, conntype, host, scantype, port_class, hits FROM a "
                      f"WHERE conntype = 'allconn' AND scantype = 'source'")
SCAN_BY_TARGET_SQL = (f"{_SCAN_CTE}\nSELECT bucket, conntype, host, scantype, port_class, hits FROM a "
                      f"WHERE conntype = 'allconn' AND scantype = 'direct'")
SCAN_ALERTS_KEYS_SQL = f"{_SCAN_CTE}\nSELECT bucket, conntype, host, scantype, port_class, hits FROM a"
SCAN_EVIDENCE_KEYS_SQL = f"""{_SCAN_CTE}
SELECT k.conntype AS alert_type, k.kafka_partition, k.kafka_offset, k.line_no, k.t AS xdr_time,
       k.sip AS conn_sip, k.dip AS conn_dip
FROM k JOIN a USING (bucket, conntype, host, scantype, port_class)"""
SCAN_CAMPAIGNS_SQL = f"""{_SCAN_CTE},
s AS (SELECT *, CASE WHEN bucket - lag(bucket) OVER w <= 60 THEN 0 ELSE 1 END AS new_run FROM a
      WINDOW w AS (PARTITION BY conntype, host, scantype, port_class ORDER BY bucket)),
r AS (SELECT *, SUM(new_run) OVER (PARTITION BY conntype, host, scantype, port_class ORDER BY bucket
                                   ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT conntype, host, scantype, port_class, MIN(bucket) AS first_bucket, MAX(bucket) AS last_bucket,
       COUNT(*) AS buckets, CAST(SUM(hits) AS BIGINT) AS hits
FROM r GROUP BY conntype, host, scantype, port_class, run"""
MERGE_SCAN_ALERTS_KEYS_SQL = f"""{_SCAN_CTE},
u AS (SELECT alert_id, bucket, conntype, host, scantype, port_class, hits, TRUE AS stored FROM scan_alert_state
      UNION ALL SELECT NULL, bucket, conntype, host, scantype, port_class, hits, FALSE FROM a)
SELECT MIN(CASE WHEN stored THEN alert_id END) AS stored_id, bucket, conntype, host, scantype, port_class,
       CAST(SUM(hits) AS BIGINT) AS hits
FROM u GROUP BY bucket, conntype, host, scantype, port_class"""
