"""Cross-feed reports for dashboards: daily summary, address profiles, geo and rule counts,
threat summaries and the link between intrusion alerts and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsentry.functions import floor_to


def _day(col):
    return floor_to(col, 86400)


def daily_security_summary(ids: DataFrame, vds: DataFrame, waf: DataFrame, scans: DataFrame,
                           detail: DataFrame) -> DataFrame:
    """One row per UTC day: alerts of each kind, scan alerts and traffic bytes."""
    parts = [
        ids.filter(F.col("time").isNotNull()).select(_day(F.col("time")).alias("day"), F.lit("ids").alias("kind"),
                                                     F.lit(1).cast("bigint").alias("n")),
        vds.filter(F.col("time").isNotNull()).select(_day(F.col("time")).alias("day"), F.lit("vds").alias("kind"),
                                                     F.lit(1).cast("bigint").alias("n")),
        waf.filter(F.col("time").isNotNull()).select(_day(F.col("time")).alias("day"), F.lit("waf").alias("kind"),
                                                     F.lit(1).cast("bigint").alias("n")),
        scans.select(_day(F.col("bucket")).alias("day"), F.lit("scan").alias("kind"),
                     F.lit(1).cast("bigint").alias("n")),
        detail.select(_day(F.col("minute")).alias("day"), F.lit("bytes").alias("kind"),
                      F.col("bytes").cast("bigint").alias("n")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    out = rows.groupBy("day").agg(
        total("ids").alias("ids_alerts"), total("vds").alias("vds_alerts"), total("waf").alias("waf_alerts"),
        total("scan").alias("scan_alerts"), total("bytes").alias("traffic_bytes"))
    nonzero = ((F.col("ids_alerts") != 0) | (F.col("vds_alerts") != 0) | (F.col("waf_alerts") != 0)
               | (F.col("scan_alerts") != 0) | (F.col("traffic_bytes") != 0))
    return out.filter(nonzero)


PROFILE_MEASURES = ["bytes_up", "bytes_down", "scans_as_source", "scans_as_target", "ids_alerts",
                    "vds_alerts", "waf_alerts"]


def ip_threat_profile(detail: DataFrame, scans: DataFrame, ids: DataFrame, vds: DataFrame,
                      waf: DataFrame) -> DataFrame:
    """Per address: bytes sent and received, scans as source and target, alerts as source."""
    def part(df, ip_col, measure, value):
        vals = [F.lit(0).cast("bigint").alias(m) if m != measure else value.cast("bigint").alias(m)
                for m in PROFILE_MEASURES]
        return df.select(F.col(ip_col).alias("ip"), *vals)

    parts = [
        part(detail.filter(F.col("direction") == "up"), "sip", "bytes_up", F.col("bytes")),
        part(detail.filter(F.col("direction") == "down"), "sip", "bytes_down", F.col("bytes")),
        part(scans.filter(F.col("scantype") == "source"), "host", "scans_as_source", F.lit(1)),
        part(scans.filter(F.col("scantype") == "direct"), "host", "scans_as_target", F.lit(1)),
        part(ids, "src_ip", "ids_alerts", F.lit(1)),
        part(vds, "src_ip", "vds_alerts", F.lit(1)),
        part(waf, "src_ip", "waf_alerts", F.lit(1)),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    out = rows.filter(F.col("ip").isNotNull()).groupBy("ip").agg(*[F.sum(m).alias(m) for m in PROFILE_MEASURES])
    nonzero = None
    for m in PROFILE_MEASURES:
        nonzero = (F.col(m) != 0) if nonzero is None else nonzero | (F.col(m) != 0)
    return out.filter(nonzero)


def alert_geo_counts(ids: DataFrame, vds: DataFrame, waf: DataFrame) -> DataFrame:
    """Alerts and distinct source addresses per day, kind and source country."""
    rows = None
    for kind, df in (("ids", ids), ("vds", vds), ("waf", waf)):
        part = df.filter(F.col("time").isNotNull()).select(
            _day(F.col("time")).alias("day"), F.lit(kind).alias("kind"),
            F.col("src_country").alias("country"), "src_ip")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("day", "kind", "country").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("src_ip").alias("sources"))


def waf_rule_hits(waf: DataFrame) -> DataFrame:
    """Per day, rule and attack category: alerts, distinct clients, first and last time."""
    return (waf.filter(F.col("time").isNotNull()).withColumn("day", _day(F.col("time")))
            .groupBy("day", "rule_id", "attack")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("src_ip").alias("clients"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def vds_threat_summary(vds: DataFrame) -> DataFrame:
    """Per threat name: alerts, distinct internal hosts and files, first and last time."""
    return vds.groupBy("threatname").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("dest_ip").alias("hosts"),
        F.count_distinct("app_file").alias("files"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))


def alert_scan_correlation(ids: DataFrame, scans: DataFrame, window: int = 3600) -> DataFrame:
    """IDS alerts paired with source scan alerts of the same address within ``window`` seconds.

    A band join: both sides get a time bin of ``window`` seconds, the scan side
    is repeated into the neighbouring bins, and the equi-join runs on
    (address, bin) with the exact distance test after it.  Each pair is found
    once, and a busy address is split by hour instead of meeting all of its
    scan alerts in one task.
    """
    def bin_of(c):
        return F.floor(c / F.lit(window)).cast("bigint")

    left = (ids.filter(F.col("src_ip").isNotNull() & F.col("time").isNotNull())
            .select("kafka_partition", "kafka_offset", "line_no", "src_ip", "time", "threat_class",
                    bin_of(F.col("time")).alias("bin")))
    right = (scans.filter(F.col("scantype") == "source")
             .select(F.col("host").alias("src_ip"), "conntype", "port_class", "bucket", "hits",
                     F.explode(F.array(*[bin_of(F.col("bucket")) + d for d in (-1, 0, 1)])).alias("bin")))
    return (left.join(right, ["src_ip", "bin"], "inner")
            .filter(F.abs(F.col("bucket") - F.col("time")) <= F.lit(window))
            .select("kafka_partition", "kafka_offset", "line_no", "src_ip", "time", "threat_class",
                    "conntype", "port_class", "bucket", "hits"))


# --- reference SQL (DuckDB) ----------------------------------------------------

def _alert_ctes() -> str:
    from netsentry.operators.alerts import _ids_cte, _vds_cte, _waf_cte

    return f"{_ids_cte('i_')}, {_vds_cte('v_')}, {_waf_cte('w_')}"


def _sql_inputs() -> str:
    from netsentry.operators.scans import scan_ctes
    from netsentry.operators.traffic import detail_ctes

    return f"WITH {_alert_ctes()}, {scan_ctes('s_')}, {detail_ctes('t_')}"


DAILY_SECURITY_SUMMARY_SQL = f"""{_sql_inputs()},
u AS (
  SELECT time - time % 86400 AS day, 'ids' AS kind, 1 AS n FROM i_ids WHERE time IS NOT NULL
  UNION ALL SELECT time - time % 86400, 'vds', 1 FROM v_vds WHERE time IS NOT NULL
  UNION ALL SELECT time - time % 86400, 'waf', 1 FROM w_waf WHERE time IS NOT NULL
  UNION ALL SELECT bucket - bucket % 86400, 'scan', 1 FROM s_a
  UNION ALL SELECT minute - minute % 86400, 'bytes', bytes FROM t_detail),
g AS (
  SELECT day, CAST(coalesce(SUM(n) FILTER (WHERE kind = 'ids'), 0) AS BIGINT) AS ids_alerts,
         CAST(coalesce(SUM(n) FILTER (WHERE kind = 'vds'), 0) AS BIGINT) AS vds_alerts,
         CAST(coalesce(SUM(n) FILTER (WHERE kind = 'waf'), 0) AS BIGINT) AS waf_alerts,
         CAST(coalesce(SUM(n) FILTER (WHERE kind = 'scan'), 0) AS BIGINT) AS scan_alerts,
         CAST(coalesce(SUM(n) FILTER (WHERE kind = 'bytes'), 0) AS BIGINT) AS traffic_bytes
  FROM u GROUP BY day)
SELECT * FROM g WHERE ids_alerts <> 0 OR vds_alerts <> 0 OR waf_alerts <> 0 OR scan_alerts <> 0 OR traffic_bytes <> 0"""

IP_THREAT_PROFILE_SQL = f"""{_sql_inputs()},
u AS (
  SELECT sip AS ip, bytes AS bu, 0 AS bd, 0 AS ss, 0 AS st, 0 AS ia, 0 AS va, 0 AS wa FROM t_detail WHERE direction = 'up'
  UNION ALL SELECT sip, 0, bytes, 0, 0, 0, 0, 0 FROM t_detail WHERE direction = 'down'
  UNION ALL SELECT host, 0, 0, 1, 0, 0, 0, 0 FROM s_a WHERE scantype = 'source'
  UNION ALL SELECT host, 0, 0, 0, 1, 0, 0, 0 FROM s_a WHERE scantype = 'direct'
  UNION ALL SELECT src_ip, 0, 0, 0, 0, 1, 0, 0 FROM i_ids
  UNION ALL SELECT src_ip, 0, 0, 0, 0, 0, 1, 0 FROM v_vds
  UNION ALL SELECT src_ip, 0, 0, 0, 0, 0, 0, 1 FROM w_waf),
g AS (
  SELECT ip, CAST(SUM(bu) AS BIGINT) AS bytes_up, CAST(SUM(bd) AS BIGINT) AS bytes_down,
         CAST(SUM(ss) AS BIGINT) AS scans_as_source, CAST(SUM(st) AS BIGINT) AS scans_as_target,
         CAST(SUM(ia) AS BIGINT) AS ids_alerts, CAST(SUM(va) AS BIGINT) AS vds_alerts, CAST(SUM(wa) AS BIGINT) AS waf_alerts
  FROM u WHERE ip IS NOT NULL GROUP BY ip)
SELECT * FROM g WHERE bytes_up <> 0 OR bytes_down <> 0 OR scans_as_source <> 0 OR scans_as_target <> 0
   OR ids_alerts <> 0 OR vds_alerts <> 0 OR waf_alerts <> 0"""

ALERT_GEO_COUNTS_SQL = f"""WITH {_alert_ctes()},
u AS (SELECT time, 'ids' AS kind, src_country, src_ip FROM i_ids
      UNION ALL SELECT time, 'vds', src_country, src_ip FROM v_vds
      UNION ALL SELECT time, 'waf', src_country, src_ip FROM w_waf)
SELECT time - time % 86400 AS day, kind, src_country AS country, COUNT(*) AS alerts, COUNT(DISTINCT src_ip) AS sources
FROM u WHERE time IS NOT NULL GROUP BY 1, 2, 3"""

WAF_RULE_HITS_SQL = f"""WITH {_alert_ctes()}
SELECT time - time % 86400 AS day, rule_id, attack, COUNT(*) AS alerts, COUNT(DISTINCT src_ip) AS clients,
       MIN(time) AS first_time, MAX(time) AS last_time
FROM w_waf WHERE time IS NOT NULL GROUP BY 1, 2, 3"""

VDS_THREAT_SUMMARY_SQL = f"""WITH {_alert_ctes()}
SELECT threatname, COUNT(*) AS alerts, COUNT(DISTINCT dest_ip) AS hosts, COUNT(DISTINCT app_file) AS files,
       MIN(time) AS first_time, MAX(time) AS last_time
FROM v_vds GROUP BY 1"""

ALERT_SCAN_CORRELATION_SQL = f"""{_sql_inputs()}
SELECT i.kafka_partition, i.kafka_offset, i.line_no, i.src_ip, i.time, i.threat_class, a.conntype, a.port_class,
       a.bucket, a.hits
FROM i_ids i JOIN s_a a ON a.host = i.src_ip AND a.scantype = 'source' AND abs(a.bucket - i.time) <= 3600"""
