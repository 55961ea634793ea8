"""Traffic rollups: bytes per minute by direction, protocol and source address.

Every rollup derives from the finest grain (minute, sip, proto) with up bytes,
down bytes and a record count.  Aggregations combine map-side before the
shuffle, so a hot source address shrinks to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsentry.functions import epoch_seconds, floor_to, minute_start, proto_name
from netsentry.operators.common import dedup_records, unpivot_direction
from netsentry.schema import RECORD_ID
from netsentry.sources.feed_sql import (
    epoch_seconds_sql, jlong, jstr, nullif_empty, proto_name_sql, record_ctes,
)

# JSON fields the traffic job reads.
TRAFFIC_FIELDS = ["Conn.Proto", "Conn.Sip", "Conn.Dip", "ConnSt.FlowUp", "ConnSt.FlowDown", "ConnTime.End"]

FLOW_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "line_no", "proto", "sip", "dip",
                "flowup", "flowdown", "end"]


def traffic_reject_reason(rec):
    """Why the traffic job rejects a parsed record, or NULL when it is accepted."""
    return (F.when(rec["ConnSt"]["FlowUp"].isNull(), F.lit("missing ConnSt.FlowUp"))
            .when(rec["ConnSt"]["FlowDown"].isNull(), F.lit("missing ConnSt.FlowDown"))
            .when(rec["ConnTime"]["End"].isNull(), F.lit("missing ConnTime.End")))


def project_flows(records: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Reduce parsed XDR records to the six traffic fields; rejects are left out.

    ``records`` comes from :func:`netsentry.sources.parse_records`.  Copies of a
    message collapse here, after projection, on the record id.
    """
    rec = F.col("rec")
    extra = [F.col("arrival")] if keep_arrival else []
    flows = records.filter(traffic_reject_reason(rec).isNull()).select(
        *RECORD_ID,
        proto_name(rec["Conn"]["Proto"]).alias("proto"),
        F.nullif(rec["Conn"]["Sip"], F.lit("")).alias("sip"),
        F.nullif(rec["Conn"]["Dip"], F.lit("")).alias("dip"),
        rec["ConnSt"]["FlowUp"].alias("flowup"),
        rec["ConnSt"]["FlowDown"].alias("flowdown"),
        epoch_seconds(rec["ConnTime"]["End"]).alias("end"),
        *extra,
    )
    return dedup_records(flows)


def finished_flows(flows: DataFrame) -> DataFrame:
    """Flows whose end time is not 0."""
    return flows.filter(F.col("end") != F.lit(0))


def flow_totals(flows: DataFrame) -> DataFrame:
    """Finest grain: (minute, sip, proto) -> up, down, records."""
    return (flows.withColumn("minute", minute_start(F.col("end")))
            .groupBy("minute", "sip", "proto")
            .agg(F.sum("flowup").alias("up"), F.sum("flowdown").alias("down"),
                 F.count(F.lit(1)).alias("records")))


def traffic_detail(flows: DataFrame) -> DataFrame:
    """Bytes and record count per minute, sip, proto and direction (both directions kept).

    ``records`` is repeated on the up and down rows of a group.
    """
    totals = flow_totals(flows)
    return unpivot_direction(totals, ["minute", "sip", "proto"], extra=["records"]).select(
        "minute", "sip", "proto", "direction", "bytes", "records")


def _rollup(flows: DataFrame, keys: list[str], split_direction: bool) -> DataFrame:
    totals = (flow_totals(flows).groupBy("minute", *keys)
              .agg(F.sum("up").alias("up"), F.sum("down").alias("down")))
    if split_direction:
        return unpivot_direction(totals, ["minute", *keys])
    return totals.select("minute", *keys, (F.col("up") + F.col("down")).alias("bytes"))


def traffic_by_direction(flows: DataFrame) -> DataFrame:
    """Bytes per minute and direction."""
    return _rollup(flows, [], True).select("minute", "direction", "bytes")


def traffic_by_proto(flows: DataFrame) -> DataFrame:
    """Up plus down bytes per minute and protocol."""
    return _rollup(flows, ["proto"], False).select("minute", "proto", "bytes")


def traffic_by_direction_proto(flows: DataFrame) -> DataFrame:
    """Bytes per minute, direction and protocol."""
    return _rollup(flows, ["proto"], True).select("minute", "direction", "proto", "bytes")


def traffic_by_ip(flows: DataFrame) -> DataFrame:
    """Up plus down bytes per minute and source address (NULL is its own group)."""
    return _rollup(flows, ["sip"], False).select("minute", "sip", "bytes")


def traffic_by_ip_direction(flows: DataFrame) -> DataFrame:
    """Bytes per minute, source address and direction."""
    return _rollup(flows, ["sip"], True).select("minute", "sip", "direction", "bytes")


def traffic_by_ip_proto(flows: DataFrame) -> DataFrame:
    """Up plus down bytes per minute, source address and protocol."""
    return _rollup(flows, ["sip", "proto"], False).select("minute", "sip", "proto", "bytes")


ROLLUPS = {
    "traffic_by_direction": traffic_by_direction,
    "traffic_by_proto": traffic_by_proto,
    "traffic_by_direction_proto": traffic_by_direction_proto,
    "traffic_by_ip": traffic_by_ip,
    "traffic_by_ip_direction": traffic_by_ip_direction,
    "traffic_by_ip_proto": traffic_by_ip_proto,
    "traffic_detail": traffic_detail,
}


def rollups_from_detail(detail: DataFrame) -> dict[str, DataFrame]:
    """All seven rollups re-aggregated from a stored finest-grain table.

    Used by the jobs: the finest grain is computed once, and each coarser
    rollup is a small aggregation over it.
    """
    def coarse(keys: list[str], split: bool) -> DataFrame:
        if split:
            return detail.groupBy("minute", *keys, "direction").agg(F.sum("bytes").alias("bytes"))
        return detail.groupBy("minute", *keys).agg(F.sum("bytes").alias("bytes"))

    return {
        "traffic_by_direction": coarse([], True).select("minute", "direction", "bytes"),
        "traffic_by_proto": coarse(["proto"], False).select("minute", "proto", "bytes"),
        "traffic_by_direction_proto": coarse(["proto"], True).select("minute", "direction", "proto", "bytes"),
        "traffic_by_ip": coarse(["sip"], False).select("minute", "sip", "bytes"),
        "traffic_by_ip_direction": coarse(["sip"], True).select("minute", "sip", "direction", "bytes"),
        "traffic_by_ip_proto": coarse(["sip", "proto"], False).select("minute", "sip", "proto", "bytes"),
        "traffic_detail": detail.select("minute", "sip", "proto", "direction", "bytes", "records"),
    }


def traffic_grouping_sets(flows: DataFrame) -> DataFrame:
    """The four groupings (minute; minute+proto; minute+sip; minute+sip+proto) in one pass.

    The grouping column tells a real NULL sip apart from a rolled-up one.
    """
    totals = flow_totals(flows)
    grouped = totals.groupingSets(
        [["minute"], ["minute", "proto"], ["minute", "sip"], ["minute", "sip", "proto"]],
        "minute", "sip", "proto",
    ).agg(
        F.sum("up").alias("up"), F.sum("down").alias("down"), F.sum("records").alias("records"),
        F.grouping("sip").alias("_gs"), F.grouping("proto").alias("_gp"),
    )
    label = (F.when((F.col("_gs") == 1) & (F.col("_gp") == 1), F.lit("minute"))
             .when(F.col("_gs") == 1, F.lit("proto"))
             .when(F.col("_gp") == 1, F.lit("sip"))
             .otherwise(F.lit("sip_proto")))
    return grouped.select(label.alias("grouping"), "minute", "sip", "proto", "up", "down", "records")


def hourly_traffic(flows: DataFrame) -> DataFrame:
    """Bytes per hour, source address and direction, with the flow count per hour and sip."""
    hourly = (flows.withColumn("hour", floor_to(minute_start(F.col("end")), 3600))
              .groupBy("hour", "sip")
              .agg(F.sum("flowup").alias("up"), F.sum("flowdown").alias("down"),
                   F.count(F.lit(1)).alias("flows")))
    return unpivot_direction(hourly, ["hour", "sip"], extra=["flows"]).select(
        "hour", "sip", "direction", "bytes", "flows")


def top_sources_by_bytes(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Per hour, the k non-null source addresses with the most bytes (ties: sip ascending).

    The rank filter lets Spark keep only the top k per hour in each task before
    the shuffle, so an hour with millions of addresses never sorts in one task.
    """
    from pyspark.sql import Window

    totals = (hourly.filter(F.col("sip").isNotNull())
              .groupBy("hour", "sip").agg(F.sum("bytes").alias("total_bytes")))
    w = Window.partitionBy("hour").orderBy(F.col("total_bytes").desc(), F.col("sip").asc())
    return (totals.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= F.lit(k))
            .select("hour", F.col("rank").cast("int").alias("rank"), "sip", "total_bytes"))


def late_traffic_corrections(flows_with_arrival: DataFrame, lateness: int = 60) -> DataFrame:
    """Finest-grain rows contributed by flows that arrived after their minute was reported.

    A flow is late when its message arrived (whole epoch seconds) more than
    ``60 + lateness`` seconds after the start of its minute.
    """
    minute = minute_start(F.col("end"))
    late = flows_with_arrival.filter(
        F.unix_seconds(F.col("arrival")) > minute + F.lit(60 + lateness))
    return traffic_detail(late)


def rollup_reconciliation(flows: DataFrame) -> DataFrame:
    """Each rollup's byte total, and whether it equals up plus down over all finished flows."""
    from pyspark.sql import Window

    expected = flows.agg(F.sum(F.col("flowup") + F.col("flowdown")).alias("total_bytes")).select(
        F.lit(None).cast("string").alias("rollup"), "total_bytes")
    parts = [
        fn(flows).agg(F.sum("bytes").alias("total_bytes")).select(F.lit(name).alias("rollup"), "total_bytes")
        for name, fn in ROLLUPS.items()
    ]
    totals = expected
    for part in parts:
        totals = totals.unionByName(part)
    # Eight one-row totals: the expected sum (rollup NULL) shared over a single small window.
    totals = totals.withColumn("total_bytes", F.coalesce(F.col("total_bytes"), F.lit(0)).cast("bigint"))
    whole = Window.partitionBy(F.lit(0))
    expected_sum = F.max(F.when(F.col("rollup").isNull(), F.col("total_bytes"))).over(whole)
    return (totals.withColumn("expected", expected_sum)
            .filter(F.col("rollup").isNotNull())
            .select("rollup", "total_bytes", (F.col("total_bytes") == F.col("expected")).alias("ok")))


# --- reference SQL (DuckDB) ----------------------------------------------------
def flows_ctes(p: str = "") -> str:
    """CTEs ``{p}projected`` (accepted flows) and ``{p}finished`` (with ``minute``)."""
    return f"""{record_ctes('xdr_feed', ['xdr', 'xdrHttp', 'xdrFile'], p)},
{p}flows_all AS (
  SELECT topic, kafka_partition, kafka_offset, line_no, arrival,
         {proto_name_sql(jlong('Conn.Proto'))} AS proto,
         {nullif_empty(jstr('Conn.Sip'))} AS sip, {nullif_empty(jstr('Conn.Dip'))} AS dip,
         {jlong('ConnSt.FlowUp')} AS flowup, {jlong('ConnSt.FlowDown')} AS flowdown,
         {epoch_seconds_sql(jlong('ConnTime.End'))} AS "end"
  FROM {p}recs),
{p}projected AS (
  SELECT * FROM {p}flows_all WHERE flowup IS NOT NULL AND flowdown IS NOT NULL AND "end" IS NOT NULL),
{p}finished AS (SELECT *, "end" - ("end" % 60) AS minute FROM {p}projected WHERE "end" <> 0)"""


def detail_ctes(p: str = "") -> str:
    """Adds ``{p}detail``: the finest-grain rollup."""
    return f"""{flows_ctes(p)},
{p}g AS (SELECT minute, sip, proto, CAST(SUM(flowup) AS BIGINT) AS up, CAST(SUM(flowdown) AS BIGINT) AS down,
             COUNT(*) AS records FROM {p}finished GROUP BY 1, 2, 3),
{p}detail AS (SELECT minute, sip, proto, 'up' AS direction, up AS bytes, records FROM {p}g
  UNION ALL SELECT minute, sip, proto, 'down', down, records FROM {p}g)"""


_FLOWS_CTE = "WITH " + flows_ctes()

PROJECT_FLOWS_SQL = f"""{_FLOWS_CTE}
SELECT topic, kafka_partition, kafka_offset, line_no, proto, sip, dip, flowup, flowdown, "end" FROM projected"""

FINISHED_FLOWS_SQL = f"""{_FLOWS_CTE}
SELECT topic, kafka_partition, kafka_offset, line_no, proto, sip, dip, flowup, flowdown, "end" FROM finished"""

TRAFFIC_DETAIL_SQL = f"""WITH {detail_ctes()}
SELECT minute, sip, proto, direction, bytes, records FROM detail"""

MERGE_TRAFFIC_TOTALS_SQL = f"""WITH {detail_ctes()},
u AS (SELECT minute, sip, proto, direction, bytes, records FROM traffic_state
      UNION ALL SELECT minute, sip, proto, direction, bytes, records FROM detail)
SELECT minute, sip, proto, direction, CAST(SUM(bytes) AS BIGINT) AS bytes, CAST(SUM(records) AS BIGINT) AS records
FROM u GROUP BY 1, 2, 3, 4"""

ROLLUP_RECONCILIATION_SQL = f"""WITH {detail_ctes()},
e AS (SELECT CAST(coalesce(SUM(flowup + flowdown), 0) AS BIGINT) AS expected FROM finished),
t AS (SELECT CAST(coalesce(SUM(bytes), 0) AS BIGINT) AS total FROM detail)
SELECT r.rollup, t.total AS total_bytes, t.total = e.expected AS ok
FROM (VALUES ('traffic_by_direction'), ('traffic_by_proto'), ('traffic_by_direction_proto'), ('traffic_by_ip'),
             ('traffic_by_ip_direction'), ('traffic_by_ip_proto'), ('traffic_detail')) r(rollup), t, e"""


def _rollup_sql(keys: list[str], split: bool) -> str:
    k = "".join(f", {x}" for x in keys)
    if split:
        return f"""{_FLOWS_CTE},
g AS (SELECT minute{k}, CAST(SUM(flowup) AS BIGINT) AS up, CAST(SUM(flowdown) AS BIGINT) AS down
      FROM finished GROUP BY ALL)
SELECT minute{k}, 'up' AS direction, up AS bytes FROM g UNION ALL SELECT minute{k}, 'down', down FROM g"""
    return f"""{_FLOWS_CTE}
SELECT minute{k}, CAST(SUM(flowup + flowdown) AS BIGINT) AS bytes FROM finished GROUP BY ALL"""


TRAFFIC_BY_DIRECTION_SQL = _rollup_sql([], True)
TRAFFIC_BY_PROTO_SQL = _rollup_sql(["proto"], False)
TRAFFIC_BY_DIRECTION_PROTO_SQL = _rollup_sql(["proto"], True)
TRAFFIC_BY_IP_SQL = _rollup_sql(["sip"], False)
TRAFFIC_BY_IP_DIRECTION_SQL = _rollup_sql(["sip"], True)
TRAFFIC_BY_IP_PROTO_SQL = _rollup_sql(["sip", "proto"], False)

TRAFFIC_GROUPING_SETS_SQL = f"""{_FLOWS_CTE}
SELECT CASE WHEN GROUPING(sip) = 1 AND GROUPING(proto) = 1 THEN 'minute'
            WHEN GROUPING(sip) = 1 THEN 'proto' WHEN GROUPING(proto) = 1 THEN 'sip' ELSE 'sip_proto' END AS grouping,
       minute, sip, proto, CAST(SUM(flowup) AS BIGINT) AS up, CAST(SUM(flowdown) AS BIGINT) AS down,
       COUNT(*) AS records
FROM finished GROUP BY GROUPING SETS ((minute), (minute, proto), (minute, sip), (minute, sip, proto))"""

HOURLY_TRAFFIC_SQL = f"""{_FLOWS_CTE},
g AS (SELECT minute - (minute % 3600) AS hour, sip, CAST(SUM(flowup) AS BIGINT) AS up,
             CAST(SUM(flowdown) AS BIGINT) AS down, COUNT(*) AS flows FROM finished GROUP BY 1, 2)
SELECT hour, sip, 'up' AS direction, up AS bytes, flows FROM g
UNION ALL SELECT hour, sip, 'down', down, flows FROM g"""

TOP_SOURCES_BY_BYTES_SQL = f"""{_FLOWS_CTE},
g AS (SELECT minute - (minute % 3600) AS hour, sip, CAST(SUM(flowup + flowdown) AS BIGINT) AS total_bytes
      FROM finished WHERE sip IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY total_bytes DESC, sip ASC) AS rank FROM g)
SELECT hour, CAST(rank AS INTEGER) AS rank, sip, total_bytes FROM r WHERE rank <= 10"""

LATE_TRAFFIC_CORRECTIONS_SQL = f"""{_FLOWS_CTE},
late AS (SELECT * FROM finished WHERE CAST(floor(epoch(arrival)) AS BIGINT) > minute + 120),
g AS (SELECT minute, sip, proto, CAST(SUM(flowup) AS BIGINT) AS up, CAST(SUM(flowdown) AS BIGINT) AS down,
             COUNT(*) AS records FROM late GROUP BY 1, 2, 3)
SELECT minute, sip, proto, 'up' AS direction, up AS bytes, records FROM g
UNION ALL SELECT minute, sip, proto, 'down', down, records FROM g"""
