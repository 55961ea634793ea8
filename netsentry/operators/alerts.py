"""Alert normalisation: intrusion (IDS), virus (VDS) and web-firewall (WAF) alerts.

Each record becomes one alert row identified by its position (topic,
partition, offset, line).  VDS and WAF alerts carry a connection record,
which is kept as evidence linked by (alert_type, alert_id); a run tag routes
alerts and evidence to online or offline tables and decides whether they
enter the daily counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsentry.functions import (
    IDS_CATEGORIES, VDS_CATEGORIES, WAF_COUNTERS, day_start, epoch_seconds, ids_category, join_tags,
    proto_name, vds_category, waf_category,
)
from netsentry.functions.categories import IDS_LABELS, WAF_LABELS
from netsentry.operators.common import dedup_records, first_non_empty
from netsentry.operators.flatten import flat_xdr_columns
from netsentry.schema import IDS_TOPIC, VDS_TOPIC, WAF_TOPIC
from netsentry.sources.feed_sql import (
    case_map, epoch_seconds_sql, jdouble, jlong, jstr, nullif_empty, proto_name_sql, quote_list, record_ctes,
)

POSITION = ["kafka_partition", "kafka_offset", "line_no"]
RECORD_ID = ["topic", *POSITION]

# JSON fields of the connection record that VDS and WAF alert rows use.
ALERT_CONTEXT_FIELDS = [
    "Time", "Offline_Tag", "Task_Id", "Conn.Proto", "Conn.Sip", "Conn.Dip", "Conn.Sport", "Conn.Dport",
    "Conn.SipInfo.Country", "Conn.SipInfo.Province", "Conn.SipInfo.Lat", "Conn.SipInfo.Lng",
    "Conn.DipInfo.Country", "Conn.DipInfo.Province", "Conn.DipInfo.Lat", "Conn.DipInfo.Lng",
    "Http.Url", "Http.Request", "Http.Response", "App.File",
]
# The same without HTTP texts, for counts and reports: what is not read is not shuffled either.
ALERT_FACT_FIELDS = [field for field in ALERT_CONTEXT_FIELDS if not field.startswith("Http.")]

# Alert type written beside each evidence record.
ALERT_TYPE = {VDS_TOPIC: "VDS", WAF_TOPIC: "WAF"}

# Routing by run: (alert type, route) -> (alert table, evidence table, counted in daily counts).
ROUTES = {
    ("VDS", "online"): ("alert_vds", "xdr", True),
    ("VDS", "offline"): ("alert_vds_offline", "xdr_offline", False),
    ("VDS", "rule"): ("alert_vds", "xdr_offline_rule", True),
    ("WAF", "online"): ("alert_waf", "xdr", True),
    ("WAF", "offline"): ("alert_waf_offline", "xdr_offline", False),
    ("WAF", "rule"): ("alert_waf_offline_rule", "xdr_offline_rule", False),
}
# Routes whose alerts carry the task id of their offline run.
TASK_ROUTES = {"VDS": ["offline"], "WAF": ["offline", "rule"]}

VDS_COLUMNS = [
    "kafka_partition", "kafka_offset", "line_no", "route", "time", "proto", "src_ip", "dest_ip",
    "src_port", "dest_port", "src_country", "src_province", "src_latitude", "src_longitude",
    "dest_country", "dest_province", "dest_latitude", "dest_longitude", "http_url", "app_file",
    "threatname", "local_threatname", "local_vtype", "local_platfrom", "local_vname", "local_extent",
    "local_enginetype", "local_logtype", "local_engineip", "local_subfile", "log_time", "task_id",
]
WAF_COLUMNS = [
    "kafka_partition", "kafka_offset", "line_no", "route", "time", "proto", "src_ip", "dest_ip",
    "src_port", "dest_port", "src_country", "src_province", "src_latitude", "src_longitude",
    "dest_country", "dest_province", "dest_latitude", "dest_longitude", "attack", "tags", "severity",
    "hostname", "rev", "uri", "maturity", "version", "msg", "client", "ref", "unique_id", "accuracy",
    "rule_data", "rule_line", "rule_ver", "rule_id", "rule_file", "request", "response", "task_id",
]
IDS_COLUMNS = [
    "kafka_partition", "kafka_offset", "line_no", "time", "proto", "threat_class", "src_ip", "dest_ip",
    "src_port", "dest_port", "attack_type", "engine", "details", "severity", "src_country",
    "src_province", "src_longitude", "src_latitude", "dest_country", "dest_province",
    "dest_longitude", "dest_latitude",
]


def _text(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def record_alert_id(*cols: Column) -> Column:
    """A 64-bit alert id from the record's position."""
    return F.xxhash64(*cols)


# --- rejects -------------------------------------------------------------------

def ids_reject_reason(rec: Column) -> Column:
    """Why the IDS job rejects a parsed record (missing Time, Proto or Threat_class), or NULL."""
    return (F.when(rec["Time"].isNull(), F.lit("missing Time"))
            .when(rec["Proto"].isNull(), F.lit("missing Proto"))
            .when(rec["Threat_class"].isNull(), F.lit("missing Threat_class")))


def alert_reject_reason(rec: Column) -> Column:
    """Why the VDS and WAF jobs reject a record (no Alert object), or NULL."""
    return F.when(rec["Alert"].isNull(), F.lit("missing Alert"))


# --- IDS -----------------------------------------------------------------------

def ids_alerts(records: DataFrame) -> DataFrame:
    """Normalised IDS alert rows of accepted records.

    Labels map only when spelt exactly; empty text becomes NULL.
    """
    rec = F.col("rec")
    src, dst = rec["Src_ip_info"], rec["Dest_ip_info"]
    rows = records.filter(ids_reject_reason(rec).isNull()).select(
        *POSITION,
        epoch_seconds(rec["Time"]).alias("time"),
        proto_name(rec["Proto"]).alias("proto"),
        ids_category(rec["Threat_class"]).alias("threat_class"),
        _text(rec["Src_ip"]).alias("src_ip"),
        _text(rec["Dest_ip"]).alias("dest_ip"),
        rec["Src_port"].alias("src_port"),
        rec["Dest_port"].alias("dest_port"),
        _text(rec["Attack_type"]).alias("attack_type"),
        _text(rec["Engine"]).alias("engine"),
        _text(rec["Details"]).alias("details"),
        _text(rec["Severity"]).alias("severity"),
        _text(src["Country"]).alias("src_country"),
        _text(src["Province"]).alias("src_province"),
        src["Lng"].alias("src_longitude"),
        src["Lat"].alias("src_latitude"),
        _text(dst["Country"]).alias("dest_country"),
        _text(dst["Province"]).alias("dest_province"),
        dst["Lng"].alias("dest_longitude"),
        dst["Lat"].alias("dest_latitude"),
    )
    return dedup_records(rows)


def ids_daily_counts(alerts: DataFrame, tz: str = "UTC") -> DataFrame:
    """IDS alerts per day in nine category counters."""
    return _daily_counts(alerts, "threat_class", IDS_CATEGORIES, tz)


# --- run tag and routing -------------------------------------------------------

def _alert_type(topic: Column) -> Column:
    return F.when(topic == F.lit(VDS_TOPIC), F.lit("VDS")).when(topic == F.lit(WAF_TOPIC), F.lit("WAF"))


def _route_columns(rec: Column, alert_type: Column) -> list[Column]:
    tag = F.coalesce(_text(rec["Offline_Tag"]), F.lit("online"))
    route = F.when(tag.isin("offline", "rule"), tag).otherwise(F.lit("online"))
    carries = F.lit(False)
    for kind, routes in TASK_ROUTES.items():
        carries = carries | ((alert_type == F.lit(kind)) & route.isin(*routes))
    task_id = F.when(carries, F.coalesce(_text(rec["Task_Id"]), F.lit("0")))
    return [tag.alias("tag"), route.alias("route"), task_id.alias("task_id")]


def route_columns(rec: Column, topic: Column) -> list[Column]:
    """``route`` and ``task_id`` of a VDS or WAF record."""
    return _route_columns(rec, _alert_type(topic))[1:]


def run_tag(records: DataFrame) -> DataFrame:
    """Run tag, route and task id of each VDS and WAF record that has an Alert object."""
    rec = F.col("rec")
    rows = records.filter(alert_reject_reason(rec).isNull()).select(
        *RECORD_ID, *_route_columns(rec, _alert_type(F.col("topic"))))
    return dedup_records(rows)


def route_alerts(tags: DataFrame) -> DataFrame:
    """Alert table, evidence table and counting decision of each routed alert."""
    def pick(i: int) -> Column:
        expr = None
        for (kind, route), target in ROUTES.items():
            cond = (_alert_type(F.col("topic")) == F.lit(kind)) & (F.col("route") == F.lit(route))
            expr = F.when(cond, F.lit(target[i])) if expr is None else expr.when(cond, F.lit(target[i]))
        return expr

    return tags.select(
        *RECORD_ID,
        pick(0).alias("alert_table"), pick(1).alias("evidence_table"), pick(2).alias("counted"),
        F.col("task_id").isNotNull().alias("has_task_id"),
    )


# --- VDS and WAF ----------------------------------------------------------------

def _context(rec: Column) -> list[Column]:
    conn, sgeo, dgeo = rec["Conn"], rec["Conn"]["SipInfo"], rec["Conn"]["DipInfo"]
    return [
        epoch_seconds(rec["Time"]).alias("time"),
        proto_name(conn["Proto"]).alias("proto"),
        _text(conn["Sip"]).alias("src_ip"),
        _text(conn["Dip"]).alias("dest_ip"),
        conn["Sport"].alias("src_port"),
        conn["Dport"].alias("dest_port"),
        _text(sgeo["Country"]).alias("src_country"),
        _text(sgeo["Province"]).alias("src_province"),
        sgeo["Lat"].alias("src_latitude"),
        sgeo["Lng"].alias("src_longitude"),
        _text(dgeo["Country"]).alias("dest_country"),
        _text(dgeo["Province"]).alias("dest_province"),
        dgeo["Lat"].alias("dest_latitude"),
        dgeo["Lng"].alias("dest_longitude"),
    ]


def _alert_rows(records: DataFrame, topic: str, specific: list[Column]) -> DataFrame:
    rec = F.col("rec")
    alert_type = F.lit(ALERT_TYPE[topic])
    tag, route, task_id = _route_columns(rec, alert_type)
    rows = records.filter((F.col("topic") == F.lit(topic)) & alert_reject_reason(rec).isNull()).select(
        *RECORD_ID, route, *_context(rec), *specific, task_id)
    rows = dedup_records(rows)
    return rows.select(
        alert_type.alias("alert_type"),
        record_alert_id(*[F.col(c) for c in RECORD_ID]).alias("alert_id"), "*")


def _http_text(rec: Column, name: str, wanted: bool) -> Column:
    return _text(rec["Http"][name]) if wanted else F.lit(None).cast("string")


def vds_alert_rows(records: DataFrame, http: bool = True) -> DataFrame:
    """VDS alert rows with topic, alert type and alert id (see :data:`VDS_COLUMNS`).

    Without ``http`` the URL is null, and ``records`` need not have the field.
    """
    rec = F.col("rec")
    alert = rec["Alert"]
    specific = [
        _http_text(rec, "Url", http).alias("http_url"),
        first_non_empty(alert["app_file"], rec["App"]["File"]).alias("app_file"),
        _text(alert["Threatname"]).alias("threatname"),
        _text(alert["Local_threatname"]).alias("local_threatname"),
        _text(alert["Local_vtype"]).alias("local_vtype"),
        _text(alert["Local_platfrom"]).alias("local_platfrom"),
        _text(alert["Local_vname"]).alias("local_vname"),
        _text(alert["Local_extent"]).alias("local_extent"),
        _text(alert["Local_enginetype"]).alias("local_enginetype"),
        _text(alert["Local_logtype"]).alias("local_logtype"),
        _text(alert["Local_engineip"]).alias("local_engineip"),
        first_non_empty(alert["Local_subfile"], alert["Subfile"]).alias("local_subfile"),
        first_non_empty(alert["log_time"], alert["Local_time"]).alias("log_time"),
    ]
    return _alert_rows(records, VDS_TOPIC, specific)


def waf_alert_rows(records: DataFrame, http: bool = True) -> DataFrame:
    """WAF alert rows with topic, alert type and alert id (see :data:`WAF_COLUMNS`).

    Without ``http`` request and response are null, and ``records`` need not have them.
    """
    rec = F.col("rec")
    alert, rule = rec["Alert"], rec["Alert"]["Rule"]
    specific = [
        waf_category(alert["Attack"]).alias("attack"),
        join_tags(alert["Tags"]).alias("tags"),
        *[_text(alert[name]).alias(name.lower()) for name in
          ("Severity", "Hostname", "Rev", "Uri", "Maturity", "Version", "Msg", "Client", "Ref",
           "Unique_id", "Accuracy")],
        *[_text(rule[name]).alias(f"rule_{name.lower()}") for name in ("Data", "Line", "Ver", "Id", "File")],
        _http_text(rec, "Request", http).alias("request"),
        _http_text(rec, "Response", http).alias("response"),
    ]
    return _alert_rows(records, WAF_TOPIC, specific)


def vds_alerts(records: DataFrame, http: bool = True) -> DataFrame:
    """VDS alert rows with the columns of the VDS alert table."""
    return vds_alert_rows(records, http).select(*VDS_COLUMNS)


def waf_alerts(records: DataFrame, http: bool = True) -> DataFrame:
    """WAF alert rows with the columns of the WAF alert table."""
    return waf_alert_rows(records, http).select(*WAF_COLUMNS)


def vds_daily_counts(alerts: DataFrame, tz: str = "UTC") -> DataFrame:
    """VDS alerts of counted routes per day in twelve virus-type counters."""
    counted = alerts.filter(F.col("route").isin("online", "rule") & F.col("time").isNotNull())
    return _daily_counts(counted.withColumn("category", vds_category(F.col("local_vtype"))),
                         "category", VDS_CATEGORIES, tz)


def waf_daily_counts(alerts: DataFrame, tz: str = "UTC") -> DataFrame:
    """WAF alerts of online runs per day in fourteen attack counters."""
    counted = alerts.filter((F.col("route") == "online") & F.col("time").isNotNull())
    return _daily_counts(counted, "attack", WAF_COUNTERS, tz)


def _daily_counts(alerts: DataFrame, column: str, categories: list[str], tz: str) -> DataFrame:
    return (alerts.withColumn("day", day_start(F.col("time"), tz))
            .groupBy("day")
            .agg(*[F.count_if(F.col(column) == F.lit(c)).alias(c) for c in categories]))


# --- evidence ------------------------------------------------------------------

def alert_evidence(records: DataFrame, columns=None) -> DataFrame:
    """The connection record of each VDS and WAF alert, flat, with alert id and type.

    ``records`` must be parsed with the XDR schema and ``Alert``; ``columns``
    limits the flat columns (all by default).  The run tag and task id are not
    part of the evidence; the evidence table comes from the route.
    """
    rec = F.col("rec")
    alert_type = _alert_type(F.col("topic"))
    tag, route, _task = _route_columns(rec, alert_type)
    kept = flat_xdr_columns(rec, exclude=("offline_tag", "task_id"), include=columns)
    rows = records.filter(alert_type.isNotNull() & alert_reject_reason(rec).isNull()).select(
        *RECORD_ID, alert_type.alias("alert_type"), route, *kept)
    rows = dedup_records(rows)
    table = None
    for (kind, rname), target in ROUTES.items():
        cond = (F.col("alert_type") == F.lit(kind)) & (F.col("route") == F.lit(rname))
        table = F.when(cond, F.lit(target[1])) if table is None else table.when(cond, F.lit(target[1]))
    return rows.select(
        record_alert_id(*[F.col(c) for c in RECORD_ID]).alias("alert_id"), "alert_type",
        table.alias("evidence_table"), *[c for c in rows.columns if c not in ("alert_type",)])


def ids_evidence(links: DataFrame, connections: DataFrame) -> DataFrame:
    """Evidence rows of intrusion alerts, laid out like those of :func:`alert_evidence`.

    ``links`` names the connection found for each alert, and ``connections``
    are flat records with their position.
    """
    at = ["xdr_topic", "xdr_partition", "xdr_offset", "xdr_line"]
    rows = links.select(F.lit(IDS_TOPIC).alias("topic"), *POSITION, *at).join(connections, at)
    return rows.select(
        record_alert_id(*[F.col(c) for c in RECORD_ID]).alias("alert_id"), F.lit("IDS").alias("alert_type"),
        F.lit("xdr").alias("evidence_table"), *RECORD_ID, F.lit("online").alias("route"),
        *[c for c in connections.columns if c not in at])


def alerts_with_evidence(alerts: DataFrame, evidence: DataFrame) -> DataFrame:
    """Each VDS and WAF alert paired with its evidence record on alert type, id and position.

    Both sides have one row per alert; the shuffle join is hashed on the
    alert id, which is uniform.
    """
    ev = evidence.select("alert_type", "alert_id", *POSITION, "evidence_table", F.col("time").alias("xdr_time"))
    table = None
    for (kind, rname), target in ROUTES.items():
        cond = (F.col("alert_type") == F.lit(kind)) & (F.col("route") == F.lit(rname))
        table = F.when(cond, F.lit(target[0])) if table is None else table.when(cond, F.lit(target[0]))
    return (alerts.select("alert_type", "alert_id", *POSITION, "route", "time")
            .join(ev, ["alert_type", "alert_id", *POSITION], "inner")
            .select("alert_type", "alert_id", *POSITION, table.alias("alert_table"), "evidence_table",
                    "time", "xdr_time"))


# --- merge into stored counters ---------------------------------------------------

def day_count_rows(counts: DataFrame, job: str) -> DataFrame:
    """Daily counters as (day, job, category, alerts) rows; zero counters are not rows."""
    categories = [c for c in counts.columns if c != "day"]
    rows = counts.select(
        "day", F.lit(job).alias("job"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("alerts")) for c in categories])),
    )
    return rows.filter(F.col("alerts") != 0)


def merge_day_counts(state: DataFrame, *new_rows: DataFrame) -> DataFrame:
    """Stored daily counters plus new ones, per (day, job, category)."""
    merged = state.select("day", "job", "category", "alerts")
    for rows in new_rows:
        merged = merged.unionByName(rows.select("day", "job", "category", "alerts"))
    return merged.groupBy("day", "job", "category").agg(F.sum("alerts").alias("alerts"))


# --- reference SQL (DuckDB) ----------------------------------------------------

def _ids_cte(p: str = "") -> str:
    return f"""{record_ctes('alert_feed', [IDS_TOPIC], p)},
{p}ids AS (
  SELECT kafka_partition, kafka_offset, line_no,
         {epoch_seconds_sql(jlong('Time'))} AS time, {proto_name_sql(jlong('Proto'))} AS proto,
         {case_map(jstr('Threat_class'), IDS_LABELS)} AS threat_class,
         {nullif_empty(jstr('Src_ip'))} AS src_ip, {nullif_empty(jstr('Dest_ip'))} AS dest_ip,
         {jlong('Src_port')} AS src_port, {jlong('Dest_port')} AS dest_port,
         {nullif_empty(jstr('Attack_type'))} AS attack_type, {nullif_empty(jstr('Engine'))} AS engine,
         {nullif_empty(jstr('Details'))} AS details, {nullif_empty(jstr('Severity'))} AS severity,
         {nullif_empty(jstr('Src_ip_info.Country'))} AS src_country,
         {nullif_empty(jstr('Src_ip_info.Province'))} AS src_province,
         {jdouble('Src_ip_info.Lng')} AS src_longitude, {jdouble('Src_ip_info.Lat')} AS src_latitude,
         {nullif_empty(jstr('Dest_ip_info.Country'))} AS dest_country,
         {nullif_empty(jstr('Dest_ip_info.Province'))} AS dest_province,
         {jdouble('Dest_ip_info.Lng')} AS dest_longitude, {jdouble('Dest_ip_info.Lat')} AS dest_latitude
  FROM {p}recs
  WHERE {jlong('Time')} IS NOT NULL AND {jlong('Proto')} IS NOT NULL AND {jstr('Threat_class')} IS NOT NULL)"""


def _tagged_cte(topic: str, p: str = "") -> str:
    kind = ALERT_TYPE[topic]
    task_routes = quote_list(TASK_ROUTES[kind])
    return f"""{record_ctes('alert_feed', [topic], p)},
{p}tag0 AS (
  SELECT *, coalesce({nullif_empty(jstr('Offline_Tag'))}, 'online') AS tag FROM {p}recs
  WHERE json_type(j, '$.Alert') = 'OBJECT'),
{p}tagged AS (
  SELECT *, CASE WHEN tag IN ('offline', 'rule') THEN tag ELSE 'online' END AS route FROM {p}tag0),
{p}routed AS (
  SELECT *, CASE WHEN route IN ({task_routes}) THEN coalesce({nullif_empty(jstr('Task_Id'))}, '0') END AS task_id
  FROM {p}tagged)"""


_CONTEXT_SQL = f"""{epoch_seconds_sql(jlong('Time'))} AS time, {proto_name_sql(jlong('Conn.Proto'))} AS proto,
         {nullif_empty(jstr('Conn.Sip'))} AS src_ip, {nullif_empty(jstr('Conn.Dip'))} AS dest_ip,
         {jlong('Conn.Sport')} AS src_port, {jlong('Conn.Dport')} AS dest_port,
         {nullif_empty(jstr('Conn.SipInfo.Country'))} AS src_country,
         {nullif_empty(jstr('Conn.SipInfo.Province'))} AS src_province,
         {jdouble('Conn.SipInfo.Lat')} AS src_latitude, {jdouble('Conn.SipInfo.Lng')} AS src_longitude,
         {nullif_empty(jstr('Conn.DipInfo.Country'))} AS dest_country,
         {nullif_empty(jstr('Conn.DipInfo.Province'))} AS dest_province,
         {jdouble('Conn.DipInfo.Lat')} AS dest_latitude, {jdouble('Conn.DipInfo.Lng')} AS dest_longitude"""


def _first_non_empty_sql(*paths: str) -> str:
    return "coalesce(" + ", ".join(nullif_empty(jstr(x)) for x in paths) + ")"


def _vds_cte(p: str = "") -> str:
    alert_fields = ["Threatname", "Local_threatname", "Local_vtype", "Local_platfrom", "Local_vname", "Local_extent",
                    "Local_enginetype", "Local_logtype", "Local_engineip"]
    fields = ", ".join(f"{nullif_empty(jstr('Alert.' + f))} AS {f.lower()}" for f in alert_fields)
    return f"""{_tagged_cte(VDS_TOPIC, p)},
{p}vds AS (
  SELECT kafka_partition, kafka_offset, line_no, route, {_CONTEXT_SQL},
         {nullif_empty(jstr('Http.Url'))} AS http_url, {_first_non_empty_sql('Alert.app_file', 'App.File')} AS app_file,
         {fields},
         {_first_non_empty_sql('Alert.Local_subfile', 'Alert.Subfile')} AS local_subfile,
         {_first_non_empty_sql('Alert.log_time', 'Alert.Local_time')} AS log_time, task_id
  FROM {p}routed)"""


def _waf_cte(p: str = "") -> str:
    alert_fields = ["Severity", "Hostname", "Rev", "Uri", "Maturity", "Version", "Msg", "Client", "Ref", "Unique_id",
                    "Accuracy"]
    fields = ", ".join(f"{nullif_empty(jstr('Alert.' + f))} AS {f.lower()}" for f in alert_fields)
    rule = ", ".join(f"{nullif_empty(jstr('Alert.Rule.' + f))} AS rule_{f.lower()}"
                     for f in ("Data", "Line", "Ver", "Id", "File"))
    return f"""{_tagged_cte(WAF_TOPIC, p)},
{p}waf AS (
  SELECT kafka_partition, kafka_offset, line_no, route, {_CONTEXT_SQL},
         {case_map(jstr('Alert.Attack'), WAF_LABELS)} AS attack,
         coalesce(array_to_string(json_extract_string(j, '$.Alert.Tags[*]'), '_'), '') AS tags,
         {fields}, {rule},
         {nullif_empty(jstr('Http.Request'))} AS request, {nullif_empty(jstr('Http.Response'))} AS response, task_id
  FROM {p}routed)"""


def _counts_sql(source: str, column: str, categories: list[str], where: str = "TRUE") -> str:
    counters = ", ".join(f"count_if({column} = '{c}') AS {c}" for c in categories)
    return f"SELECT time - (time % 86400) AS day, {counters} FROM {source} WHERE {where} GROUP BY 1"


IDS_ALERTS_SQL = f"WITH {_ids_cte()}\nSELECT {', '.join(IDS_COLUMNS)} FROM ids"
VDS_ALERTS_SQL = f"WITH {_vds_cte()}\nSELECT {', '.join(VDS_COLUMNS)} FROM vds"
WAF_ALERTS_SQL = f"WITH {_waf_cte()}\nSELECT {', '.join(WAF_COLUMNS)} FROM waf"

RUN_TAG_SQL = f"""WITH {_tagged_cte(VDS_TOPIC, 'v_')}, {_tagged_cte(WAF_TOPIC, 'w_')}
SELECT topic, kafka_partition, kafka_offset, line_no, tag, route, task_id FROM v_routed
UNION ALL SELECT topic, kafka_partition, kafka_offset, line_no, tag, route, task_id FROM w_routed"""


def _route_case(i: int) -> str:
    whens = " ".join(
        f"WHEN topic = '{VDS_TOPIC if kind == 'VDS' else WAF_TOPIC}' AND route = '{route}' THEN "
        + (str(target[i]).upper() if isinstance(target[i], bool) else f"'{target[i]}'")
        for (kind, route), target in ROUTES.items())
    return f"(CASE {whens} END)"


ROUTE_ALERTS_SQL = f"""WITH tags AS ({RUN_TAG_SQL})
SELECT topic, kafka_partition, kafka_offset, line_no, {_route_case(0)} AS alert_table,
       {_route_case(1)} AS evidence_table, {_route_case(2)} AS counted, task_id IS NOT NULL AS has_task_id FROM tags"""

IDS_DAILY_COUNTS_SQL = f"WITH {_ids_cte()}\n{_counts_sql('ids', 'threat_class', IDS_CATEGORIES)}"
VDS_DAILY_COUNTS_SQL = f"""WITH {_vds_cte()},
vc AS (SELECT *, CASE WHEN lower(local_vtype) IN ({quote_list(VDS_CATEGORIES)}) THEN lower(local_vtype)
                      ELSE 'other' END AS category FROM vds)
{_counts_sql('vc', 'category', VDS_CATEGORIES, "route IN ('online', 'rule') AND time IS NOT NULL")}"""
_ONLINE_TIMED = "route = 'online' AND time IS NOT NULL"
WAF_DAILY_COUNTS_SQL = f"WITH {_waf_cte()}\n{_counts_sql('waf', 'attack', WAF_COUNTERS, _ONLINE_TIMED)}"


def _unpivot_counts(source: str, job: str, categories: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT day, '{job}' AS job, '{c}' AS category, {c} AS alerts FROM {source} WHERE {c} <> 0" for c in categories)


MERGE_DAY_COUNTS_SQL = f"""WITH {_ids_cte('i_')}, {_vds_cte('v_')}, {_waf_cte('w_')},
ic AS ({_counts_sql('i_ids', 'threat_class', IDS_CATEGORIES)}),
vc0 AS (SELECT *, CASE WHEN lower(local_vtype) IN ({quote_list(VDS_CATEGORIES)}) THEN lower(local_vtype)
                       ELSE 'other' END AS category FROM v_vds),
vc AS ({_counts_sql('vc0', 'category', VDS_CATEGORIES, "route IN ('online', 'rule') AND time IS NOT NULL")}),
wc AS ({_counts_sql('w_waf', 'attack', WAF_COUNTERS, "route = 'online' AND time IS NOT NULL")}),
u AS (SELECT day, job, category, alerts FROM day_count_state
      UNION ALL {_unpivot_counts('ic', 'ids', IDS_CATEGORIES)}
      UNION ALL {_unpivot_counts('vc', 'vds', VDS_CATEGORIES)}
      UNION ALL {_unpivot_counts('wc', 'waf', WAF_COUNTERS)})
SELECT day, job, category, CAST(SUM(alerts) AS BIGINT) AS alerts FROM u GROUP BY 1, 2, 3"""

IDS_ALERT_STREAM_SQL = (f"WITH {_ids_cte()}\nSELECT kafka_partition, kafka_offset, line_no, time, proto, threat_class, "
                        f"src_ip, dest_ip FROM ids")
VDS_ALERT_STREAM_SQL = (f"WITH {_vds_cte()}\nSELECT kafka_partition, kafka_offset, line_no, route, time, local_vtype, "
                        f"task_id FROM vds")
WAF_ALERT_STREAM_SQL = (f"WITH {_waf_cte()}\nSELECT kafka_partition, kafka_offset, line_no, route, time, attack, "
                        f"task_id FROM waf")
