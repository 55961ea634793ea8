"""Quarantine of lines and records that cannot be processed.

Every non-blank line that is not a JSON record is rejected once per job that
reads its topic, and every record a job rejects by its own rules gets that
job's reason.  The raw (untrimmed) line is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsentry.operators.alerts import alert_reject_reason, ids_reject_reason
from netsentry.operators.monitor import TOPIC_JOBS
from netsentry.operators.scans import scan_reject_reason
from netsentry.operators.traffic import traffic_reject_reason
from netsentry.schema import ids_schema, xdr_schema
from netsentry.sources.feed_sql import jlong, jstr, line_ctes
from netsentry.sources.records import is_blank, is_record

# JSON fields the reject rules look at, for one narrow parse per line.
REJECT_FIELDS = ["Time", "ConnSt.FlowUp", "ConnSt.FlowDown", "ConnTime.Start", "ConnTime.End"]
NO_RECORD = "not a JSON object with keys"


def reject_bad_lines(lines: DataFrame, jobs_wanted=None) -> DataFrame:
    """Rejected lines with job, raw text and reason.

    ``lines`` are the numbered lines of distinct messages (``split_lines``);
    ``jobs_wanted`` limits the output to some jobs.
    One parse serves all jobs: the schema merges the connection fields, the
    ``Alert`` object and the IDS fields.
    """
    schema = xdr_schema(with_alert=True, fields=REJECT_FIELDS)
    for field in ids_schema().fields:
        if field.name not in schema.fieldNames():
            schema = schema.add(field)
    jobs = F.create_map(*[x for topic, js in TOPIC_JOBS.items() for x in (F.lit(topic), F.array(*map(F.lit, js)))])
    rec = F.col("rec")
    by_job = {
        "traffic": traffic_reject_reason(rec),
        "portscan": scan_reject_reason(rec),
        "ids": ids_reject_reason(rec),
        "vds": alert_reject_reason(rec),
        "waf": alert_reject_reason(rec),
    }
    job_reason = None
    for job, reason in by_job.items():
        cond = F.col("job") == F.lit(job)
        job_reason = F.when(cond, reason) if job_reason is None else job_reason.when(cond, reason)
    # The generator evaluates the record test and the parse once per line.
    parsed = (lines.filter(~is_blank(F.col("line")))
              .select("topic", "kafka_partition", "kafka_offset", "line_no", "line",
                      F.inline(F.array(F.struct(is_record(F.col("line")).alias("is_record"),
                                                F.from_json(F.col("line"), schema).alias("rec"))))))
    staged = parsed.select("*", F.explode(F.try_element_at(jobs, F.col("topic"))).alias("job"))
    reason = F.when(~F.col("is_record"), F.lit(NO_RECORD)).otherwise(job_reason)
    if jobs_wanted is not None:
        staged = staged.filter(F.col("job").isin(list(jobs_wanted)))
    return (staged.select("job", "topic", "kafka_partition", "kafka_offset", "line_no",
                          F.col("line").alias("raw"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# --- reference SQL (DuckDB) ----------------------------------------------------

def _reason_sql() -> str:
    traffic = (f"CASE WHEN {jlong('ConnSt.FlowUp')} IS NULL THEN 'missing ConnSt.FlowUp' "
               f"WHEN {jlong('ConnSt.FlowDown')} IS NULL THEN 'missing ConnSt.FlowDown' "
               f"WHEN {jlong('ConnTime.End')} IS NULL THEN 'missing ConnTime.End' END")
    portscan = (f"CASE WHEN {jlong('Time')} IS NULL THEN 'missing Time' "
                f"WHEN {jlong('ConnTime.Start')} IS NULL THEN 'missing ConnTime.Start' "
                f"WHEN {jlong('ConnTime.End')} IS NULL THEN 'missing ConnTime.End' END")
    ids = (f"CASE WHEN {jlong('Time')} IS NULL THEN 'missing Time' WHEN {jlong('Proto')} IS NULL THEN 'missing Proto' "
           f"WHEN {jstr('Threat_class')} IS NULL THEN 'missing Threat_class' END")
    alert = "CASE WHEN json_type(j, '$.Alert') IS DISTINCT FROM 'OBJECT' THEN 'missing Alert' END"
    return (f"CASE job WHEN 'traffic' THEN {traffic} WHEN 'portscan' THEN {portscan} WHEN 'ids' THEN {ids} "
            f"ELSE {alert} END")


_TOPIC_JOBS_ROWS = " UNION ALL ".join(f"SELECT '{t}' AS topic, '{j}' AS job" for t, js in TOPIC_JOBS.items() for j in js)

REJECT_BAD_LINES_SQL = f"""WITH {line_ctes('xdr_feed', None, 'x_')}, {line_ctes('alert_feed', None, 'a_')},
lines AS (SELECT topic, kafka_partition, kafka_offset, line_no, line FROM x_lines
          UNION ALL SELECT topic, kafka_partition, kafka_offset, line_no, line FROM a_lines),
t AS (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS tt FROM lines),
v AS (SELECT *, CASE WHEN json_valid(tt) THEN tt ELSE 'null' END AS j FROM t WHERE tt <> ''),
r AS (SELECT *, coalesce(json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0, FALSE) AS is_record FROM v),
jr AS (SELECT r.*, tj.job FROM r JOIN ({_TOPIC_JOBS_ROWS}) tj USING (topic)),
bad AS (SELECT job, topic, kafka_partition, kafka_offset, line_no, line AS raw,
               'not a JSON object with keys' AS reason FROM jr WHERE NOT is_record),
rejected AS (SELECT job, topic, kafka_partition, kafka_offset, line_no, line AS raw, {_reason_sql()} AS reason
             FROM jr WHERE is_record)
SELECT * FROM bad UNION ALL SELECT * FROM rejected WHERE reason IS NOT NULL"""
