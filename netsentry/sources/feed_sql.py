"""Building blocks for plain SQL (DuckDB dialect) that states what the decoding does.

The reference SQL of each query is a constant beside the query's code; these
helpers build its common part: distinct messages, numbered lines, record
detection and typed field access on the JSON text of a record (column ``j``).
"""

from __future__ import annotations


def quote_list(values) -> str:
    """SQL string literals, comma separated."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def line_ctes(feed: str, topics, p: str = "") -> str:
    """CTEs ``{p}msgs`` (distinct messages) and ``{p}lines`` (numbered lines)."""
    where = f"WHERE topic IN ({quote_list(topics)})" if topics is not None else ""
    return f"""{p}msgs AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival, value FROM {feed} {where}),
{p}lines AS (
  SELECT m.topic, m.kafka_partition, m.kafka_offset, m.arrival, CAST(s.i AS INTEGER) AS line_no,
         string_split(m.value, chr(10))[s.i] AS line
  FROM {p}msgs m, LATERAL (SELECT unnest(range(1, len(string_split(m.value, chr(10))) + 1)) AS i) s)"""


def record_ctes(feed: str, topics=None, p: str = "") -> str:
    """CTEs ``{p}msgs``, ``{p}lines`` and ``{p}recs`` (record lines, trimmed text in ``j``)."""
    return f"""{line_ctes(feed, topics, p)},
{p}trimmed AS (
  SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM {p}lines),
{p}recs AS (
  SELECT topic, kafka_partition, kafka_offset, arrival, line_no, line, t AS j FROM {p}trimmed
  WHERE json_valid(t) AND json_type(t) = 'OBJECT' AND len(json_keys(t)) > 0)"""


def case_map(expr: str, mapping: dict, default: str = "other") -> str:
    """CASE expression mapping exact values of ``expr``."""
    whens = " ".join(f"WHEN {quote_list([k])} THEN {quote_list([v])}" for k, v in mapping.items())
    return f"(CASE {expr} {whens} ELSE {quote_list([default])} END)"


def jlong(path: str) -> str:
    """Integer field of ``j`` (non-integer values read as NULL)."""
    return (f"(CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{path}') AS BIGINT) END)")


def jstr(path: str) -> str:
    """Text field of ``j`` (numbers give their text; JSON null gives NULL)."""
    return f"json_extract_string(j, '$.{path}')"


def jdouble(path: str) -> str:
    """Numeric field of ``j`` as a double."""
    return (f"(CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{path}') AS DOUBLE) END)")


def jflag(path: str) -> str:
    """Flag field of ``j`` as 1/0; NULL when missing."""
    v = f"lower(json_extract_string(j, '$.{path}'))"
    return f"(CASE WHEN {v} IN ('true', '1') THEN 1 WHEN {v} IN ('false', '0') THEN 0 END)"


def jobject(path: str) -> str:
    """True when ``j`` has a non-null value at ``path``."""
    return f"(json_type(j, '$.{path}') IS NOT NULL AND json_type(j, '$.{path}') <> 'NULL')"


def epoch_seconds_sql(expr: str) -> str:
    """Epoch value to whole seconds: six digits dropped at 10^15 or more."""
    return f"(CASE WHEN {expr} >= 1000000000000000 THEN {expr} // 1000000 ELSE {expr} END)"


def nullif_empty(expr: str) -> str:
    """Empty text as NULL."""
    return f"NULLIF({expr}, '')"


def proto_name_sql(expr: str) -> str:
    """'tcp' for protocol 6, else 'udp'."""
    return f"(CASE WHEN {expr} = 6 THEN 'tcp' ELSE 'udp' END)"


# --- reference SQL of the source queries ----------------------------------------

_MESSAGE_SELECT = "topic, kafka_partition, kafka_offset, arrival, value"

READ_XDR_TOPICS_SQL = (f"SELECT DISTINCT {_MESSAGE_SELECT} FROM xdr_feed "
                       f"WHERE topic IN ('xdr', 'xdrHttp', 'xdrFile')")

READ_ALERT_TOPIC_SQL = f"SELECT DISTINCT {_MESSAGE_SELECT} FROM alert_feed WHERE topic = 'ids-alert'"

SPLIT_LINES_SQL = f"""WITH {line_ctes('xdr_feed', None, 'x_')}, {line_ctes('alert_feed', None, 'a_')}
SELECT topic, kafka_partition, kafka_offset, line_no, line FROM x_lines
UNION ALL SELECT topic, kafka_partition, kafka_offset, line_no, line FROM a_lines"""

DECODE_JSON_SQL = f"""WITH {record_ctes('xdr_feed', None, 'x_')}, {record_ctes('alert_feed', None, 'a_')}
SELECT topic, kafka_partition, kafka_offset, line_no, j AS record FROM x_recs
UNION ALL SELECT topic, kafka_partition, kafka_offset, line_no, j AS record FROM a_recs"""
