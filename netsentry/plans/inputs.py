"""Loading the input tables of a folder and the shared decoding steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from netsentry.operators.traffic import TRAFFIC_FIELDS, finished_flows, project_flows
from netsentry.schema import IDS_TOPIC, SCAN_TOPIC, XDR_TOPICS, ids_schema, xdr_schema
from netsentry.sources import messages, parse_records, read_feed, read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding ``<name>.parquet`` files or folders."""
    return read_table(spark, os.path.join(folder, f"{name}.parquet"))


def xdr_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The connection message feed of a folder."""
    return read_feed(spark, os.path.join(folder, "xdr_feed.parquet"))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The alert message feed of a folder."""
    return read_feed(spark, os.path.join(folder, "alert_feed.parquet"))


def xdr_records(spark: SparkSession, folder: str, topics=XDR_TOPICS, fields=None) -> DataFrame:
    """Parsed XDR records of the connection topics (copies not yet removed).

    ``fields`` narrows the parse to the dotted JSON paths a job reads.
    """
    return parse_records(messages(xdr_feed(spark, folder), topics), xdr_schema(fields=fields))


def scan_records(spark: SparkSession, folder: str, fields=None) -> DataFrame:
    """Parsed XDR records of the topic the scan detectors read."""
    return xdr_records(spark, folder, [SCAN_TOPIC], fields)


def alert_records(spark: SparkSession, folder: str, topic, fields=None) -> DataFrame:
    """Parsed records of alert topics (copies not yet removed).

    ``topic`` is one topic name or a list of VDS/WAF topics.  IDS records use
    their own schema; VDS and WAF records are connection records with an
    ``Alert`` object, narrowed to ``fields`` when given.
    """
    topics = [topic] if isinstance(topic, str) else list(topic)
    if topics == [IDS_TOPIC]:
        schema = ids_schema()
    else:
        schema = xdr_schema(with_alert=True, fields=fields)
    return parse_records(messages(alert_feed(spark, folder), topics), schema)


def flows(spark: SparkSession, folder: str, keep_arrival: bool = False) -> DataFrame:
    """Finished flows of the three connection topics."""
    records = xdr_records(spark, folder, fields=TRAFFIC_FIELDS)
    return finished_flows(project_flows(records, keep_arrival=keep_arrival))


__all__ = ["table", "xdr_feed", "alert_feed", "xdr_records", "scan_records", "alert_records", "flows"]
