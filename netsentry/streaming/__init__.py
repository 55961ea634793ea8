"""Structured Streaming jobs over Kafka topics or replayed message files."""

from netsentry.streaming.streams import (
    RATES, StreamSettings, alert_stream, job_source, port_scan_stream, starting_offsets_json, traffic_stream,
)

__all__ = ["RATES", "StreamSettings", "alert_stream", "job_source", "port_scan_stream", "starting_offsets_json",
           "traffic_stream"]
